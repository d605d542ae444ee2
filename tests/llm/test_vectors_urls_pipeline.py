"""Vector and URL operators and the corpus pipeline on small tables.  All rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trisketch.llm import near_vectors, urls


@pytest.mark.parametrize("block", [7, 2048])
def test_near_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 6))
    x = [(i, [float(np.float32(c)) for c in base[i % 12] + 0.15 * rng.normal(size=6)]) for i in range(90)]
    x += [(200 + i, x[0][1]) for i in range(4)] + [(300, [2 * c for c in x[1][1]])]
    odd = [(400, None), (401, [0.0] * 6), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (403, [float("nan")] + [1.0] * 5),
           (404, [float("inf")] + [1.0] * 5), (405, []), (406, [1.0, 2.0]), (407, [1e30] * 6)]
    unit = np.array([v for _, v in x] + [odd[-1][1]]) / 1.0
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = [i for i, _ in x] + [407]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.array(ids)
    for _ in ids:
        label = np.array([min([label[k], *label[linked[k]]]) for k in range(len(ids))])
    want = {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}
    want |= {i: (0, i) for i, _ in odd[:-1]}
    docs = spark.createDataFrame([(i, v, "x") for i, v in x + odd], "vec_id long, embedding array<float>, n string")
    got = near_vectors.near_duplicate_vectors(docs).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert near_vectors.near_duplicate_vectors(docs.limit(0)).count() == 0


def test_vectors_link_with_those_of_their_length(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.001]), (3, [1.0, 2.0, 0.0]), (4, [2.0, 4.0, 0.001]), (5, [0.0, 0.0, 1.0])]
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {
        1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_narrow_cells_miss_hardly_any_link():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 64))
    y = x + 0.3 * rng.normal(size=x.shape)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    linked = (x * y).sum(axis=1) >= 0.95
    centres = near_vectors.spherical_kmeans(x, 64)
    home, _ = near_vectors.cells_of(x, centres, 0.95)
    _, near = near_vectors.cells_of(y, centres, 0.95, near_vectors.SPREAD)
    assert linked.sum() > 1000 and near[np.flatnonzero(linked), home[linked]].mean() > 0.999
    assert near.mean() < 0.4


def test_url_rules_and_parts(spark):
    cases = {
        "http://Example.ORG/es/1?q=/x": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://a.example.org/en/12#t": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "https://x.com/de/5": ("x.com", "/de/5", "com/de/", "block"),
        "https://x.com/fr/5": ("x.com", "/fr/5", "com/fr/", "allow"),
        "https://x.com/en/5": ("x.com", "/en/5", None, None),
        "ftp://h?x=http://b.org/": ("h", "", None, None),
        "no scheme.org/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, u, "x") for i, u in enumerate(cases)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string")).collect()
    assert len(got) == len(cases)
    for r in got:
        host, path, rule, verdict = list(cases.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_trees_learn_from_rules(spark):
    rng = random.Random(1)
    rules = (urls.Rule("good.net", "/", "allow"), urls.Rule("bad.net", "/", "block"))

    def url(host, bad):
        tail = "".join(rng.choices("0123456789", k=12)) if bad else rng.choice(["news", "story", "about"])
        return f"http://{host}/{tail}" + "?a=1&b=2" * bad

    rows = [(i, url("bad.net" if i % 2 else "good.net", i % 2)) for i in range(200)]
    rows += [(1000 + i, url("other.net", i % 2)) for i in range(40)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    right = sum(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got)
    assert len(got) == 40 and right >= 36


def test_few_urls_that_repeat_often_and_an_empty_table(spark):
    two = F.when(F.col("id") % 2 == 0, "http://a.org/x").otherwise("http://b.com/de/")
    rows = spark.range(100_000).select(F.col("id").alias("page_id"), two.alias("url"))
    got = {tuple(r) for r in urls.judge_urls(rows).select("rule", "verdict").distinct().collect()}
    assert got == {("org/", "allow"), ("com/de/", "block")}
    assert urls.judge_urls(rows.limit(0)).collect() == []


def test_a_very_rare_label_is_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(urls, "SAMPLE_URLS", 200)
    rows = [(i, f"http://a{i}.org/x") for i in range(3000)] + [(5000, "http://b.com/de/?a=1"), (6000, "http://c.net/")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == 3002 and got[5000].verdict == "block" and got[6000].score is not None


def test_suffix_rates_count_all_labelled_urls(spark, monkeypatch):
    written, write = [], urls.materialize
    monkeypatch.setattr(urls, "materialize", lambda df: written.append(write(df)) or written[-1])
    monkeypatch.setattr(urls, "SAMPLE_URLS", 100)
    rules = tuple(urls.Rule(f"h.s{i}", "/", "block" if i % 2 else "allow") for i in range(40))
    rows = [(i, f"http://h.s{i % 40}/{i}") for i in range(400)]
    urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules, trees=1)
    rates = {r.suffix: r.suffix_rate for df in written if "suffix_rate" in df.columns for r in df.collect()}
    assert rates == {f"s{i}": pytest.approx((10 * (i % 2) + urls.PRIOR / 2) / (10 + urls.PRIOR)) for i in range(40)}


def test_pipeline(spark, scratch):
    rng = random.Random(9)
    words = ["tree", "river", "stone", "cloud", "fox", "runs", "over", "the", "and", "under", "blue"]
    rows = [(i, " ".join(rng.choices(words, k=200)), "en", f"s{i % 3}", "x") for i in range(30)]
    rows += [(50, rows[0][1].upper(), "en", "s0", "x"), (51, "123 ...", "en", "s0", "x"), (52, None, None, None, None),
             (53, rows[1][1] + " fox", "en", "s1", "x"), rows[2], (None, rows[3][1] + " end of it", None, None, "x")]
    schema = "doc_id long, text string, lang string, source string, copies string"
    docs = spark.createDataFrame(rows, schema)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = f"{scratch}/{name}"
        stage(spark, docs, "").write.parquet(out)
        docs = spark.read.parquet(out)
        seen[name] = docs.collect()
        if name != "pack":
            assert docs.columns == ["doc_id", "text", "lang", "source", "copies"]
        empty = spark.createDataFrame([], schema)
        assert stage(spark, empty, "").count() == 0
    ids = {name: sorted(r.doc_id for r in found if r.doc_id is not None) for name, found in seen.items()}
    assert ids["language"] == sorted([*range(30), 2, 50, 53])
    assert ids["exact_dedup"] == [*range(30), 53]
    assert set(range(30)) - {1} <= set(ids["near_dedup"])
    assert set(ids["mix"]) <= set(ids["near_dedup"])
    assert {r.doc_id for r in seen["pack"]} == {r.doc_id for r in seen["mix"]}


def test_language_stage_without_labels(spark):
    rows = [(1, "Ein Text.", None, "s"), (2, "река", None, "s"), (3, "12 !", None, "s"), (4, None, None, "s"), (5, "", None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in corpus_pipeline.language_stage(spark, docs, "").collect()) == [1, 2]
