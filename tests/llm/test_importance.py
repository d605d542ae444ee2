"""Importance resampling against a plain computation over whole texts."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from trisketch.llm import importance

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_sample(rows, target, percent=10, least=20, seed=2024):
    def buckets(text):
        return [crc32(w.encode()) % 10000 for w in WORD.findall(lowered(text))]
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(buckets(text))
    for text in target:
        t.update(buckets(text))
    n_s, n_t = sum(s.values()), sum(t.values())
    out = []
    for i, text in rows:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000))))
                     for b in found)
        h = int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:len(able) * percent // 100])}
    return {r[0]: (*r[1:], ranks.get(r[0])) for r in out}


def made_up_rows(n, rng):
    words = [f"w{i}" for i in range(60)] + ["Ünïcode", "ÀB", "X-ray", "a_b", "tab\tbed", "中文", "it's", "\x00"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 5, 25, 60])))) for i in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, "one " * 3000)]


def test_weights_scores_and_ranks(spark):
    rows = made_up_rows(400, random.Random(5))
    target = ["w1 w2 W3 w1", None, "Ünïcode x ray"]
    docs = spark.createDataFrame([(i, 9, t) for i, t in rows], "doc_id long, rank int, text string").repartition(5)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.importance_sample(docs, bench, percent=30).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_sample(rows, target, percent=30)
    assert len(got) == len(rows)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_parts_give_the_features_of_the_whole_text(monkeypatch, longest):
    text = " ".join(f"Word{i}" for i in range(500)).encode()
    whole = [f for _, found in importance.feature_buckets(text, longest) for f in found]
    assert len(whole) == sum(500 - n for n in range(longest))
    monkeypatch.setattr(importance, "PART_BYTES", 30)
    parts = list(importance.feature_buckets(text, longest))
    assert len(parts) > 50 and sum(n for n, _ in parts) == 500
    assert Counter(f for _, found in parts for f in found) == Counter(whole)


def test_ranks_of_hot_keys(spark, monkeypatch):
    """A third of the rows agree in score and identifier, and many share a score."""
    monkeypatch.setattr(importance, "RUN_SAMPLES", 8)
    rng = random.Random(1)
    rows = [(5, None)] * 500 + [(rng.randint(0, 9), rng.randint(0, 50)) for _ in range(1000)]
    df = spark.createDataFrame(rows, "s long, t long").repartition(6)
    got = importance.exact_ranks(df, "s", "t").collect()
    assert sorted(r.rank for r in got) == list(range(1, 1501))
    want = sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or 0))
    assert [(r.s, r.t) for r in sorted(got, key=lambda r: r.rank)] == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.importance_sample(docs, docs.select("text")).collect() == []
    one = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    r = importance.importance_sample(one, docs.select("text")).first()
    assert (r.doc_id, r.n_features, r["rank"]) == (None, 2, None)


def test_documents_of_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001/"
    docs = [tuple(r) for r in spark.read.parquet(folder + "documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(folder + "benchmark.parquet").collect()]
    got = importance.documents_like_benchmark(spark, folder)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_sample(docs, target)
