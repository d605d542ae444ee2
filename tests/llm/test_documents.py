"""Text operators against plain Python on small tables, odd rows included.  All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from importlib import metadata

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trisketch.llm import exact_text, language, licenses, mixing, near_text, packing, repeated_spans

# Columns named like the operators' results, which they must not confuse.
SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string, id string"


def table(spark, rows):
    """Documents from (doc_id, text, lang, source)."""
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["tree", "River", "stone", "cloud", "é", "ÉTÉ", "fox", "runs", "a", "the", "9"]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    out = [(i, prose(rng.randint(1, 120)), "en", f"s{i % 4}") for i in range(60)]
    passage = prose(40)
    out += [(100 + i, prose(30) + passage + prose(20), "fr", None) for i in range(8)]
    out += [(200 + i, out[3][1].upper() if i % 2 else out[3][1], None, "s1") for i in range(7)]
    long = prose(9000)
    out += [(300, None, None, None), (301, "", "en", "s0"), (302, " \n\t", "en", "s0"), (303, long, "en", "s2"),
            (304, long + " tree", "en", "s2"), (305, "ab" * 400, "en", "s3"), (306, "!!! 123", "en", "s3")]
    return out


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(spark, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    for keep, best in (("largest", max), ("smallest", min)):
        got = {r.doc_id: r for r in exact_text.exact_duplicates(table(spark, rows), keep=keep).collect()}
        assert len(got) == len(rows)
        for r in rows:
            g, x = groups[lower(r[1])], got[r[0]]
            assert (x.keep_id, x.group_size, x.kept) == (best(g), len(g), r[0] == best(g))
            assert x.text_sha256 == hashlib.sha256(lower(r[1]).encode()).hexdigest()


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def test_near_duplicates(spark, rows):
    prints = {r[0]: plain_simhash(r[1]) for r in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = components(prints, links)
    got = near_text.near_duplicates(table(spark, rows), ["doc_id"]).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in got} == prints
    assert {r.doc_id: r.component.doc_id for r in got} == want


@pytest.mark.parametrize("wide", [2, 256])
def test_close_fingerprints_with_crowded_entries(spark, monkeypatch, wide):
    monkeypatch.setattr(near_text, "WIDE_ENTRY", wide)
    rng = random.Random(1)
    base = rng.getrandbits(63)
    prints = sorted({base ^ sum(1 << rng.randrange(63) for _ in range(rng.randint(0, 3))) for _ in range(150)})
    prints = [p % 2 ** 63 for p in prints]
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    got = near_text.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {tuple(r) for r in got.collect()} == want and want


def test_mix_meets_targets(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 10)
    monkeypatch.setattr(mixing, "FAN_IN", 2)
    docs = table(spark, rows)
    got = mixing.mix(mixing.word_counts(docs, ["doc_id"]), ["doc_id"]).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert {r.doc_id: r.size for r in got} == {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    by = defaultdict(list)
    for r in got:
        assert r.copies in (0, 1, 2)
        by[r.source].append(r)
    for group in by.values():
        taken = sum(r.copies * r.size for r in group)
        assert abs(taken - group[0].target) <= max(r.size for r in group) + 1e-6
        assert group[0].target <= 2 * group[0].source_size + 1e-6
    assert sum(g[0].target for g in by.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    again = mixing.mix(mixing.word_counts(docs.repartition(7), ["doc_id"]), ["doc_id"]).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in got)


def test_targets_by_weight(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources, (3, 1, 2), 1.5, 2.0).collect()}
    # a stops at 200; b and null share the other 2950 words as 1 to 2
    assert got == pytest.approx({"a": 200, "b": 2950 / 3, None: 5900 / 3})


def test_settle_keeps_the_sum_and_the_mean():
    size, copies = np.array([5.0, 3, 8, 1, 9, 4]), np.full(6, 0.3)
    means = np.zeros(6)
    for seed in range(4000):
        out, left = mixing.settle(size, copies, np.random.default_rng(seed), last=False)
        assert out @ size == pytest.approx(copies @ size)
        assert all(x in (0, 1) for i, x in enumerate(out) if i != left)
        means += out / 4000
    assert np.abs(means - 0.3).max() < 0.05


def test_packing(spark, rows, monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tok = Tokenizer.from_file(path)
    extra = [(400, "don't <|endoftext|> stop,, it's 3.5% İstanbul. A<|ENDOFTEXT|>B x é ...", "en", "s0")]
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    monkeypatch.setattr(packing, "FAN_IN", 2)
    got = packing.pack_documents(table(spark, rows + extra), length=512).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        bins[r.sequence_id].append(r)
    for doc_id, text, *_ in rows + extra:
        ids = np.array(tok.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        want = [(k, at, min(512, len(ids) - at), zlib.crc32(ids[at:at + 512].tobytes()))
                for k, at in enumerate(range(0, len(ids), 512))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[doc_id]) == want
    for b in bins.values():
        at = 0
        for r in sorted(b, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512
    assert len(bins) <= -(-sum(r.length for r in got) // 512) + 1


def test_each_group_closes_sequences():
    # No two of these fit exactly into a sequence, so all sequences have room.
    n = packing.GROUP_PIECES // 4
    rows = packing.pa.table({"id": range(n), "length": [3000 + i % 900 for i in range(n)], "grp": [0] * n,
                             "sequence_id": [-1] * n, "offset": [0] * n})
    placed = packing._pack_group(["id"], 4096, 0, last=False)(rows)
    left = [r["length"] for r in placed.to_pylist() if r["sequence_id"] < 0]
    assert 0 < len(left) <= n * 3 // 4
    assert max(left) <= min(r["length"] for r in placed.to_pylist() if r["sequence_id"] >= 0)


def test_local_search_beats_best_fit_where_pieces_are_large():
    rng = random.Random(2)
    sizes = [rng.randint(1100, 1900) for _ in range(300)] + [1] * 500
    start = packing.best_fit(sizes, 4096)
    bins = packing.improve([list(b) for b in start], sizes, 4096)
    assert len(bins) <= len(start) - 3 and sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 4096 for b in bins)


def test_local_search_empties_a_bin():
    sizes = [6, 3, 5, 4, 5, 5, 2]  # 30 in all: three bins of 10
    bins = packing.improve([[0, 1], [2, 3], [4, 5], [6]], sizes, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(7))
    assert all(sum(sizes[i] for i in b) <= 10 for b in bins)


def test_language(spark):
    rng = random.Random(3)
    parts = {"en": ["the", "ing", "th", "er", "and"], "fr": ["eau", "ette", "qui", "é", "oir"],
             "de": ["sch", "ung", "ß", "ver", "keit"]}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(80))

    train = [(i, text(lang), lang, "s") for i, lang in enumerate(list(parts) * 40)] + [(999, None, "en", "s")]
    net = language.train_on(table(spark, train))
    test = [(i, text(lang), lang, "s") for i, lang in enumerate(list(parts) * 10)]
    odd = [(900, None, "en", "s"), (901, "12 !? \n", "en", "s"), (902, "", None, None)]
    docs = table(spark, test + odd)
    got = {r.doc_id: r for r in docs.select("doc_id", language.language(net, docs["text"]).alias("p")).collect()}
    assert all(got[r[0]].p.lang_pred == r[2] and 0 <= got[r[0]].p.score <= 1 for r in test)
    assert all(tuple(got[r[0]].p) == ("und", 0.0) for r in odd)
    x = language.windows(test[0][1].encode())
    assert np.allclose(net.scorer()(x), net._forward(x)[0], atol=1e-5)


def test_network_gradient():
    rng = np.random.default_rng(0)
    net = language.ByteNet.fresh(["a", "b", "c"], rng)
    net.params = [p.astype(float) for p in net.params]
    x, y = rng.integers(97, 123, (4, language.WINDOW)).astype(np.uint8), np.array([0, 1, 2, 1])

    def loss():
        return -np.log(net._forward(x)[0][np.arange(4), y]).mean()

    for p, g in zip(net.params, net.gradient(x, y)):
        i = np.unravel_index(np.abs(g).argmax(), g.shape)
        p[i] += 1e-6
        up = loss()
        p[i] -= 2e-6
        assert (up - loss()) / 2e-6 == pytest.approx(g[i], rel=1e-3)
        p[i] += 1e-6


def test_licenses(spark):
    mit = "Copyright (c) 2020 Some One\n\n" + (licenses.Path(licenses.__file__).parent / "license_texts/MIT.txt").read_text()
    docs = table(spark, [
        (1, mit.upper().replace(",", ""), "en", "s"), (2, "Some words.\nreleased under the MIT  Licence\nMore.", "en", "s"),
        (3, "They talk of the MIT License here.", "en", "s"), (4, None, None, None), (5, "", "en", "s"),
        (6, "Licensed under CC BY-NC 4.0.", "en", "s"), (6, "Licensed under CC BY-NC 4.0.", "en", "s")])
    got = {tuple(r) for r in licenses.find_licenses(docs, licenses.known_digests(spark)).collect()}
    assert got == {(1, "MIT", True, 0), (2, "MIT", False, 1), (6, "CC-BY-NC-4.0", True, 2)}


def test_licenses_without_line_breaks(spark):
    folder = licenses.Path(licenses.__file__).parent / "license_texts"
    one_line = {f: " ".join((folder / f"{f}.txt").read_text().split()) for f in ("MIT", "ISC")}
    rows = [(1, one_line["MIT"]), (2, "MIT License Copyright (c) 2020 Some One " + one_line["MIT"]),
            (3, "Copyright 2019, A. Person <a@b.example> All rights reserved. " + one_line["MIT"]),
            (4, "ISC License Copyright (c) 2020 Some One " + one_line["ISC"]), (5, one_line["MIT"] + " And more.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_digests(spark))
    assert {r.doc_id: r.license for r in found.where("whole_text").collect()} == {1: "MIT", 2: "MIT", 3: "MIT", 4: "ISC"}
    assert licenses.find_licenses(found.select("doc_id", F.lit("").alias("text")).limit(0),
                                  licenses.known_digests(spark)).collect() == []


def test_unedited_license_files(spark):
    def packaged(name):
        return next(f for f in metadata.files(name) if f.name.startswith("LICENSE")).read_text()

    folder = licenses.Path(licenses.__file__).parent / "license_texts"
    mit, apache = packaged("pytest"), (folder / "Apache-2.0.txt").read_text()
    assert mit.startswith("The MIT License (MIT)\n\nCopyright (c) 2004")
    body = mit[mit.index("Permission"):]
    docs = table(spark, [(i, t, "en", "s") for i, t in enumerate([
        mit, "MIT License\n\nCopyright (c) Microsoft Corporation.\nAll rights reserved.\n\n" + body, apache,
        apache.replace("[yyyy] [name of copyright owner]", "2020 Some One"), (folder / "GPL-3.0.txt").read_text(),
        "Some words before.\n" + body])])
    got = {r.doc_id: r.license for r in licenses.find_licenses(docs, licenses.known_digests(spark)).collect() if r.whole_text}
    assert got == {0: "MIT", 1: "MIT", 2: "Apache-2.0", 3: "Apache-2.0", 4: "GPL-3.0"}


def plain_probability(texts):
    """Interpolated, modified Kneser-Ney probability of a word after two others, from tokenised texts."""
    three = Counter(g for t in texts for g in zip(t, t[1:], t[2:]))
    two = Counter(g[1:] for g in three)
    tables = [Counter(g[1:] for g in two), two, three]

    def discounts(counts):
        n = [sum(x == k for x in counts.values()) or 1 for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k) for k in (1, 2, 3))]

    def p(gram):
        if not gram:
            return 1 / (len(tables[0]) + 1)
        counts = tables[len(gram) - 1]
        off = discounts(counts)
        after = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        n = counts[gram]
        return (n - off[min(n, 3)] + sum(off[min(x, 3)] for x in after) * p(gram[1:])) / sum(after)

    return p


def repeated_bytes(rows):
    """Each document's bytes, and which of them are in a string of 100 bytes that starts earlier too."""
    seen = set()
    for doc_id, text, *_ in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for i in range(len(raw) - 99):
            gone[i:i + 100] |= raw[i:i + 100] in seen
            seen.add(raw[i:i + 100])
        yield doc_id, np.frombuffer(raw, np.uint8), gone


@pytest.mark.parametrize("wide", [1, 20_000])
def test_repeated_spans(spark, rows, monkeypatch, wide):
    monkeypatch.setattr(repeated_spans, "WIDE_KEY", wide)
    monkeypatch.setattr(repeated_spans, "SORT_BYTES", 5000)
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(table(spark, rows).repartition(3)).collect()}
    for doc_id, raw, gone in repeated_bytes(rows):
        r = got[doc_id]
        assert bytes(r.kept) == raw[~gone].tobytes()
        assert r.n_spans == np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) == 1)


def test_frequent_passage_is_not_sorted(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "WIDE_KEY", 10)
    sorted_texts = spark.sparkContext.accumulator(0)
    sort = repeated_spans._sort_suffixes

    def counted(batches):
        def seen():
            for b in batches:
                sorted_texts.add(b.num_rows)
                yield b
        return sort(seen())

    monkeypatch.setattr(repeated_spans, "_sort_suffixes", counted)
    rng = random.Random(2)
    around = ["".join(rng.choices("abcdefgh ", k=150)) for _ in range(120)]
    passage = "".join(rng.choices("ijklmnop ", k=130))
    docs = [(i, around[i] + passage + around[i + 60], "en", "s") for i in range(60)]
    got = {r.doc_id: bytes(r.kept) for r in repeated_spans.remove_repeats(table(spark, docs)).collect()}
    assert got == {i: raw[~gone].tobytes() for i, raw, gone in repeated_bytes(docs)}
    assert sorted_texts.value < 60


def test_suffix_ranks():
    rng = np.random.default_rng(1)
    for _ in range(100):
        t = rng.integers(1, 4, rng.integers(1, 60))
        order = np.argsort(repeated_spans.prefix_ranks(t, 100))
        assert [t[i:].tolist() for i in order] == sorted(t[i:].tolist() for i in range(len(t)))
