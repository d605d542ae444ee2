"""Removal of long byte strings that the corpus holds more than once.

A suffix array sorts all suffixes, so that equal strings become neighbours.
Sorting every suffix of a large corpus is wasteful, since most of the text occurs
once.  The work is therefore cut down first, without losing a match:

1. **Keys.**  Each window of ``length`` bytes gets the smallest hash of the short
   strings in it as its key.  Equal windows have equal keys.  Neighbouring
   windows mostly share a key and form one *stretch*.
2. **Stretches.**  Of stretches with the same key and the same bytes, all but the
   first are repeats as a whole.  A stretch whose key has no other bytes is done,
   unless it can repeat itself.  What is left are first stretches that share a
   key but not all their bytes.
3. **Suffix array.**  Their texts are dealt to tasks by key.  Each task sorts the
   suffixes of its part by the difference-cover method: it sorts the triples at
   two of three positions, recurses on their names, merges the remaining
   suffixes, and then compares neighbouring prefixes in full.

Where very many different stretches share a key, their windows are not sorted.
They are dealt by the hash of each whole window, and of equal ones all but the
first are repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ..session import materialize
from ..sources.tables import read_table

LENGTH = 100
# Length of the short strings, a power of two, whose hashes are the keys.
SHORT = 32
# The windows of a key with more different stretches than this are compared by hash.
WIDE_KEY = 20_000
# Text sorted at once by a task, if no single key has more.
SORT_BYTES = 1 << 18


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * np.uint64(0x9E3779B97F4A7C15) + b
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def string_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all strings of ``size`` bytes, a power of two, by doubling."""
    h = text.astype(np.uint64) + np.uint64(1)
    step = 1
    while step < size:
        h = _mix(h[:-step], h[step:])
        step *= 2
    return h


def _slide(pick, x: np.ndarray, span: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``span`` neighbours of ``x``."""
    done = 1
    while done < span:
        step = min(done, span - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def stretches(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last start of each run of windows with one key, and whether it can repeat itself.

    Runs are cut to ``length`` starts.  Only a run that holds the string behind
    its key twice can have two equal windows.
    """
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(bool)
    hashes = string_hashes(np.frombuffer(text, np.uint8), SHORT)
    span = length - SHORT + 1
    low = _slide(np.minimum, hashes, span)
    edge = np.zeros(span - 1, np.uint64)
    behind = hashes[_slide(np.maximum, np.concatenate([edge, low, edge]), span) == hashes]
    twice = behind[1:][behind[1:] == behind[:-1]]
    at = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    sizes = np.diff(np.append(at, len(low)))
    parts = -(-sizes // length)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(at, parts) + part * length
    last = np.minimum(first + length, np.repeat(at + sizes, parts)) - 1
    key = low[first]
    return key, first, last, np.isin(key, twice) if len(twice) else np.zeros(len(key), bool)


def _names(keys: np.ndarray, limit: int) -> tuple[np.ndarray, int]:
    """Dense ranks from 0 of ``keys``, which are below ``limit``, and how many there are."""
    if limit <= 8 * len(keys) + 1024:
        seen = np.zeros(limit, dtype=np.int64)
        seen[keys] = 1
        np.cumsum(seen, out=seen)
        return seen[keys] - 1, int(seen[-1])
    order = np.argsort(keys)
    in_order = keys[order]
    new = np.ones(len(keys), dtype=np.int64)
    new[1:] = in_order[1:] != in_order[:-1]
    out = np.empty_like(keys)
    out[order] = np.cumsum(new) - 1
    return out, int(new.sum())


def _merge(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``b`` are less than each of ``a``, and how many of ``a`` than each of ``b``."""
    both = np.concatenate([a, b])
    order = np.argsort(both)
    in_order = both[order]
    new = np.ones(len(both), dtype=bool)
    new[1:] = in_order[1:] != in_order[:-1]
    start = np.flatnonzero(new)[np.cumsum(new) - 1]
    from_a = np.concatenate([[0], np.cumsum(order < len(a))])[start]
    less = np.empty((2, len(both)), dtype=np.int64)
    less[0, order], less[1, order] = start - from_a, from_a
    return less[0, :len(a)], less[1, len(a):]


def _less(x: np.ndarray) -> np.ndarray:
    """How many elements of ``x``, small non-negative integers, are less than each."""
    count = np.bincount(x)
    return (np.cumsum(count) - count)[x]


def prefix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes of ``text`` (integers from 1), in order at least by their first ``depth`` symbols."""
    n = len(text)
    t = np.zeros(n + 3, dtype=np.int64)
    t[:n], base = _names(text, int(text.max(initial=0)) + 1)
    t[:n] += 1
    base += 1
    pair, pairs = _names(t[:-1] * base + t[1:], base * base)
    one, two, rest = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3), np.arange(0, n, 3)
    cover = np.concatenate([one, two])
    name, triples = _names(pair[cover] * base + t[np.minimum(cover + 2, n)], pairs * base)
    if depth > 3 and triples < len(cover):
        # The names of every third position spell the text again, three symbols at a time.
        name = prefix_ranks(name + 1, -(-depth // 3) + 1) - 1
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[cover] = name + 1
    top = int(rank.max()) + 1
    one, two = one[one < n], two[two < n]
    # Merge: a remaining suffix is one symbol before a sorted one, and two before another.
    rest_of_one, one_of_rest = _merge(t[one] * top + rank[one + 1], t[rest] * top + rank[rest + 1])
    rest_of_two, two_of_rest = _merge(pair[two] * top + rank[two + 2], pair[rest] * top + rank[rest + 2])
    out = np.empty(n, dtype=np.int64)
    among = _less(np.concatenate([rank[one], rank[two]]))
    out[one] = among[:len(one)] + rest_of_one
    out[two] = among[len(one):] + rest_of_two
    own, _ = _names(t[rest] * top + rank[rest + 1], base * top)
    out[rest] = _less(own) + one_of_rest + two_of_rest
    return out + 1


def repeated_starts(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Rows ``(doc, start)`` of windows in ``texts`` that an earlier document or start has too.

    Text ``i`` lies in document ``docs[i]`` from ``starts[i]`` on.
    """
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    count = sizes - length + 1
    begin = np.cumsum(sizes) - sizes
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    where = np.repeat(begin, count) + step
    doc, start = np.repeat(docs, count), np.repeat(starts, count) + step
    order = np.lexsort((start, doc, prefix_ranks(raw.astype(np.int64), length)[where]))
    where, doc, start = where[order], doc[order], start[order]
    window = np.lib.stride_tricks.sliding_window_view(raw, length)
    same = np.zeros(len(where), dtype=bool)
    for at in range(1, len(where), 1 << 14):
        b = where[at:at + (1 << 14)]
        same[at:at + len(b)] = (window[b] == window[where[at - 1:at - 1 + len(b)]]).all(axis=1)
    # Ranks can order equal prefixes by what follows them, so the first of each
    # group of equal windows is looked up by document and start.
    group = np.cumsum(~same)
    order = np.lexsort((start, doc, group))
    later = np.concatenate([[False], group[order][1:] == group[order][:-1]])
    return np.stack([doc[order][later], start[order][later]], axis=1)


def _runs(found: np.ndarray) -> np.ndarray:
    """Rows ``(doc, first, last)`` of consecutive starts."""
    if not len(found):
        return np.zeros((0, 3), np.int64)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, 0] != found[:-1, 0]) | (found[1:, 1] != found[:-1, 1] + 1)
    at = np.flatnonzero(new)
    return np.stack([found[at, 0], found[at, 1], found[np.append(at[1:], len(found)) - 1, 1]], axis=1)


# A stretch's place in one number, since very many of them are shuffled: first
# start, how many more follow (under 128), and two marks.
_PLACE = ("int(place >> 9) first", "int((place >> 9) + ((place >> 2) & 127)) last",
          "(place & 2) > 0 again", "(place & 1) > 0 inner")


def _list_stretches(batches):
    """Rows ``(key, body, doc, place)`` of a task's documents.

    A stretch that the same batch has earlier needs no comparison elsewhere.  It
    is marked ``again`` and gets a key of its own, so that the copies of a
    frequent passage don't meet in one task.
    """
    for b in batches:
        key, body, doc, first, last, inner = [], [], [], [], [], []
        for d, t in sorted(zip(b.column("doc").to_pylist(), b.column("text").to_pylist())):
            k, lo, hi, own = stretches(t)
            key.append(k)
            doc.append(np.full(len(k), d))
            first.append(lo)
            last.append(hi)
            inner.append(own)
            body += [xxh3_64_intdigest(t[i:j + LENGTH]) for i, j in zip(lo.tolist(), hi.tolist())]
        if not body:
            continue
        key, doc, first, last, inner = map(np.concatenate, (key, doc, first, last, inner))
        body = np.array(body, dtype=np.uint64)
        order = np.lexsort((np.arange(len(key)), body, key))
        again = np.zeros(len(key), dtype=bool)
        again[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (body[order[1:]] == body[order[:-1]])
        key = np.where(again, _mix(doc.astype(np.uint64), first.astype(np.uint64)), key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (key.view(np.int64), body.view(np.int64), doc,
                                   first << 9 | (last - first) << 2 | again << 1 | inner)],
            names=["key", "body", "doc", "place"])


def _cut_texts(batches):
    """Rows ``(key, doc, start, text)`` of the stretches listed with each document."""
    for b in batches:
        key, doc, start, text = [], [], [], []
        for d, t, todo in zip(*(b.column(c).to_pylist() for c in ("doc", "text", "todo"))):
            for s in todo:
                key.append(s["key"])
                doc.append(d)
                start.append(s["first"])
                text.append(t[s["first"]:s["last"] + LENGTH])
        yield pa.RecordBatch.from_arrays(
            [pa.array(key, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int32()),
             pa.array(text, pa.binary())], names=["key", "doc", "start", "text"])


def _hash_windows(batches):
    """Rows ``(key, body, doc, start)`` of all windows in the stretches listed with each document."""
    for b in batches:
        for d, t, todo in zip(*(b.column(c).to_pylist() for c in ("doc", "text", "todo"))):
            rows = [(s["key"], xxh3_64_intdigest(t[i:i + LENGTH]) - (1 << 63), d, i)
                    for s in todo for i in range(s["first"], s["last"] + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             names=["key", "body", "doc", "start"])


def _repeated_windows(texts: DataFrame) -> DataFrame:
    """``(doc, first, last)`` of each listed window that an earlier document or start has too."""
    # Written, so that Spark can split the join at a frequent window.
    windows = materialize(texts.mapInArrow(_hash_windows, "key long, body long, doc long, start long"))
    earliest = materialize(windows.groupBy("key", "body").agg(
        F.min(F.struct("doc", "start")).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (windows.join(earliest, ["key", "body"]).where(F.struct("doc", "start") != F.col("earliest"))
            .select("doc", F.col("start").alias("first"), F.col("start").alias("last")))


def _sort_suffixes(batches):
    """Rows ``(doc, first, last)`` of repeated windows; the input is sorted by key."""
    def solve(rows):
        found = repeated_starts([r[3] for r in rows], np.array([r[1] for r in rows]), np.array([r[2] for r in rows]))
        runs = _runs(found)
        return pa.RecordBatch.from_arrays([pa.array(runs[:, i], pa.int64()) for i in range(3)],
                                          names=["doc", "first", "last"])

    rows, size = [], 0
    for b in batches:
        for r in zip(*(c.to_pylist() for c in b.columns)):
            if size > SORT_BYTES and r[0] != rows[-1][0]:
                yield solve(rows)
                rows, size = [], 0
            rows.append(r)
            size += len(r[3])
    if rows:
        yield solve(rows)


def _remove(batches):
    """Each document without the bytes that its repeated windows cover."""
    for b in batches:
        out = []
        for d, t, found in zip(*(b.column(c).to_pylist() for c in ("doc", "text", "found"))):
            kept, spans, at = [], 0, 0
            end = -1
            for s in sorted((s["first"], s["last"]) for s in found or ()):
                if s[0] > end:
                    spans += 1
                    kept.append(t[at:s[0]])
                end = max(end, s[1] + LENGTH)
                at = min(end, len(t))
            kept.append(t[at:])
            out.append((d, len(t), spans, b"".join(kept)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            names=["doc", "n_bytes", "n_spans", "kept"]) if out else b.slice(0, 0)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_spans, kept)`` for each document; ``kept`` is the remaining text as bytes.

    Each byte goes that is covered by a string of ``LENGTH`` bytes which also
    starts earlier: in a document with a smaller identifier, or before in the
    same one.  A null text counts as empty.  Identifiers should be unique: rows
    that share one lose what is repeated in any of them, and a null one counts
    as the smallest long.  An empty table gives an empty result; other columns
    are not read.
    """
    least = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), least).alias("doc"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    # The windows below find their rows partitioned by key and add no shuffle.
    listed = rows.mapInArrow(_list_stretches, "key long, body long, doc long, place long").repartition("key").select(
        "key", "body", "doc", *(F.expr(e) for e in _PLACE))
    same_key = Window.partitionBy("key")
    nth = F.row_number().over(Window.partitionBy("key", "body").orderBy("doc", "first"))
    marked = (listed.withColumn("again", F.col("again") | (nth > 1))
              .withColumn("different", F.count_if(~F.col("again")).over(same_key)))
    marked = materialize(marked.where(F.col("again") | F.col("inner") | (F.col("different") > 1))
                         .select("key", "doc", "first", "last", "again", (F.col("different") > WIDE_KEY).alias("wide")))

    def with_todo(stretches: DataFrame) -> DataFrame:
        todo = stretches.groupBy("doc").agg(F.collect_list(F.struct("key", "first", "last")).alias("todo"))
        return rows.join(todo, "doc")

    first = marked.where(~F.col("again"))
    wide = first.where("wide")
    texts = with_todo(first.where("not wide")).mapInArrow(_cut_texts, "key long, doc long, start int, text binary")
    sorted_texts = texts.repartition("key").sortWithinPartitions("key")
    # Not written in between: in one plan, both joins read one shuffle of the texts.
    found = sorted_texts.mapInArrow(_sort_suffixes, "doc long, first long, last long")
    if not wide.isEmpty():
        found = found.unionByName(_repeated_windows(with_todo(wide)))
    repeats = (marked.where("again").select("doc", F.col("first").cast("long"), F.col("last").cast("long"))
               .unionByName(found).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("found")))
    return (rows.join(repeats, "doc", "left")
            .mapInArrow(_remove, "doc long, n_bytes long, n_spans long, kept binary")
            .select(F.when(F.col("doc") != least, F.col("doc")).alias(id_col), "n_bytes", "n_spans", "kept"))


def repeated_document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur before."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
