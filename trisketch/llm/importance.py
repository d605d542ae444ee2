"""Importance resampling of documents towards a target distribution.

Documents and target texts are compared by hashed word features.  A feature bucket's
gain says how much more common it is in the target; a document's weight is the sum
of its features' gains.  Adding Gumbel noise to the weights and taking the highest
scores draws documents without replacement, with odds in proportion to their
exponentiated weights.

The bucket gains are one array of fixed length, which scores each text in a single
pass.  Exact ranks come from parallel sorting by regular sampling: every partition is
sorted and gives evenly spaced rows; these, sorted, give splitters; each task then
merges the rows between two splitters; and the sizes of the segments before a
segment are added to the places in it.  Only the evenly spaced rows reach the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

BUCKETS = 10_000
# Bytes of a text whose words are held at once.
PART_BYTES = 1 << 20
# Sorted runs, and evenly spaced rows that each of them gives; up to twice as many if the run is long.
MOST_RUNS = 1024
RUN_SAMPLES = 128
NOISE_STEPS = 1 << 32

# Upper-case letters become lower-case ones; all other ASCII characters but digits and letters part words.
_TO_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def feature_buckets(text: bytes, longest_run: int = 1, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """``(words, buckets)`` of one part of a UTF-8 text after the other.

    Features are runs of 1 to ``longest_run`` words.  A run across two parts belongs
    to the second one.
    """
    text = text.translate(_TO_WORDS)
    carried: list[bytes] = []
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PART_BYTES)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        words = carried + new
        runs = list(new)
        for n in range(2, longest_run + 1):
            first = max(0, len(carried) - n + 1)
            runs += [b" ".join(words[i:i + n]) for i in range(first, len(words) - n + 1)]
        yield len(new), np.fromiter(map(crc32, runs), dtype=np.int64, count=len(runs)) % buckets
        carried = words[len(words) - longest_run + 1:] if longest_run > 1 else []
        at = end


def bucket_counts(texts: DataFrame, text_col: str = "text", longest_run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; each task adds up its own first."""
    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for b in batches:
            for text in b.column(0):
                for _, found in feature_buckets(text.as_py() or b"", longest_run, buckets):
                    total += np.bincount(found, minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["bucket", "n"])

    found = (texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, dtype=np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed target and source shares of each bucket, in thousandths, rounded down."""
    n = len(source)
    up = (target + 1.0) * float(source.sum() + n)
    down = (source + 1.0) * float(target.sum() + n)
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def gumbel_noise(id_col: str, seed: int) -> F.Column:
    """Reproducible Gumbel noise of each identifier, in thousandths, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(NOISE_STEPS)))).cast("long")


def _key(score: int, tie, row: int) -> tuple:
    """Places rows by falling score, then rising ``tie`` with nulls first, then ``row``."""
    return -score, tie is not None, tie, row


def _splitters(samples: pa.Table, segments: int) -> list[tuple]:
    """Keys that cut all rows into about equal segments; a sample stands for ``gap`` rows of its run."""
    found = sorted((_key(*r[:3]), r[3]) for r in zip(*(samples[c].to_pylist() for c in ("s", "t", "_row", "gap"))))
    before = np.cumsum([0] + [gap for _, gap in found[:-1]]) if found else np.empty(0)
    wanted = np.arange(1, segments) * (sum(gap for _, gap in found) / segments)
    return [found[i][0] for i in sorted(set(np.searchsorted(before, wanted).tolist())) if 0 < i < len(found)]


def exact_ranks(rows: DataFrame, score: str, tie: str) -> DataFrame:
    """Adds ``rank``: 1, 2, 3 ... by falling ``score`` and then rising ``tie``, over the whole table.

    ``score`` is a long without nulls.  Rows that agree in both columns are ranked in
    any order.  ``rows`` should be cheap to read, such as a written table.
    """
    spark = rows.sparkSession
    runs = materialize(rows.coalesce(MOST_RUNS).sortWithinPartitions(F.desc(score), F.asc_nulls_first(tie)))
    runs = runs.withColumn("_row", F.monotonically_increasing_id())
    keys = runs.select(F.col(score).alias("s"), F.col(tie).alias("t"), "_row")

    def spaced(batches):
        """Evenly spaced rows of one sorted run; their gap doubles when too many are held."""
        held, gap, seen = None, 1, 0
        for b in batches:
            new = pa.Table.from_batches([b.take(pa.array(np.arange(-seen % gap, b.num_rows, gap)))])
            held, seen = pa.concat_tables([held, new]) if held else new, seen + b.num_rows
            while held.num_rows > 2 * RUN_SAMPLES:
                held, gap = held.take(pa.array(np.arange(0, held.num_rows, 2))), 2 * gap
        if held:
            yield from held.append_column("gap", pa.array(np.full(held.num_rows, gap))).combine_chunks().to_batches()

    samples = keys.mapInArrow(spaced, keys.select("*").schema.add("gap", "long")).toArrow()
    splitters = _splitters(samples, int(spark.conf.get("spark.sql.shuffle.partitions")))
    borders = np.array([k[0] for k in splitters], dtype=np.int64)

    def place(batches):
        """The segment of each row; only rows with a splitter's score need a full comparison."""
        for b in batches:
            score_at, tie_at, row_at = (b.schema.get_field_index(c) for c in (score, tie, "_row"))
            values = -b.column(score_at).to_numpy()
            segment = np.searchsorted(borders, values, "left")
            close = np.flatnonzero(segment < np.searchsorted(borders, values, "right"))
            same = b.take(pa.array(close))
            segment[close] = [bisect_right(splitters, _key(*k)) for k in zip(
                *(same.column(i).to_pylist() for i in (score_at, tie_at, row_at)))]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(segment)], names=[*b.schema.names, "_segment"])

    placed = materialize(runs.mapInArrow(place, runs.select("*").schema.add("_segment", "long")))
    sizes = placed.groupBy("_segment").count()  # as many rows as there are splitters, and one
    before = F.coalesce(F.sum("count").over(Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    merged = Window.partitionBy("_segment").orderBy(F.desc(score), F.asc_nulls_first(tie), F.asc("_row"))
    return (placed.withColumn("_place", F.row_number().over(merged))
            .join(F.broadcast(sizes.select("_segment", before.alias("_before"))), "_segment")
            .select(*rows.columns, (F.col("_before") + F.col("_place")).cast("long").alias("rank")))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
                      longest_run: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of each row of ``docs``.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred are drawn,
    rounded down; ``rank`` is their place by falling score and null for all others.
    ``target`` holds texts of the wanted kind in a column of the same name.

    A null or empty text has no features and weight 0.  Rows that repeat an identifier
    get the same noise; they are ranked in any order if their scores agree as well.  A
    null identifier counts as empty text in the noise and comes first among equal
    scores.  An empty table gives an empty result, an empty ``target`` favours rare
    features, and other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest_run), bucket_counts(target, text_col, longest_run))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def weigh(batches):
        for b in batches:
            out = np.zeros((b.num_rows, 3), dtype=np.int64)
            for i, text in enumerate(b.column("text")):
                for n_words, found in feature_buckets(text.as_py() or b"", longest_run):
                    out[i] += n_words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([b.column("id"), *map(pa.array, out.T.copy())],
                                             names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = materialize(texts.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
                         .withColumn("score", F.col("weight") + gumbel_noise("id", seed)))
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    columns = ["id", "n_features", "weight", "score"]
    ranked = exact_ranks(scored.where(enough).select(*columns), "score", "id")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~enough).select(*columns), allowMissingColumns=True)
            .withColumnRenamed("id", id_col))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's weight towards the benchmark texts, and its rank if it is drawn."""
    return importance_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
