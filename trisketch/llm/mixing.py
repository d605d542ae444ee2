"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target number of words, and so each of its documents a
fractional number of copies, target over size.  Rounding every document by
itself would miss the target by much.  Here documents are settled in pairs:
words pass at random from one to the other, the sum staying as it is, until one
of the two has a whole number of copies.  The other goes on to the next pair.
The expected number of copies of every document stays as it was, and at the end
only one document of a source is off.

The work is a tree.  A source's documents are split by hash into groups of
bounded size, however large the source is.  Each group leaves at most one open
document, and the next level pairs these.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

GROUP_ROWS = 10_000
FAN_IN = 64
# Copies this close to a whole number count as whole.
EPS = 1e-9


def word_counts(docs: DataFrame, keys: list[str], text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``(keys..., source, size)``: words between ASCII white space; 0 for a null text."""
    rows = docs.select(*keys, F.col(source_col).alias("source"), F.col(text_col).cast("binary").alias("_text"))

    def run(batches):
        for b in batches:
            n = [len(t.as_py().split()) if t.is_valid else 0 for t in b.column("_text")]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(n, pa.int64())], names=[*b.schema.names[:-1], "size"])

    return rows.mapInArrow(run, rows.drop("_text").schema.add("size", "long"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of ``(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn, and share
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source's size; what is cut there is shared among the others again.
    """
    spark = sources.sparkSession
    ranked = (sources.select("source", "source_size").sort(F.asc_nulls_last("source")).rdd.zipWithIndex()
              .map(lambda x: (x[0][0], float(weights[x[1] % len(weights)]))))
    schema = f"source {sources.schema['source'].dataType.simpleString()}, weight double"
    rows = materialize(spark.createDataFrame(ranked, schema)
                       .join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
                       .drop("s").withColumn("top", F.lit(float(most)) * F.col("source_size")))
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight.  It rises each time a source meets its top, and
    # each pass is one small aggregate over the sources.
    level, before = 0.0, None
    while level != before:
        before = level
        free = F.col("top") > F.col("weight") * F.lit(before)
        cut, open_weight = rows.agg(F.sum(F.when(~free, F.col("top"))), F.sum(F.when(free, F.col("weight")))).first()
        if not open_weight:
            break
        level = max(before, (share * total - (cut or 0.0)) / open_weight)
    return rows.withColumn("target", F.least("top", F.col("weight") * F.lit(level))).drop("weight", "top")


def settle(size: np.ndarray, copies: np.ndarray, rng: np.random.Generator, last: bool) -> tuple[np.ndarray, int]:
    """Round ``copies`` in pairs, keeping the sum of ``size * copies``.

    Returns the copies and the position of the one that is still fractional, or
    -1.  With ``last`` that one is rounded at random too.
    """
    out = np.round(copies)
    part = copies - np.floor(copies)
    todo = np.flatnonzero((part > EPS) & (part < 1 - EPS))
    if not len(todo):
        return out, -1
    draws = rng.random(len(todo)).tolist()
    base, w, x = np.floor(copies).tolist(), size.tolist(), part.tolist()
    i = int(todo[0])
    for j, draw in zip(todo[1:].tolist(), draws):
        up = min(w[i] * (1 - x[i]), w[j] * x[j])
        down = min(w[i] * x[i], w[j] * (1 - x[j]))
        words = up if draw * (up + down) < down else -down
        x[i] += words / w[i]
        x[j] -= words / w[j]
        if EPS < x[i] < 1 - EPS:
            i, done = i, j
        else:
            i, done = j, i
        out[done] = base[done] + round(x[done])
    if EPS < x[i] < 1 - EPS and not last:
        out[i] = base[i] + x[i]
        return out, i
    out[i] = base[i] + (draws[-1] < x[i])
    return out, -1


def _settle_group(order: list[str], seed: tuple[int, int], last: bool):
    """A function that settles the rows of one source and group, given as an Arrow table."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in order])
        name = repr((*seed, rows["source"][0].as_py(), rows["grp"][0].as_py()))
        rng = np.random.default_rng(zlib.crc32(name.encode()))
        size, copies = rows["size"].to_numpy().astype(float), rows["copies"].to_numpy()
        copies, left = settle(size, copies, rng, last)
        new = {"copies": copies, "open": np.arange(len(copies)) == left}
        return pa.table({c: new.get(c, rows[c]) for c in rows.column_names})

    return run


def mix(sized: DataFrame, keys: list[str], weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
        most: float = 2.0, seed: int = 0) -> DataFrame:
    """``(keys..., source, size, source_size, target, copies)`` for each row of ``sized``.

    ``sized`` comes from ``word_counts``.  ``copies`` is a whole number from 0 to
    ``most`` rounded up.  A document without words costs nothing and is taken
    once.  The same rows and seed give the same copies, however they are
    partitioned.  An empty table gives an empty result.
    """
    spark = sized.sparkSession
    sized = materialize(sized)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    totals = materialize(totals)
    targets = source_targets(totals.drop("n"), weights, share, most).withColumnRenamed("source", "s")
    per = materialize(targets.join(totals.select("source", "n"), F.col("s").eqNullSafe(F.col("source")))
                      .drop("source"))
    rows = (sized.join(per, F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumn("copies", F.when(F.col("size") == 0, F.lit(1.0))
                        .otherwise(F.col("target") / F.greatest("source_size", F.lit(1))))
            .withColumn("grp", F.pmod(F.xxhash64(*keys, "size"), F.ceil(F.col("n") / GROUP_ROWS)))
            .withColumn("open", F.lit(True)).drop("n"))
    groups = -(-(totals.agg(F.max("n")).first()[0] or 1) // GROUP_ROWS)
    done = None
    level = 0
    while True:
        last = groups == 1
        run = _settle_group([*keys, "size"], (seed, level), last)
        settled = materialize(rows.groupBy("source", "grp").applyInArrow(run, rows.schema))
        closed = settled.where(~F.col("open"))
        done = closed if done is None else done.unionByName(closed)
        if last:
            break
        rows = settled.where("open").withColumn("grp", F.floor(F.col("grp") / FAN_IN))
        groups, level = -(-groups // FAN_IN), level + 1
    return done.select(*keys, "source", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document.

    Sources weigh 3, 1, 2 in turn and share 150 % of all words; none is taken
    more than twice.
    """
    sized = word_counts(read_table(spark, data_dir, "documents"), ["doc_id"])
    return (mix(sized, ["doc_id"])
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))
