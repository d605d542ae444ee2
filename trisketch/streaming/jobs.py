"""Streaming jobs over item lines.

Four shapes, all restartable from their checkpoint:

* ``ingest_item_deltas``: every micro-batch writes its per-(port, batch,
  item) counts and per-(port, batch) invalid counts as epoch-keyed deltas.
* ``running_lengths`` / ``running_frequencies`` / ``running_sketch``:
  Structured Streaming aggregations whose state is the running result; the
  sketch's state is at most ``depth * width`` cells per launch.
* ``ingest_minute_counts`` / ``ingest_minute_sketches``: counts and sketches by
  the minute in which lines were received, late ones included.
* ``bounded_launches``: the stop rule.  A launch admits the logical batches
  before which fewer than ``max_items`` items came.  Each epoch saves the
  lengths of the batches admitted so far and writes histogram and sketch
  deltas by batch, so that length, histogram and sketch stop on the same
  batch, however files split or order the batches.

Logical batches are the ``batch_id`` of each line (the receiver's one-second
batches); a micro-batch may hold several of them, taken in ``batch_id``
order.  A socket line has no ``batch_id`` and takes the micro-batch id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import affine_hash, sign_hash
from ..session import materialize, task_count
from ..sources.items import parse_items
from .epochs import commit_epoch, last_epoch, latest_per_key, read_epochs, read_snapshot, write_epoch
from .runner import guard_state, run_to_completion, start_available_now


def _parsed(df: DataFrame, epoch_id: int) -> DataFrame:
    p = parse_items(df)
    return p.withColumn("batch_id", F.coalesce(F.col("batch_id"), F.lit(int(epoch_id)).cast("long")))


# --- per-batch deltas -----------------------------------------------------

def ingest_item_deltas(stream: DataFrame, root: str, checkpoint: str,
                       timeout_s: float | None = None, should_stop=None) -> None:
    """Write ``deltas`` (port, batch_id, item, n) and ``invalid`` per epoch."""

    def sink(df: DataFrame, epoch_id: int) -> None:
        p = _parsed(df, epoch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            deltas = (p.where(F.col("item").isNotNull())
                      .groupBy("port", "batch_id", "item").agg(F.count(F.lit(1)).alias("n")))
            invalid = (p.groupBy("port", "batch_id")
                       .agg(F.count_if(F.col("item").isNull()).alias("n_invalid"),
                            F.count_if(F.col("item").isNotNull()).alias("n_items")))
            write_epoch(deltas, root, "deltas", epoch_id)
            write_epoch(invalid, root, "invalid", epoch_id)
            commit_epoch(p.sparkSession, root, epoch_id)
        finally:
            p.unpersist()

    q = start_available_now(stream, checkpoint, sink)
    run_to_completion(q, timeout_s, should_stop)


def read_item_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Committed deltas summed per ``(port, batch_id, item)``."""
    d = read_epochs(spark, root, "deltas", "port int, batch_id bigint, item bigint, n bigint")
    return d.groupBy("port", "batch_id", "item").agg(F.sum("n").cast("long").alias("n"))


def read_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Committed ``(port, batch_id, n_items, n_invalid)``."""
    d = read_epochs(spark, root, "invalid", "port int, batch_id bigint, n_invalid bigint, n_items bigint")
    return d.groupBy("port", "batch_id").agg(F.sum("n_items").cast("long").alias("n_items"),
                                             F.sum("n_invalid").cast("long").alias("n_invalid"))


# --- stateful running results ---------------------------------------------

def _snapshot_sink(root: str, table: str):
    def sink(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, root, table, epoch_id)
        commit_epoch(df.sparkSession, root, epoch_id)
    return sink


def running_lengths(stream: DataFrame, root: str, checkpoint: str,
                    timeout_s: float | None = None, should_stop=None) -> None:
    """Running ``(port, n_total, n_invalid)`` over the whole stream."""
    p = parse_items(stream)
    agg = p.groupBy("port").agg(F.count_if(F.col("item").isNotNull()).alias("n_total"),
                                F.count_if(F.col("item").isNull()).alias("n_invalid"))
    q = start_available_now(agg, checkpoint, _snapshot_sink(root, "lengths"), "update")
    run_to_completion(q, timeout_s, should_stop)


def read_running_lengths(spark: SparkSession, root: str) -> DataFrame:
    d = read_epochs(spark, root, "lengths", "port int, n_total bigint, n_invalid bigint")
    return latest_per_key(d, ["port"], ["n_total", "n_invalid"])


def _launch_items(stream: DataFrame, specs: DataFrame) -> DataFrame:
    p = parse_items(stream).where(F.col("item").isNotNull())
    s = specs.select("spec_id", "port", "range_lo", "range_hi")
    return (p.join(s, "port")
            .where(F.col("item").between(F.col("range_lo"), F.col("range_hi")))
            .select("spec_id", "item"))


def running_frequencies(stream: DataFrame, specs: DataFrame, root: str, checkpoint: str,
                        timeout_s: float | None = None, should_stop=None) -> None:
    """Running exact histogram ``(spec_id, item, freq)``; entries never expire."""
    agg = _launch_items(stream, specs).groupBy("spec_id", "item").agg(F.count(F.lit(1)).alias("freq"))
    q = start_available_now(agg, checkpoint, _snapshot_sink(root, "freqs"), "update")
    run_to_completion(q, timeout_s, should_stop)


def read_running_frequencies(spark: SparkSession, root: str) -> DataFrame:
    d = read_epochs(spark, root, "freqs", "spec_id int, item bigint, freq bigint")
    return latest_per_key(d, ["spec_id", "item"], ["freq"])


def sketch_params(spark: SparkSession, rows: DataFrame) -> dict:
    """Depth, width and coefficients of every launch, for the state guard."""
    out: dict = {}
    for r in rows.orderBy("spec_id", "row_id").collect():
        out.setdefault(str(r["spec_id"]), []).append(
            [r["row_id"], r["width"], r["a"], r["b"], r["c3"], r["c2"], r["c1"], r["c0"]])
    return out


def running_sketch(stream: DataFrame, specs: DataFrame, rows: DataFrame, root: str,
                   checkpoint: str, timeout_s: float | None = None, should_stop=None) -> None:
    """Running Count Sketch cells ``(spec_id, row_id, bucket, counter)``.

    The streaming state holds one row per touched cell, at most
    ``depth * width`` per launch; no histogram is kept.  The launch
    parameters are recorded beside the checkpoint and a restart under other
    ones is refused.
    """
    spark = stream.sparkSession
    guard_state(spark, checkpoint, sketch_params(spark, rows))
    items = _launch_items(stream, specs)
    probes = items.join(rows, "spec_id").select(
        "spec_id", "row_id",
        affine_hash(F.col("item"), F.col("a"), F.col("b"), F.col("width")).alias("bucket"),
        sign_hash(F.col("item"), F.col("c3"), F.col("c2"), F.col("c1"), F.col("c0")).alias("sign"))
    agg = probes.groupBy("spec_id", "row_id", "bucket").agg(
        F.sum(F.col("sign").cast("long")).alias("counter"))
    q = start_available_now(agg, checkpoint, _snapshot_sink(root, "cells"), "update")
    run_to_completion(q, timeout_s, should_stop)


def read_running_sketch(spark: SparkSession, root: str) -> DataFrame:
    d = read_epochs(spark, root, "cells", "spec_id int, row_id int, bucket int, counter bigint")
    return latest_per_key(d, ["spec_id", "row_id", "bucket"], ["counter"])


# --- item counts and sketches by minute -------------------------------------

def _minute() -> F.Column:
    return F.date_trunc("minute", "received_at").alias("minute")


def ingest_minute_counts(stream: DataFrame, root: str, checkpoint: str,
                         timeout_s: float | None = None, should_stop=None) -> None:
    """Write ``minute_counts`` (port, minute, item, n) per epoch.

    An item belongs to the minute in which it was received, whichever batch
    brings it; a late line adds to its minute when it comes.
    """
    def sink(df: DataFrame, epoch_id: int) -> None:
        counts = (parse_items(df, on_error="drop").groupBy("port", _minute(), "item")
                  .agg(F.count(F.lit(1)).alias("n")))
        write_epoch(counts, root, "minute_counts", epoch_id)
        commit_epoch(df.sparkSession, root, epoch_id)

    run_to_completion(start_available_now(stream, checkpoint, sink), timeout_s, should_stop)


def read_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Committed ``(port, minute, item, freq)``, late lines included."""
    d = read_epochs(spark, root, "minute_counts", "port int, minute timestamp, item bigint, n bigint")
    return d.groupBy("port", "minute", "item").agg(F.sum("n").cast("long").alias("freq"))


def ingest_minute_sketches(stream: DataFrame, specs: DataFrame, rows: DataFrame, root: str, checkpoint: str,
                           timeout_s: float | None = None, should_stop=None) -> None:
    """Write one Count Sketch per launch and minute, as ``minute_cells``, and its length per epoch.

    Sketches add up, so those of neighbouring minutes answer for any longer
    window.  A restart under other launch parameters is refused.
    """
    spark = stream.sparkSession
    guard_state(spark, checkpoint, sketch_params(spark, rows))
    bounds = specs.select("spec_id", "port", "range_lo", "range_hi")

    def sink(df: DataFrame, epoch_id: int) -> None:
        items = parse_items(df, on_error="drop").select("port", _minute(), "item").join(bounds, "port")
        freqs = materialize(items.where(F.col("item").between(F.col("range_lo"), F.col("range_hi")))
                            .groupBy("spec_id", "minute", "item").agg(F.count(F.lit(1)).alias("freq")))
        cells = (freqs.join(rows, "spec_id")
                 .select("spec_id", "minute", "row_id",
                         affine_hash("item", F.col("a"), F.col("b"), F.col("width")).alias("bucket"),
                         (sign_hash("item", F.col("c3"), F.col("c2"), F.col("c1"), F.col("c0")).cast("long")
                          * F.col("freq")).alias("delta"))
                 .groupBy("spec_id", "minute", "row_id", "bucket").agg(F.sum("delta").alias("counter")))
        write_epoch(cells, root, "minute_cells", epoch_id)
        write_epoch(freqs.groupBy("spec_id", "minute").agg(F.sum("freq").alias("n")), root, "minute_lengths", epoch_id)
        commit_epoch(df.sparkSession, root, epoch_id)

    run_to_completion(start_available_now(stream, checkpoint, sink), timeout_s, should_stop)


def read_minute_sketches(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Committed ``(spec_id, minute, row_id, bucket, counter)`` and ``(spec_id, minute, n)``."""
    cells = read_epochs(spark, root, "minute_cells",
                        "spec_id int, minute timestamp, row_id int, bucket int, counter bigint")
    lengths = read_epochs(spark, root, "minute_lengths", "spec_id int, minute timestamp, n bigint")
    return (cells.groupBy("spec_id", "minute", "row_id", "bucket").agg(F.sum("counter").cast("long").alias("counter")),
            lengths.groupBy("spec_id", "minute").agg(F.sum("n").cast("long").alias("n")))


# --- the stop rule ----------------------------------------------------------

LENGTHS = "spec_id int, batch_id bigint, n_items bigint"


class _BoundedSink:
    """``foreachBatch`` body of :func:`bounded_launches`."""

    def __init__(self, root: str, launches: list[dict], rows: DataFrame | None,
                 keep_histogram: bool, in_order: bool):
        self.root = root
        self.launches = launches
        self.rows = rows
        self.keep_histogram = keep_histogram
        self.in_order = in_order
        self.finished = False

    def _admitted(self, found: DataFrame, launches: DataFrame, epoch_id: int) -> DataFrame:
        """``(spec_id, batch_id, n_items)``: each launch's batches below its threshold so far.

        A batch that is not admitted now never will be: what comes later can
        only add to the items before it.
        """
        spark = found.sparkSession
        saved = read_snapshot(spark, self.root, "lengths", LENGTHS, epoch_id - 1)
        lengths = saved.unionByName(found).groupBy("spec_id", "batch_id").agg(F.sum("n_items").alias("n_items"))
        w = Window.partitionBy("spec_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("n_items").over(w), F.lit(0))
        return (lengths.join(launches.select("spec_id", "max_items"), "spec_id").withColumn("before", before)
                .where(F.col("max_items").isNull() | (F.col("before") < F.col("max_items")))
                .select("spec_id", "batch_id", "n_items"))

    def _all_crossed(self, admitted: DataFrame, found: DataFrame, launches: DataFrame) -> bool:
        """Whether each launch has reached its threshold and seen a later batch."""
        total = admitted.groupBy("spec_id").agg(F.sum("n_items").alias("total"), F.max("batch_id").alias("last"))
        newest = found.groupBy("spec_id").agg(F.max("batch_id").alias("newest"))
        done = (F.col("total") >= F.col("max_items")) & (F.col("newest") > F.col("last"))
        state = launches.join(total, "spec_id", "left").join(newest, "spec_id", "left")
        return state.where(~F.coalesce(done, F.lit(False))).isEmpty()

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        # Broadcast, as joins by port would bring all items of a port to one task.
        launches = F.broadcast(spark.createDataFrame(
            [(x["spec_id"], x["port"], x["range_lo"], x["range_hi"], x["max_items"]) for x in self.launches],
            "spec_id int, port int, range_lo bigint, range_hi bigint, max_items bigint"))
        # Counted once: lengths, histogram and sketch all follow from it.
        # Kept in order of batches, so that a task adds up sketch cells of few of them.
        tasks = task_count(spark, df.count())
        counts = materialize(_parsed(df.repartition(tasks, *df.columns), epoch_id).where(F.col("item").isNotNull())
                             .groupBy("port", "batch_id", "item").agg(F.count(F.lit(1)).alias("n"))
                             .repartitionByRange(tasks, "batch_id", "port", "item"))
        found = (counts.groupBy("port", "batch_id").agg(F.sum("n").alias("n_items"))
                 .join(launches.select("spec_id", "port"), "port").select("spec_id", "batch_id", "n_items"))
        admitted = materialize(self._admitted(found, launches, epoch_id))
        freqs = (counts.join(launches, "port")
                 .where(F.col("item").between(F.col("range_lo"), F.col("range_hi")))
                 .join(admitted.select("spec_id", "batch_id"), ["spec_id", "batch_id"], "left_semi")
                 .select("spec_id", "batch_id", "item", F.col("n").alias("freq")))
        if self.keep_histogram:
            write_epoch(freqs, self.root, "freqs", epoch_id)
        if self.rows is not None:
            probes = freqs.join(F.broadcast(self.rows), "spec_id").select(
                "spec_id", "batch_id", "row_id",
                affine_hash(F.col("item"), F.col("a"), F.col("b"), F.col("width")).alias("bucket"),
                (sign_hash(F.col("item"), F.col("c3"), F.col("c2"), F.col("c1"), F.col("c0"))
                 .cast("long") * F.col("freq")).alias("delta"))
            cells = probes.groupBy("spec_id", "batch_id", "row_id", "bucket").agg(F.sum("delta").alias("counter"))
            write_epoch(cells, self.root, "cells", epoch_id)
        write_epoch(admitted.coalesce(1), self.root, "lengths", epoch_id)
        commit_epoch(spark, self.root, epoch_id)
        self.finished = self.in_order and self._all_crossed(admitted, found, launches)


def bounded_launches(stream: DataFrame, launches: list[dict], root: str, checkpoint: str,
                     rows: DataFrame | None = None, keep_histogram: bool = True,
                     timeout_s: float | None = None, in_order: bool = False) -> None:
    """Run the stop rule for every launch over one stream.

    ``launches`` are dicts with ``spec_id``, ``port``, ``range_lo``,
    ``range_hi`` and ``max_items`` (None: no threshold).  ``rows`` are the
    sketch rows of the launches (omit to keep only lengths and the
    histogram).  Files may bring batches in any order.  Only with ``in_order``,
    for a source that brings them by rising ``batch_id``, does the query stop
    as soon as every launch has crossed its threshold and seen a later batch.
    """
    spark = stream.sparkSession
    params = {"launches": sorted(launches, key=lambda x: x["spec_id"]),
              "rows": sketch_params(spark, rows) if rows is not None else None,
              "histogram": keep_histogram}
    guard_state(spark, checkpoint, params)
    sink = _BoundedSink(root, launches, rows, keep_histogram, in_order)
    q = start_available_now(stream, checkpoint, sink)
    run_to_completion(q, timeout_s, should_stop=lambda: sink.finished)


def read_bounded(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Lengths, freqs and cells of the batches that :func:`bounded_launches` admitted in the end."""
    lengths = read_snapshot(spark, root, "lengths", LENGTHS, last_epoch(spark, root))
    batches = lengths.select("spec_id", "batch_id")
    keys = ["spec_id", "batch_id"]
    freqs = read_epochs(spark, root, "freqs", "spec_id int, batch_id bigint, item bigint, freq bigint")
    cells = read_epochs(spark, root, "cells", "spec_id int, batch_id bigint, row_id int, bucket int, counter bigint")
    return {
        "lengths": lengths,
        "freqs": freqs.join(batches, keys, "left_semi").groupBy("spec_id", "item")
        .agg(F.sum("freq").cast("long").alias("freq")),
        "cells": cells.join(batches, keys, "left_semi").groupBy("spec_id", "row_id", "bucket")
        .agg(F.sum("counter").cast("long").alias("counter")),
    }
