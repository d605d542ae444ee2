"""Streaming jobs over the item-line table, each run until its input is exhausted.

The table's files are read as a replayable stream with the fixed line schema.
Each job gets a fresh folder under the session's shared checkpoint folder
(``checkpoint`` for the query, ``state`` for its outputs) unless the caller
passes one, and returns a batch DataFrame over the committed outputs.
Passing the same folder again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import frequency as fq
from ..operators import sketch as sk
from ..session import new_work_dir
from ..sources.tables import SCHEMAS, Tables, table_path
from ..streaming import bounded_state, jobs
from ..streaming.runner import _fs, _local


def _is_dir(spark: SparkSession, path: str) -> bool:
    local = _local(path)
    if local is not None:
        import os
        return os.path.isdir(local)
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A table as a file stream under its fixed schema (a folder of files, or one file).

    A long history is read in micro-batches of ``max_files_per_trigger`` files.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def item_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item-line table as a file stream."""
    return table_stream(spark, data_dir, "item_lines")


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    root = work_dir or new_work_dir(spark, name)
    return root.rstrip("/") + "/state", root.rstrip("/") + "/checkpoint"


def launch_dicts(specs: DataFrame) -> list[dict]:
    """The launch table as parameter dicts (a small, fixed table)."""
    return [r.asDict() for r in specs.orderBy("spec_id").collect()]


def stream_length(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final running length and invalid lines of each port's stream."""
    state, ckpt = _dirs(spark, "stream-length", work_dir)
    jobs.running_lengths(item_table_stream(spark, data_dir), state, ckpt)
    return jobs.read_running_lengths(spark, state).select("port", "n_total", "n_invalid")


def stream_frequencies(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final running histogram of every launch's in-interval items."""
    t = Tables(spark, data_dir)
    state, ckpt = _dirs(spark, "stream-frequencies", work_dir)
    jobs.running_frequencies(item_table_stream(spark, data_dir), t.sketch_specs, state, ckpt)
    return jobs.read_running_frequencies(spark, state).select("spec_id", "item", "freq")


def stream_sketch(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final running Count Sketch cells of every launch, zeros included."""
    t = Tables(spark, data_dir)
    specs = t.sketch_specs
    rows = sk.sketch_rows(specs, t.hash_coeffs)
    state, ckpt = _dirs(spark, "stream-sketch", work_dir)
    jobs.running_sketch(item_table_stream(spark, data_dir), specs, rows, state, ckpt)
    return sk.dense_cells(jobs.read_running_sketch(spark, state), rows)


def item_stream_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-(port, batch, item) counts written as durable per-batch deltas."""
    state, ckpt = _dirs(spark, "item-ingest", work_dir)
    jobs.ingest_item_deltas(item_table_stream(spark, data_dir), state, ckpt)
    return jobs.read_item_deltas(spark, state).select("port", "batch_id", "item", "n")


def _bounded(spark: SparkSession, data_dir: str, name: str, specs: DataFrame, with_sketch: bool,
             work_dir: str | None) -> tuple[dict[str, DataFrame], DataFrame | None]:
    t = Tables(spark, data_dir)
    rows = sk.sketch_rows(specs, t.hash_coeffs) if with_sketch else None
    state, ckpt = _dirs(spark, name, work_dir)
    jobs.bounded_launches(item_table_stream(spark, data_dir), launch_dicts(specs), state, ckpt, rows)
    return jobs.read_bounded(spark, state), rows


def _accepted_summary(specs: DataFrame, state: dict[str, DataFrame]) -> DataFrame:
    lengths = state["lengths"].groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("n_batches"), F.sum("n_items").alias("n_total"))
    mom = fq.f2_moments(state["freqs"], "spec_id")
    return (specs.select("spec_id").join(lengths, "spec_id", "left").join(mom, "spec_id", "left")
            .select("spec_id",
                    *[F.coalesce(F.col(src), F.lit(0)).cast("long").alias(dst) for src, dst in
                      (("n_batches", "n_batches"), ("n_total", "n_total"), ("length", "n_in_range"),
                       ("distinct", "n_distinct"))],
                    F.coalesce("f2", F.lit(0)).alias("f2")))


def stream_bounded(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """What the admitted batches of each thresholded launch hold."""
    specs = Tables(spark, data_dir).sketch_specs.where(F.col("max_items").isNotNull())
    state, _ = _bounded(spark, data_dir, "stream-bounded", specs, False, work_dir)
    return _accepted_summary(specs, state).withColumn("f2", F.col("f2").cast("long"))


def stream_sketch_report(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Accuracy report of every launch over its admitted stream."""
    specs = Tables(spark, data_dir).sketch_specs
    state, rows = _bounded(spark, data_dir, "stream-report", specs, True, work_dir)
    summary = _accepted_summary(specs, state)
    freqs, cells = state["freqs"], state["cells"]
    est = sk.estimate_frequencies(freqs, cells, rows)
    k = specs.select("spec_id", "top_k")
    k_max = int(specs.agg(F.max("top_k")).first()[0] or 0)
    top = fq.ranked_top_k(freqs.join(k, "spec_id"), "top_k", "spec_id", k_max)
    err = sk.top_k_error(top, est, specs)
    f2 = sk.estimate_f2(cells, rows)
    return (summary.join(err, "spec_id", "left").join(f2, "spec_id", "left")
            .select("spec_id", "n_batches", "n_total", "n_in_range", "n_distinct", "k_used",
                    "avg_rel_error", fq.normalised("f2", "n_in_range").alias("f2_norm"),
                    fq.normalised("f2_estimate", "n_in_range").alias("f2_est_norm")))


def stream_top_k_report(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Top-K items of every launch's admitted stream with their estimates."""
    specs = Tables(spark, data_dir).sketch_specs
    state, rows = _bounded(spark, data_dir, "stream-top-k", specs, True, work_dir)
    freqs, cells = state["freqs"], state["cells"]
    k = specs.select("spec_id", "top_k")
    k_max = int(specs.agg(F.max("top_k")).first()[0] or 0)
    top = fq.ranked_top_k(freqs.join(k, "spec_id"), "top_k", "spec_id", k_max)
    est = sk.estimate_frequencies(top.select("spec_id", "item", "freq"), cells, rows)
    return (top.join(est.select("spec_id", "item", "estimate"), ["spec_id", "item"])
            .select("spec_id", "rank", "item", "freq", "estimate"))


def stream_heavy_hitters(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Heavy hitters of every launch's admitted stream.

    The stream runs under each launch's stop rule, keeping the running
    histogram and sketch cells; an observed item is reported when its sketch
    estimate reaches one percent of the admitted in-interval length.  Only
    the committed state is read back, so a restarted stream reports the same
    items.
    """
    specs = Tables(spark, data_dir).sketch_specs
    state, rows = _bounded(spark, data_dir, "stream-heavy", specs, True, work_dir)
    freqs, cells = state["freqs"], state["cells"]
    est = sk.estimate_frequencies(freqs, cells, rows)
    return sk.heavy_hitters(est, fq.f2_moments(freqs, "spec_id")).select(
        F.col("spec_id").cast("int"), "item", F.col("freq").cast("long"), "estimate")


def minute_top_items(spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most frequent items of each port in every minute, late lines included."""
    state, ckpt = _dirs(spark, "minute-items", work_dir)
    jobs.ingest_minute_counts(item_table_stream(spark, data_dir), state, ckpt)
    return fq.ranked_top_k(jobs.read_minute_counts(spark, state), k, ["port", "minute"])


def sketch_window_f2(spark: SparkSession, data_dir: str, work_dir: str | None = None, minutes: int = 5) -> DataFrame:
    """Normalised second moment of each launch's last ``minutes``, from one saved sketch per minute."""
    t = Tables(spark, data_dir)
    specs = t.sketch_specs
    rows = sk.sketch_rows(specs, t.hash_coeffs)
    state, ckpt = _dirs(spark, "minute-sketches", work_dir)
    jobs.ingest_minute_sketches(item_table_stream(spark, data_dir), specs, rows, state, ckpt)
    return sk.window_f2(*jobs.read_minute_sketches(spark, state), minutes)


def stream_frequent_items(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Items that make up one percent of their port's stream, from 400 counters for each port."""
    state, ckpt = _dirs(spark, "frequent-items", work_dir)
    bounded_state.frequent_items(item_table_stream(spark, data_dir), state, ckpt)
    return bounded_state.read_frequent_items(spark, state)


def edge_stream_triangles(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          sizes: tuple[int, ...] = (20_000, 100_000), seed: int = 0) -> DataFrame:
    """Triangles of each graph estimated from samples of fixed size of its edge stream."""
    state, ckpt = _dirs(spark, "edge-sample", work_dir)
    bounded_state.sampled_edges(table_stream(spark, data_dir, "edges"), state, ckpt, max(sizes), seed)
    return bounded_state.sampled_triangles(spark, state, list(sizes))
