"""Batch jobs over received item lines: parsing, exact statistics, Count Sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import frequency as fq
from ..operators import sketch as sk
from ..session import materialize
from ..sources.items import parse_items
from ..sources.tables import Tables

# First one-second batch of the stream's second five minutes.
SECOND_HALF = 300


def port_items(t: Tables) -> DataFrame:
    """``(port, batch_id, item)`` of every valid line."""
    return (parse_items(t.item_lines.select("port", "batch_id", "line"))
            .where(F.col("item").isNotNull()).select("port", "batch_id", "item"))


def launch_frequencies(t: Tables, specs: DataFrame | None = None) -> DataFrame:
    """``(spec_id, item, freq)`` of every launch over the whole stream."""
    specs = specs if specs is not None else t.sketch_specs
    per_port = fq.item_frequencies(port_items(t), "port")
    return fq.spec_frequencies(per_port, specs)


def _k_max(specs: DataFrame) -> int:
    return int(specs.agg(F.max("top_k")).first()[0] or 0)


def item_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received line with its 64-bit item, or null."""
    lines = Tables(spark, data_dir).item_lines
    return parse_items(lines).select("port", "batch_id", "received_at", "line", "item")


def item_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, invalid and blank lines per port, with item range and batches."""
    p = parse_items(Tables(spark, data_dir).item_lines)
    ok = F.col("item").isNotNull()
    per_batch = (p.groupBy("port", "batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(ok).alias("n_items"),
        F.count_if(F.col("blank")).alias("n_blank"),
        F.min("item").alias("min_item"), F.max("item").alias("max_item")))
    return per_batch.groupBy("port").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_items").cast("long").alias("n_items"),
        (F.sum("n_lines") - F.sum("n_items")).cast("long").alias("n_invalid"),
        F.sum("n_blank").cast("long").alias("n_blank"),
        F.count_if(F.col("n_items") > 0).cast("long").alias("n_batches"),
        F.min("min_item").alias("min_item"), F.max("max_item").alias("max_item"))


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact frequency of every in-interval item per launch."""
    return launch_frequencies(Tables(spark, data_dir))


def _stats(t: Tables, specs: DataFrame, freqs: DataFrame) -> DataFrame:
    totals = port_items(t).groupBy("port").agg(F.count(F.lit(1)).alias("n_total"))
    mom = fq.f2_moments(freqs, "spec_id")
    return (specs.select("spec_id", "port").join(totals, "port", "left").join(mom, "spec_id", "left")
            .select("spec_id",
                    F.coalesce("n_total", F.lit(0)).cast("long").alias("n_total"),
                    F.coalesce("length", F.lit(0)).cast("long").alias("n_in_range"),
                    F.coalesce("distinct", F.lit(0)).cast("long").alias("n_distinct"),
                    F.coalesce("f2", F.lit(0)).cast("long").alias("f2")))


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, in-interval and distinct in-interval items per launch."""
    t = Tables(spark, data_dir)
    specs = t.sketch_specs
    return _stats(t, specs, launch_frequencies(t, specs)).select("spec_id", "n_total", "n_in_range", "n_distinct")


def exact_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact second moment of in-interval items, raw and normalised."""
    t = Tables(spark, data_dir)
    specs = t.sketch_specs
    s = _stats(t, specs, launch_frequencies(t, specs))
    return s.select("spec_id", "f2", fq.normalised("f2", "n_in_range").alias("f2_norm"))


def _top(freqs: DataFrame, specs: DataFrame) -> DataFrame:
    k = specs.select("spec_id", "top_k")
    return fq.ranked_top_k(freqs.join(k, "spec_id"), "top_k", "spec_id", _k_max(specs))


def top_k_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The K most frequent in-interval items per launch."""
    t = Tables(spark, data_dir)
    specs = t.sketch_specs
    return _top(launch_frequencies(t, specs), specs).select("spec_id", "rank", "item", "freq")


def _rows(t: Tables, specs: DataFrame, sign: str = "independent") -> DataFrame:
    return sk.sketch_rows(specs, t.hash_coeffs, sign)


def item_hash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and sign of every observed in-interval item in each sketch row."""
    t = Tables(spark, data_dir)
    specs = t.sketch_specs
    probes = sk.item_hash_rows(launch_frequencies(t, specs), _rows(t, specs))
    return probes.select("spec_id", "item", "row_id", "bucket", "sign")


def _cells(t: Tables, specs: DataFrame, sign: str = "independent") -> tuple[DataFrame, DataFrame, DataFrame]:
    freqs = launch_frequencies(t, specs)
    rows = _rows(t, specs, sign)
    return freqs, rows, sk.build_sketch(freqs, rows)


def sketch_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Count Sketch cell of every launch, per-row signs."""
    t = Tables(spark, data_dir)
    _, rows, cells = _cells(t, t.sketch_specs)
    return sk.dense_cells(cells, rows)


def sketch_cells_shared_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Sketch cells with row 0's sign in every row."""
    t = Tables(spark, data_dir)
    _, rows, cells = _cells(t, t.sketch_specs, "shared")
    return sk.dense_cells(cells, rows)


def sketch_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact frequency beside the Count Sketch estimate of every observed item."""
    t = Tables(spark, data_dir)
    freqs, rows, cells = _cells(t, t.sketch_specs)
    return sk.estimate_frequencies(freqs, cells, rows).select("spec_id", "item", "freq", "estimate")


def sketch_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated and exact second moment per launch."""
    t = Tables(spark, data_dir)
    freqs, rows, cells = _cells(t, t.sketch_specs)
    return sk.f2_report(cells, rows, fq.f2_moments(freqs, "spec_id").withColumnRenamed("length", "length"))


def _top_k_error(t: Tables, specs: DataFrame) -> DataFrame:
    freqs, rows, cells = _cells(t, specs)
    est = sk.estimate_frequencies(freqs, cells, rows)
    return sk.top_k_error(_top(freqs, specs), est, specs)


def top_k_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean relative error of the estimates over each launch's top K."""
    t = Tables(spark, data_dir)
    return _top_k_error(t, t.sketch_specs)


SWEEP_PORT = 8886
SWEEP_RANGE = (1, 200)
SWEEP_DEPTHS = (1, 3, 5, 7)
SWEEP_WIDTHS = (16, 64, 256, 1024)
SWEEP_K = 10


def sketch_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 error and normalised F2 estimate over a depth-by-width grid."""
    t = Tables(spark, data_dir)
    grid = [(i, SWEEP_PORT, d, w, SWEEP_RANGE[0], SWEEP_RANGE[1], SWEEP_K, None)
            for i, (d, w) in enumerate((d, w) for d in SWEEP_DEPTHS for w in SWEEP_WIDTHS)]
    specs = spark.createDataFrame(grid, t.sketch_specs.schema)
    freqs, rows, cells = _cells(t, specs)
    est = sk.estimate_frequencies(freqs, cells, rows)
    err = sk.top_k_error(_top(freqs, specs), est, specs)
    f2 = sk.f2_report(cells, rows, fq.f2_moments(freqs, "spec_id"))
    return (specs.select("spec_id", "depth", "width").join(err, "spec_id").join(f2, "spec_id")
            .select("depth", "width", "avg_rel_error", F.col("f2_estimate_norm").alias("f2_est_norm"),
                    F.col("f2_exact_norm")))


def sketch_sweep_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depth-by-width sweep for every launched interval, on every port.

    Each distinct ``(port, range_lo, range_hi, top_k)`` of the launch table
    is sketched under the whole grid of depths and widths, over the whole
    stream of its port.  Uniform, tied and skewed streams trade space for
    accuracy very differently, which one port alone cannot show.  The grid
    is exploded from the launch rows, so it grows with the launch table and
    never passes through the driver; the per-port histogram is built once
    and only its in-interval items are replicated per grid point.
    """
    t = Tables(spark, data_dir)
    n = len(SWEEP_DEPTHS) * len(SWEEP_WIDTHS)
    grid = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(d).alias("depth"), F.lit(w).alias("width"))
                     for i, (d, w) in enumerate((d, w) for d in SWEEP_DEPTHS for w in SWEEP_WIDTHS)])
    intervals = (t.sketch_specs.groupBy("port", "range_lo", "range_hi", "top_k")
                 .agg(F.min("spec_id").alias("first_spec")))
    specs = (intervals.select("*", F.explode(grid).alias("g"))
             .select((F.col("first_spec") * n + F.col("g.i")).cast("int").alias("spec_id"), "port",
                     F.col("g.depth").cast("int").alias("depth"), F.col("g.width").cast("int").alias("width"),
                     "range_lo", "range_hi", "top_k", F.lit(None).cast("long").alias("max_items")))
    freqs, rows, cells = _cells(t, specs)
    est = sk.estimate_frequencies(freqs, cells, rows)
    err = sk.top_k_error(_top(freqs, specs), est, specs)
    f2 = sk.f2_report(cells, rows, fq.f2_moments(freqs, "spec_id"))
    return (specs.join(err, "spec_id", "left").join(f2, "spec_id", "left")
            .select("port", "range_lo", "range_hi", "top_k", "depth", "width",
                    "avg_rel_error",
                    F.col("f2_estimate_norm").alias("f2_est_norm"), "f2_exact_norm"))


def sketch_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed items whose estimate reaches one percent of the in-interval length."""
    t = Tables(spark, data_dir)
    freqs, rows, cells = _cells(t, t.sketch_specs)
    est = sk.estimate_frequencies(freqs, cells, rows)
    return sk.heavy_hitters(est, fq.f2_moments(freqs, "spec_id"))


def sketch_bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items and occurrences colliding in each touched sketch cell."""
    t = Tables(spark, data_dir)
    specs = t.sketch_specs
    return sk.bucket_load(launch_frequencies(t, specs), _rows(t, specs))


def _batch_items(t: Tables) -> DataFrame:
    return port_items(t).groupBy("port", "batch_id").agg(F.count(F.lit(1)).alias("n_items"))


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per port and batch, and the running length after each batch."""
    b = _batch_items(Tables(spark, data_dir))
    w = Window.partitionBy("port").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return b.select("port", "batch_id", "n_items", F.sum("n_items").over(w).cast("long").alias("running_total"))


def stream_batch_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the stop rule admits each batch of each thresholded launch."""
    t = Tables(spark, data_dir)
    specs = t.sketch_specs.where(F.col("max_items").isNotNull()).select("spec_id", "port", "max_items")
    b = _batch_items(t).join(specs, "port")
    w = Window.partitionBy("spec_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_items").over(w), F.lit(0)).cast("long")
    return (b.select("spec_id", "batch_id", "n_items", before.alias("items_before"), "max_items")
            .select("spec_id", "batch_id", "n_items", "items_before",
                    (F.col("items_before") < F.col("max_items")).alias("accepted")))


def item_rank_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of each port ranked by frequency, with the stream's share down to that rank."""
    freqs = materialize(fq.item_frequencies(port_items(Tables(spark, data_dir)), "port"))
    totals = freqs.groupBy("port").agg(F.sum("freq").alias("total"))
    return (fq.ranked_items(freqs, "port").join(totals, "port")
            .select("port", "rank", "item", "freq", "cumulative",
                    (F.col("cumulative") / F.col("total")).alias("share")))


def sketch_item_changes(spark: SparkSession, data_dir: str, from_batch: int = SECOND_HALF) -> DataFrame:
    """Items whose frequency changed most from ``from_batch`` on, by the difference of two sketches."""
    t = Tables(spark, data_dir)
    specs = t.sketch_specs
    later = F.col("batch_id") >= from_batch
    halves = materialize(port_items(t).groupBy("port", "item", later.alias("later"))
                         .agg(F.count(F.lit(1)).alias("freq")))
    earlier, after = (fq.spec_frequencies(halves.where(c), specs) for c in ("not later", "later"))
    return sk.largest_changes(earlier, after, _rows(t, specs), specs)
