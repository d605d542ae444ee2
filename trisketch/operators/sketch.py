"""Count Sketch over item histograms, as sparse cell rows.

A sketch of depth ``D`` and width ``W`` is the table
``(row_id, bucket, counter)``; row ``j`` uses hash row ``j`` for its bucket
``((a*(x mod 8191) + b) mod 8191) mod W`` and, by default, its own sign
polynomial.  Building it is one aggregation of ``sign * freq`` over
``(launch, row, bucket)`` after the items are pre-aggregated, so the shuffle
carries at most ``D * W`` partial rows per map task and launch.  Because the
update is additive, the sketch of a union of streams is the sum of their
sketches.

Estimates join each item's ``D`` (row, bucket) probes to the cells.  The cell
table is bounded by ``D * W`` per launch, and adaptive execution measures it
after its aggregation: a small one is broadcast to the probes, a large one is
joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import affine_hash, sign_hash
from ..session import materialize
from .frequency import WIDE, normalised, require_hash_rows


def sketch_rows(specs: DataFrame, hash_coeffs: DataFrame, sign: str = "independent"
                ) -> DataFrame:
    """``(spec_id, row_id, width, a, b, c3, c2, c1, c0)`` for rows ``j < depth``.

    ``sign="shared"`` gives every row the sign polynomial of hash row 0,
    so all rows of a launch agree on an item's sign.  A depth beyond the hash rows
    is an error.
    """
    if sign not in ("independent", "shared"):
        raise ValueError("sign must be 'independent' or 'shared'")
    require_hash_rows(specs, "depth", hash_coeffs)
    h = hash_coeffs.select("row_id", "a", "b", "c3", "c2", "c1", "c0")
    rows = (specs.select("spec_id", "depth", "width")
            .join(h, F.col("row_id") < F.col("depth"))
            .select("spec_id", F.col("row_id").cast("int"), F.col("width").cast("int"),
                    "a", "b", "c3", "c2", "c1", "c0"))
    if sign == "shared":
        r0 = h.where(F.col("row_id") == 0).select(*[F.col(c).alias(c + "_0") for c in ("c3", "c2", "c1", "c0")])
        rows = (rows.drop("c3", "c2", "c1", "c0").crossJoin(r0)
                .select("spec_id", "row_id", "width", "a", "b",
                        *[F.col(c + "_0").alias(c) for c in ("c3", "c2", "c1", "c0")]))
    return rows


def item_hash_rows(freqs: DataFrame, rows: DataFrame) -> DataFrame:
    """``(spec_id, item, row_id, bucket, sign, freq)``: each item's probes."""
    return (freqs.join(rows, "spec_id")
            .select("spec_id", "item", "row_id",
                    affine_hash(F.col("item"), F.col("a"), F.col("b"), F.col("width")).alias("bucket"),
                    sign_hash(F.col("item"), F.col("c3"), F.col("c2"), F.col("c1"), F.col("c0")).alias("sign"),
                    "freq"))


def build_sketch(freqs: DataFrame, rows: DataFrame) -> DataFrame:
    """Sparse cells ``(spec_id, row_id, bucket, counter)`` touched by some item."""
    probes = item_hash_rows(freqs, rows)
    return (probes.groupBy("spec_id", "row_id", "bucket")
            .agg(F.sum(F.col("sign").cast("long") * F.col("freq")).alias("counter")))


def subtract_sketches(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Cells of ``later`` minus those of ``earlier``: the sketch of how much each item's frequency changed."""
    minus = earlier.withColumn("counter", -F.col("counter"))
    return (later.unionByName(minus).groupBy("spec_id", "row_id", "bucket")
            .agg(F.sum("counter").cast("long").alias("counter")))


def dense_cells(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Every cell of every row, absent cells as 0."""
    grid = rows.select("spec_id", "row_id",
                       F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("bucket"))
    return (grid.join(cells, ["spec_id", "row_id", "bucket"], "left")
            .select("spec_id", "row_id", F.col("bucket").cast("int"),
                    F.coalesce("counter", F.lit(0)).cast("long").alias("counter")))


def estimate_frequencies(freqs: DataFrame, cells: DataFrame, rows: DataFrame) -> DataFrame:
    """``(spec_id, item, freq, estimate)``: median over rows of sign * counter.

    Missing cells count as 0; the median of an even depth averages the
    middle two, and the estimate is not clamped.
    """
    probes = item_hash_rows(freqs, rows)
    joined = probes.join(cells, ["spec_id", "row_id", "bucket"], "left")
    val = F.col("sign").cast("long") * F.coalesce(F.col("counter"), F.lit(0))
    return (joined.groupBy("spec_id", "item", "freq")
            .agg(F.median(val.cast("double")).alias("estimate")))


def row_sums_of_squares(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """``(spec_id, row_id, sum_sq, nonzero_cells)`` for every sketch row."""
    c = F.col("counter").cast(WIDE)
    per = cells.groupBy("spec_id", "row_id").agg(
        F.sum(c * c).alias("sum_sq"),
        F.count_if(F.col("counter") != 0).alias("nonzero_cells"))
    return (rows.select("spec_id", "row_id").join(per, ["spec_id", "row_id"], "left")
            .select("spec_id", "row_id",
                    F.coalesce("sum_sq", F.lit(0).cast(WIDE)).alias("sum_sq"),
                    F.coalesce("nonzero_cells", F.lit(0)).cast("int").alias("nonzero_cells")))


def estimate_f2(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """``(spec_id, f2_estimate)``: median over rows of the sum of squared cells."""
    sums = row_sums_of_squares(cells, rows)
    return sums.groupBy("spec_id").agg(F.median(F.col("sum_sq").cast("double")).alias("f2_estimate"))


def window_f2(cells: DataFrame, lengths: DataFrame, minutes: int) -> DataFrame:
    """``(spec_id, minute, n_in_range, f2_est_norm)`` of the window that ends with each minute of ``lengths``.

    ``cells`` holds a sketch for each launch and minute; a window's sketch is the
    sum of those of its minutes.
    """
    ends = F.explode(F.sequence("minute", F.col("minute") + F.expr(f"interval {minutes - 1} minutes"),
                                F.expr("interval 1 minute"))).alias("end")
    there = lengths.select("spec_id", F.col("minute").alias("end"))
    n = (lengths.select("spec_id", ends, "n").join(there, ["spec_id", "end"], "left_semi")
         .groupBy("spec_id", "end").agg(F.sum("n").cast("long").alias("n_in_range")))
    c = F.col("counter").cast(WIDE)
    squares = (cells.select("spec_id", ends, "row_id", "bucket", "counter")
               .join(there, ["spec_id", "end"], "left_semi")
               .groupBy("spec_id", "end", "row_id", "bucket").agg(F.sum("counter").alias("counter"))
               .groupBy("spec_id", "end", "row_id").agg(F.sum(c * c).cast("double").alias("f2"))
               .groupBy("spec_id", "end").agg(F.median("f2").alias("f2")))
    return (n.join(squares, ["spec_id", "end"])
            .select("spec_id", F.col("end").alias("minute"), "n_in_range",
                    normalised("f2", "n_in_range").alias("f2_est_norm")))


def top_k_error(top: DataFrame, estimates: DataFrame, specs: DataFrame) -> DataFrame:
    """``(spec_id, k, k_used, avg_rel_error)`` over each launch's top items.

    The sum of ``|f - est| / f`` is divided by ``K`` even when fewer than
    ``K`` items exist; ``k_used`` says how many entered it.
    """
    j = top.join(estimates.select("spec_id", "item", "estimate"), ["spec_id", "item"])
    err = j.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("k_used"),
        F.sum(F.abs(F.col("freq") - F.col("estimate")) / F.col("freq")).alias("_s"))
    return (specs.select("spec_id", F.col("top_k").alias("k")).join(err, "spec_id", "left")
            .select("spec_id", F.col("k").cast("int"),
                    F.coalesce("k_used", F.lit(0)).cast("int").alias("k_used"),
                    (F.coalesce("_s", F.lit(0.0)) / F.col("k")).alias("avg_rel_error")))


def largest_changes(earlier: DataFrame, later: DataFrame, rows: DataFrame, specs: DataFrame) -> DataFrame:
    """``(spec_id, rank, item, freq_before, freq_after, change_estimate)``: each launch's top K changes.

    ``earlier`` and ``later`` are histograms of two parts of a stream.  Each is
    sketched, and the difference of the sketches estimates by how much every item
    of either part changed.  The largest estimates, up or down, are ranked first,
    ties to the smaller item.
    """
    cells = subtract_sketches(build_sketch(later, rows), build_sketch(earlier, rows))
    both = (earlier.select("spec_id", "item", F.col("freq").alias("before"), F.lit(0).cast("long").alias("after"))
            .unionByName(later.select("spec_id", "item", F.lit(0).cast("long").alias("before"),
                                      F.col("freq").alias("after")))
            .groupBy("spec_id", "item").agg(F.sum("before").alias("freq_before"), F.sum("after").alias("freq_after")))
    seen = materialize(both)
    change = (estimate_frequencies(seen.withColumn("freq", F.col("freq_after") - F.col("freq_before")), cells, rows)
              .select("spec_id", "item", F.col("estimate").alias("change_estimate")))
    most = int(specs.agg(F.max("top_k")).first()[0] or 0)
    rank = F.row_number().over(Window.partitionBy("spec_id").orderBy(F.desc(F.abs("change_estimate")), "item"))
    top = change.withColumn("rank", rank).where(F.col("rank") <= most)
    return (top.join(specs.select("spec_id", "top_k"), "spec_id").where(F.col("rank") <= F.col("top_k"))
            .join(seen, ["spec_id", "item"])
            .select("spec_id", F.col("rank").cast("int"), "item", "freq_before", "freq_after", "change_estimate"))


def heavy_hitters(estimates: DataFrame, lengths: DataFrame, share: float = 0.01) -> DataFrame:
    """Items whose estimate reaches ``share`` of the launch's in-interval length."""
    return (estimates.join(lengths.select("spec_id", "length"), "spec_id")
            .where(F.col("estimate") >= F.lit(share) * F.col("length"))
            .select("spec_id", "item", "freq", "estimate"))


def bucket_load(freqs: DataFrame, rows: DataFrame) -> DataFrame:
    """``(spec_id, row_id, bucket, n_items, n_occurrences)`` per touched cell."""
    probes = item_hash_rows(freqs, rows)
    return probes.groupBy("spec_id", "row_id", "bucket").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("freq").cast("long").alias("n_occurrences"))


def f2_report(cells: DataFrame, rows: DataFrame, moments: DataFrame) -> DataFrame:
    """``(spec_id, f2_estimate, f2_exact, f2_estimate_norm, f2_exact_norm)``."""
    est = estimate_f2(cells, rows)
    return (est.join(moments.select("spec_id", "length", "f2"), "spec_id", "left")
            .select("spec_id", "f2_estimate",
                    F.coalesce("f2", F.lit(0)).cast("long").alias("f2_exact"),
                    normalised("f2_estimate", F.coalesce("length", F.lit(0))).alias("f2_estimate_norm"),
                    normalised("f2", F.coalesce("length", F.lit(0))).alias("f2_exact_norm")))
