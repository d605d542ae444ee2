"""Exact item statistics: histogram, lengths, second moment and top K.

Items are rows of a long column; ``by`` columns name independent streams or
launches.  Histograms are hash aggregates with a partial stage before the
shuffle, so an item that is a third of the stream costs one partial count per
map task.  Squares are summed in ``decimal(38, 0)`` so that a very frequent
item cannot overflow; the sum stays that wide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .graph import _by

WIDE = "decimal(38,0)"


def item_frequencies(items: DataFrame, by: Sequence[str] | str | None = None,
                     item: str = "item", weight: str | None = None) -> DataFrame:
    """``(by..., item, freq)``: occurrences (or summed weights) per item."""
    keys = _by(by)
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (items.where(F.col(item).isNotNull())
            .groupBy(*keys, item).agg(w.cast("long").alias("freq")))


def require_hash_rows(launches: DataFrame, wanted: str, hash_coeffs: DataFrame) -> None:
    """Fail if a launch's ``wanted`` column asks for more hash rows than there are."""
    most = launches.agg(F.max(wanted)).first()[0] or 0
    there = hash_coeffs.where(F.col("row_id").between(0, int(most) - 1)).select("row_id").distinct().count()
    if most > there:
        raise ValueError(f"a launch asks for {wanted} = {most}, but only {there} of these hash rows exist")


def in_interval(df: DataFrame, lo: str | int, hi: str | int, item: str = "item") -> DataFrame:
    """Keep ``lo <= item <= hi``, both ends inclusive."""
    lo_c = F.col(lo) if isinstance(lo, str) else F.lit(lo)
    hi_c = F.col(hi) if isinstance(hi, str) else F.lit(hi)
    return df.where(F.col(item).between(lo_c, hi_c))


def spec_frequencies(port_freqs: DataFrame, specs: DataFrame) -> DataFrame:
    """``(spec_id, item, freq)``: each launch's in-interval histogram.

    ``port_freqs`` is the histogram of each stream ``(port, item, freq)``;
    the launch table is small and joined by port, and the interval test
    runs in the same stage.
    """
    s = specs.select("spec_id", "port", "range_lo", "range_hi")
    return (port_freqs.join(s, "port")
            .where(F.col("item").between(F.col("range_lo"), F.col("range_hi")))
            .select("spec_id", "item", "freq"))


def f2_moments(freqs: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """``(by..., length, distinct, f2)`` over a histogram (groups with items)."""
    keys = _by(by)
    f = F.col("freq")
    return freqs.groupBy(*keys).agg(
        F.sum(f).cast("long").alias("length"),
        F.count(F.lit(1)).alias("distinct"),
        F.sum(f.cast(WIDE) * f.cast(WIDE)).cast(WIDE).alias("f2"))


def normalised(num: str | F.Column, length: str | F.Column) -> F.Column:
    """``num / length^2`` as a double, null when the length is 0."""
    n = F.col(num) if isinstance(num, str) else num
    L = F.col(length) if isinstance(length, str) else length
    return F.when(L > 0, n.cast("double") / (L.cast("double") * L.cast("double")))


def ranked_items(freqs: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """``(by..., rank, item, freq, cumulative)`` of every item, however many there are.

    Items are ranked by falling ``freq``, ties to the smaller item; ``cumulative``
    adds up ``freq`` to this rank.  Rows are split into ranges of that order and
    ranked within them; the sizes and sums of the ranges before are added.  So no
    task holds a whole histogram.
    """
    keys = _by(by)
    order = [F.desc("freq"), F.asc("item")]
    ranges = materialize(freqs.select(*keys, "item", "freq").repartitionByRange(*keys, *order))
    ranges = ranges.withColumn("_range", F.spark_partition_id())
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"), F.sum("freq").alias("_f"))
    before = materialize(sums.select(*keys, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c)
                                                        for c in ("_n", "_f")]))
    within = Window.partitionBy(*keys, "_range").orderBy(*order)
    return (ranges.select("*", F.row_number().over(within).alias("_place"),
                          F.sum("freq").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_sum"))
            .join(before, [*keys, "_range"])
            .select(*keys, (F.col("_n") + F.col("_place")).cast("long").alias("rank"), "item", "freq",
                    (F.col("_f") + F.col("_sum")).cast("long").alias("cumulative")))


def ranked_top_k(freqs: DataFrame, k: int | str, by: Sequence[str] | str | None = None,
                 k_max: int | None = None) -> DataFrame:
    """``(by..., rank, item, freq)``: the ``k`` largest ``freq``, ties to the smaller item.

    ``k`` is a literal or a column holding each group's K; ``k_max`` (a
    literal bound on that column) lets Spark insert a partial per-task group
    limit before the shuffle, so no task receives a whole histogram.  Spark does
    so up to ``spark.sql.optimizer.windowGroupLimitThreshold`` ranks; for a larger K
    all items are ranked by :func:`ranked_items`.
    """
    keys = _by(by)
    most = k if isinstance(k, int) else k_max
    limit = int(freqs.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if most is not None and most > limit:
        ranked = ranked_items(freqs, keys)
        if not isinstance(k, int):
            ranked = ranked.join(freqs.select(*keys, k).distinct(), keys) if keys else ranked.crossJoin(
                freqs.select(k).distinct())
        return (ranked.where(F.col("rank") <= (k if isinstance(k, int) else F.col(k)))
                .select(*keys, F.col("rank").cast("int"), "item", "freq"))
    w = Window.partitionBy(*keys).orderBy(F.desc("freq"), F.asc("item"))
    ranked = freqs.withColumn("rank", F.row_number().over(w))
    if isinstance(k, int):
        ranked = ranked.where(F.col("rank") <= k)
    else:
        if k_max is not None:
            ranked = ranked.where(F.col("rank") <= k_max)
        ranked = ranked.where(F.col("rank") <= F.col(k))
    return ranked.select(*keys, F.col("rank").cast("int"), "item", "freq")
