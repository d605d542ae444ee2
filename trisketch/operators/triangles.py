"""Exact triangle enumeration by intersecting degree-ordered neighbour lists.

Every canonical edge is oriented from its lower-ranked to its higher-ranked
end, rank being ``(degree, id)``.  A vertex's out-neighbours then all have at
least its degree, so no out-list is longer than ``sqrt(2 * edges)`` even when
one hub touches a third of the graph: the hub's many edges point *into* it.
Each triangle ``{x, y, z}`` with ranks ``x < y < z`` is found exactly once, on
the oriented edge ``x -> y``, as the element ``z`` common to the out-list of
``x`` (restricted to entries ranked after ``y``) and the out-list of ``y``.

Plan shape: degrees (partial aggregate), two joins to attach the degrees of
both ends, one aggregate that builds the rank-sorted out-lists, and one join
of each oriented edge's list tail with the head vertex's list.  That last join
is keyed by the head, which can be a hub; adaptive execution splits such a
skewed partition, and the hub's own out-list is short by construction.

``by`` columns (graph, colouring run, colour, edge part, colour triple ...)
are carried in every key, so many independent subgraphs are solved in one
plan and each is counted within its own edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import save_table
from .graph import _by


def orient_by_degree(canonical: DataFrame, by: Sequence[str] | str | None = ("graph_id",)
                     ) -> DataFrame:
    """``(by..., s, t, dt)``: each canonical edge from lower to higher rank.

    ``dt`` is the degree of ``t`` within its group, kept so that out-lists
    can be sorted by rank.
    """
    keys = _by(by)
    ends = (canonical.select(*keys, F.col("u").alias("x"))
            .unionByName(canonical.select(*keys, F.col("v").alias("x"))))
    # Written before the joins: read back, it is shuffled afresh like the edges,
    # and only such a join can be split where a hub's edges meet in one task.
    deg = save_table(ends.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("d")), "degrees")
    # Each vertex is there once: if they are too many to broadcast, they are hashed, and the edges needn't be sorted.
    if deg.count() * 8 * (len(keys) + 3) > _broadcast_limit(deg.sparkSession):
        deg = deg.hint("shuffle_hash")
    e = (canonical
         .join(deg.select(*keys, F.col("x").alias("u"), F.col("d").alias("du")), [*keys, "u"])
         .join(deg.select(*keys, F.col("x").alias("v"), F.col("d").alias("dv")), [*keys, "v"]))
    low = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    return e.select(*keys,
                    F.when(low, F.col("u")).otherwise(F.col("v")).alias("s"),
                    F.when(low, F.col("v")).otherwise(F.col("u")).alias("t"),
                    F.when(low, F.col("dv")).otherwise(F.col("du")).alias("dt"))


def _common() -> Column:
    """The third vertices of the triangles counted on an edge.

    To be exploded as it is: from a column that holds it, Spark would derive a
    filter that intersects the lists again.
    """
    return F.array_intersect("tail", "out_t")


def _closing_candidates(canonical: DataFrame, keys: list[str]) -> DataFrame:
    """``(by..., s, t, tail, out_t)``: per oriented edge, the lists whose common ids close triangles.

    The out-lists are read twice (as tails and as heads) and are
    materialised once; callers that reuse their edge set across several
    jobs materialise it themselves.
    """
    oriented = orient_by_degree(canonical, keys)
    # One rank-sorted id array per vertex, sorted once per list, not once per edge.
    lists = (oriented.groupBy(*keys, "s")
             .agg(F.sort_array(F.collect_list(F.struct("dt", "t"))).alias("out"))
             .select(*keys, "s", F.col("out")["t"].alias("ids")))
    lists = save_table(lists, "lists")
    # For edge s -> ids[pos], only entries ranked after it can close a
    # triangle counted on this edge; shipping just that tail halves the data.
    n = F.size("ids")
    tails = (lists.where(n >= 2)
             .select(*keys, "s", "ids", F.posexplode("ids").alias("pos", "t"))
             .where(n - F.col("pos") > 1)
             .select(*keys, "s", "t", F.slice("ids", F.col("pos") + 2, n - F.col("pos") - 1).alias("tail")))
    heads = lists.select(*keys, F.col("s").alias("t"), F.col("ids").alias("out_t"))
    return _join_heads(tails, heads, lists, keys)


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def _broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes (negative: never broadcast)."""
    v = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    num = v.rstrip("bkmgt")
    return int(num) * _UNITS[v[len(num):]]


def _join_heads(tails: DataFrame, heads: DataFrame, lists: DataFrame, keys: list[str]) -> DataFrame:
    """Join each list tail to its head's out-list, broadcasting only measured lists.

    The planner cannot size the tails (they come out of an explode, so its
    estimate is the size of the lists, not of the wedges), and left to
    itself it may broadcast them.  Instead the materialised lists are
    measured; they are broadcast when they fit under the session's broadcast
    threshold.  Otherwise both sides are shuffled, and the lists are hashed: they
    are far smaller than the tails, which then need no sorting.  Adaptive execution
    splits partitions of that join when a hub heads many edges.
    """
    m = lists.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("ids")).alias("ids")).first()
    n, ids = int(m["n"] or 0), int(m["ids"] or 0)
    # Row layout: null bits, one word per key and head id, the array's
    # offset, header and null bits, then eight bytes per listed id.
    approx_bytes = 9 * ids + (56 + 8 * len(keys)) * n
    limit = _broadcast_limit(lists.sparkSession)
    if 0 <= approx_bytes <= limit:
        return tails.join(F.broadcast(heads), [*keys, "t"])
    return tails.join(heads.hint("shuffle_hash"), [*keys, "t"])


def count_triangles(canonical: DataFrame, by: Sequence[str] | str | None = ("graph_id",)
                    ) -> DataFrame:
    """``(by..., triangles)`` for every group holding at least one wedge.

    Groups without triangles may be absent; callers that need a row per
    group left-join their own group table and fill 0.
    """
    keys = _by(by)
    cand = _closing_candidates(canonical, keys)
    return cand.groupBy(*keys).agg(F.sum(F.size(_common())).cast("long").alias("triangles"))


def list_triangles(canonical: DataFrame, by: Sequence[str] | str | None = ("graph_id",)
                   ) -> DataFrame:
    """``(by..., u, v, w)`` with ``u < v < w``: every triangle exactly once."""
    keys = _by(by)
    cand = _closing_candidates(canonical, keys)
    tri = cand.select(*keys, F.least("s", "t").alias("a"), F.greatest("s", "t").alias("b"),
                      F.explode(_common()).alias("c"))
    return tri.select(*keys, F.least("a", "c").alias("u"), F.greatest("a", F.least("b", "c")).alias("v"),
                      F.greatest("b", "c").alias("w"))


def vertex_triangle_counts(canonical: DataFrame, by: Sequence[str] | str | None = ("graph_id",)
                           ) -> DataFrame:
    """``(by..., vertex, triangles)`` for every vertex of a canonical edge."""
    keys = _by(by)
    tri = list_triangles(canonical, keys)

    def ends(df: DataFrame, n: int, *columns: str) -> DataFrame:
        return df.select(*keys, F.explode(F.array(*columns)).alias("vertex"), F.lit(n).cast("long").alias("n"))

    return (ends(tri, 1, "u", "v", "w").unionByName(ends(canonical, 0, "u", "v"))
            .groupBy(*keys, "vertex").agg(F.sum("n").alias("triangles")))


def edge_triangle_support(canonical: DataFrame, by: Sequence[str] | str | None = ("graph_id",)
                          ) -> DataFrame:
    """``(by..., u, v, support)``: triangles through each canonical edge."""
    keys = _by(by)
    tri = list_triangles(canonical, keys)
    pairs = F.explode(F.array(F.struct(F.col("u").alias("a"), F.col("v").alias("b")),
                              F.struct(F.col("u").alias("a"), F.col("w").alias("b")),
                              F.struct(F.col("v").alias("a"), F.col("w").alias("b"))))
    per = (tri.select(*keys, pairs.alias("e"))
           .select(*keys, F.col("e.a").alias("u"), F.col("e.b").alias("v"))
           .groupBy(*keys, "u", "v").agg(F.count(F.lit(1)).alias("support")))
    return (canonical.join(per, [*keys, "u", "v"], "left")
            .select(*keys, "u", "v", F.coalesce("support", F.lit(0)).cast("long").alias("support")))
