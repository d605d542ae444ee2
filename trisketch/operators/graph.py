"""Edge-list cleaning and per-vertex statistics.

A graph is any DataFrame with two long endpoint columns; ``by`` names the
columns that identify a graph (or any other group of edges), and every join
and aggregation below carries them, so one job handles many graphs at once.

All per-vertex results are grouped aggregations, never neighbour lists, so a
hub with millions of neighbours costs one partial aggregate per map task
rather than one huge row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _by(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def canonical_edges(edges: DataFrame, by: Sequence[str] | str | None = ("graph_id",),
                    src: str = "src", dst: str = "dst", tasks: int | None = None) -> DataFrame:
    """Simple undirected graph: ``(by..., u, v)`` with ``u < v``, each once.

    Rows with a null end and self-loops are dropped; direction and repeats
    are forgotten.  The dedup is a hash aggregate whose partial stage runs
    before the shuffle, so repeated copies are removed map-side.  If hardly any
    edge repeats, that only takes memory; then give the number of ``tasks`` that
    edges are dealt to first.
    """
    keys = _by(by)
    s, d = F.col(src), F.col(dst)
    simple = (edges
              .where(s.isNotNull() & d.isNotNull() & (s != d))
              .select(*keys, F.least(s, d).alias("u"), F.greatest(s, d).alias("v")))
    return (simple if tasks is None else simple.repartition(tasks, *keys, "u", "v")).distinct()


def edge_row_counts(edges: DataFrame, by: Sequence[str] | str | None = ("graph_id",),
                    src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows as loaded: ``n_rows`` all rows, ``n_edges`` rows with both ends."""
    keys = _by(by)
    both = F.col(src).isNotNull() & F.col(dst).isNotNull()
    return edges.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(both).alias("n_edges"))


def vertex_degrees(canonical: DataFrame, by: Sequence[str] | str | None = ("graph_id",)
                   ) -> DataFrame:
    """``(by..., vertex, degree, min_neighbor, max_neighbor)`` of canonical edges.

    Each canonical edge is seen from both ends; since canonical edges are
    distinct, the row count of a vertex is its number of distinct neighbours.
    """
    keys = _by(by)
    ends = (canonical.select(*keys, F.col("u").alias("vertex"), F.col("v").alias("other"))
            .unionByName(canonical.select(*keys, F.col("v").alias("vertex"),
                                          F.col("u").alias("other"))))
    return ends.groupBy(*keys, "vertex").agg(
        F.count(F.lit(1)).alias("degree"),
        F.min("other").alias("min_neighbor"),
        F.max("other").alias("max_neighbor"))


def cleaning_summary(edges: DataFrame, by: Sequence[str] | str = ("graph_id",),
                     src: str = "src", dst: str = "dst") -> DataFrame:
    """Account for every edge row of each graph.

    ``n_rows = n_null_rows + n_self_loops + n_canonical + n_redundant``.
    """
    keys = _by(by)
    s, d = F.col(src), F.col(dst)
    raw = edges.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(s.isNull() | d.isNull()).alias("n_null_rows"),
        F.count_if(s.isNotNull() & d.isNotNull() & (s == d)).alias("n_self_loops"))
    canon = canonical_edges(edges, keys, src, dst)
    n_canon = canon.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_canonical"))
    n_vert = (canon.select(*keys, F.col("u").alias("x"))
              .unionByName(canon.select(*keys, F.col("v").alias("x")))
              .distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n_vertices")))
    out = (raw.join(n_canon, keys, "left").join(n_vert, keys, "left")
           .fillna(0, ["n_canonical", "n_vertices"]))
    return out.select(
        *keys, "n_rows", "n_null_rows", "n_self_loops", "n_canonical",
        (F.col("n_rows") - F.col("n_null_rows") - F.col("n_self_loops")
         - F.col("n_canonical")).alias("n_redundant"),
        "n_vertices")


def degree_distribution(degrees: DataFrame, by: Sequence[str] | str = ("graph_id",)
                        ) -> DataFrame:
    """How many vertices have each degree."""
    keys = _by(by)
    return degrees.groupBy(*keys, "degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def top_degree_vertices(degrees: DataFrame, canonical: DataFrame, k: int = 10,
                        by: Sequence[str] | str = ("graph_id",)) -> DataFrame:
    """The ``k`` vertices of largest degree per graph, ties to the smaller id.

    The rank filter has a literal bound, so Spark plans a partial group limit
    before the shuffle: each map task forwards at most ``k`` rows per graph
    instead of every vertex.
    """
    keys = _by(by)
    w = Window.partitionBy(*keys).orderBy(F.desc("degree"), F.asc("vertex"))
    top = (degrees.select(*keys, "vertex", "degree")
           .withColumn("rank", F.row_number().over(w))
           .where(F.col("rank") <= k))
    n_edges = canonical.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    return (top.join(n_edges, keys)
            .select(*keys, F.col("rank").cast("int"), "vertex", "degree",
                    (F.col("degree") / F.col("_m")).alias("share")))
