"""Catalogue jobs over the edge table: cleaning, degrees and exact triangles.

Every function takes a session and the folder holding the tables and returns a
DataFrame.  Tables that several steps read are written first; no result is
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import communities, components
from ..operators import graph as g
from ..operators import suggestions
from ..operators import triangles as tr
from ..operators import truss
from ..session import materialize, save_table
from ..sources.tables import Tables
from .common import edge_graph_ids, file_pairs, table_canonical


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows per graph as loaded, before any cleaning."""
    t = Tables(spark, data_dir)
    return g.edge_row_counts(t.edges).select("graph_id", "n_rows", "n_edges")


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simple undirected graph of every graph in the edge table."""
    return table_canonical(Tables(spark, data_dir)).select("graph_id", "u", "v")


def graph_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, self-loop, redundant and simple edge rows per graph."""
    return g.cleaning_summary(Tables(spark, data_dir).edges)


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and extreme neighbours of every vertex."""
    canon = table_canonical(Tables(spark, data_dir))
    return g.vertex_degrees(canon).select("graph_id", "vertex", "degree", "min_neighbor", "max_neighbor")


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per degree and graph."""
    canon = table_canonical(Tables(spark, data_dir))
    return g.degree_distribution(g.vertex_degrees(canon)).select("graph_id", "degree", "n_vertices")


def top_degree_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-degree vertices per graph and their share of edges."""
    canon = table_canonical(Tables(spark, data_dir))
    return g.top_degree_vertices(g.vertex_degrees(canon), canon, 10)


def unregistered_graph_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows whose graph is missing from the catalogue or file-delivered."""
    t = Tables(spark, data_dir)
    rows = t.edges.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_rows"))
    cat = t.graphs.select("graph_id", "source")
    j = rows.join(cat, "graph_id", "left")
    problem = (F.when(F.col("source").isNull(), F.lit("unregistered"))
               .when(F.col("source") != "table", F.lit("wrong_source")))
    return (j.select("graph_id", problem.alias("problem"), "n_rows")
            .where(F.col("problem").isNotNull()))


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triangle of every graph, once, as ascending ids."""
    return tr.list_triangles(table_canonical(Tables(spark, data_dir))).select("graph_id", "u", "v", "w")


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact triangles of each table graph of the catalogue and each graph with rows."""
    t = Tables(spark, data_dir)
    universe = (t.graphs.where(F.col("source") == "table").select("graph_id")
                .unionByName(edge_graph_ids(t)).distinct())
    counts = tr.count_triangles(table_canonical(t))
    return (universe.join(counts, "graph_id", "left")
            .select("graph_id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each vertex."""
    canon = table_canonical(Tables(spark, data_dir))
    return tr.vertex_triangle_counts(canon).select("graph_id", "vertex", "triangles")


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vertex's neighbour pairs that are joined."""
    canon = table_canonical(Tables(spark, data_dir))
    deg = g.vertex_degrees(canon).select("graph_id", "vertex", "degree")
    tri = tr.vertex_triangle_counts(canon)
    d = F.col("degree")
    pairs = d * (d - 1) / 2
    return (deg.join(tri, ["graph_id", "vertex"], "left")
            .select("graph_id", "vertex", "degree",
                    F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
                    F.when(d >= 2, F.coalesce("triangles", F.lit(0)) / pairs).alias("clustering")))


def graph_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wedges, triangles and global transitivity per graph."""
    t = Tables(spark, data_dir)
    canon = table_canonical(t)
    wedges = (g.vertex_degrees(canon).groupBy("graph_id")
              .agg(F.sum(F.expr("degree * (degree - 1) div 2")).alias("wedges")))
    tri = tr.count_triangles(canon)
    return (edge_graph_ids(t).join(wedges, "graph_id", "left").join(tri, "graph_id", "left")
            .select("graph_id",
                    F.coalesce("wedges", F.lit(0)).cast("long").alias("wedges"),
                    F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))
            .withColumn("transitivity",
                        F.when(F.col("wedges") > 0, 3 * F.col("triangles") / F.col("wedges"))))


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each simple edge, zero included."""
    canon = table_canonical(Tables(spark, data_dir))
    return tr.edge_triangle_support(canon).select("graph_id", "u", "v", "support")


def graph_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per graph of either source."""
    t = Tables(spark, data_dir)
    cat = t.graphs.select("graph_id", "name", "source")
    file_ids = cat.where(F.col("source") == "file").select("graph_id")
    table_pairs = (t.edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                   .join(file_ids, "graph_id", "left_anti")
                   .select("graph_id", "src", "dst"))
    pairs = table_pairs.unionByName(file_pairs(t))
    n_rows = pairs.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_edge_rows"))
    canon = save_table(g.canonical_edges(pairs), "edges")
    n_canon = canon.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_canonical"))
    deg = g.vertex_degrees(canon).groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_vertices"), F.max("degree").alias("max_degree"))
    tri = tr.count_triangles(canon)
    unreg = (edge_graph_ids(t).join(cat.select("graph_id"), "graph_id", "left_anti")
             .select("graph_id", F.lit(None).cast("string").alias("name"),
                     F.lit(None).cast("string").alias("source")))
    rows = cat.unionByName(unreg)
    out = rows
    for part in (n_rows, n_canon, deg, tri):
        out = out.join(part, "graph_id", "left")
    return out.select("graph_id", "name", "source",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("n_edge_rows", "n_canonical", "n_vertices", "max_degree", "triangles")])


def _with_sizes(found: DataFrame, group: str) -> DataFrame:
    """``(graph_id, vertex, group, n_vertices)``: each vertex, its group and the group's size."""
    found = materialize(found)
    sizes = found.groupBy("graph_id", group).agg(F.count(F.lit(1)).alias("n_vertices"))
    return (found.join(materialize(sizes), ["graph_id", group])
            .select("graph_id", "vertex", group, "n_vertices"))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex's component and its size, for table and file graphs alike."""
    t = Tables(spark, data_dir)
    files = t.graphs.where(F.col("source") == "file").select("graph_id")
    pairs = t.edges.join(files, "graph_id", "left_anti").unionByName(file_pairs(t))
    return _with_sizes(components.connected_components(pairs), "component")


def edge_trussness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strong a triangle-connected core each simple edge belongs to."""
    return truss.edge_trussness(table_canonical(Tables(spark, data_dir)))


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten vertices that each vertex isn't joined to but shares telling neighbours with."""
    return suggestions.suggested_links(table_canonical(Tables(spark, data_dir)))


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex's community, with many edges inside and few to others, and its size."""
    return _with_sizes(communities.communities(table_canonical(Tables(spark, data_dir))), "community")
