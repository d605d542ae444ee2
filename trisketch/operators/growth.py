"""Triangle counts that are kept up to date while edge files arrive.

The edges known so far are a saved table.  A delivery compares its own edges with that
table, and searches triangles only among its new edges and the known ones that touch
them: each triangle that a new edge completes lies there.  No earlier file is read
again, and a file that arrives once more adds nothing.

A delivery can bring many files.  An edge belongs to the first of them that holds it,
in order of file names, and a triangle to the file that brings its last edge.  Edges
and counts are written before the delivery is committed, so one that fails halfway
leaves no trace and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.edge_files import valid_edges
from ..streaming.epochs import commit_epoch, last_epoch, read_epochs, write_epoch
from .triangles import list_triangles

EDGE = ["graph_id", "u", "v"]


def _known_near(known: DataFrame, new: DataFrame) -> DataFrame:
    """Known edges that share a vertex with a new one."""
    ends = materialize(new.select("graph_id", F.explode(F.array("u", "v")).alias("x")).distinct())
    for end in ("u", "v"):
        known = known.join(ends.select("graph_id", F.col("x").alias(end), F.lit(True).alias("near_" + end)),
                           ["graph_id", end], "left")
    return known.where("near_u or near_v").select(*EDGE)


def _completed_triangles(known: DataFrame, new: DataFrame) -> DataFrame:
    """``(graph_id, file, new_triangles)`` by the file that completes them."""
    near = materialize(_known_near(known, new).unionByName(new.select(*EDGE)))
    found = list_triangles(near)
    for i, (a, b) in enumerate((("u", "v"), ("u", "w"), ("v", "w"))):
        found = found.join(new.select("graph_id", F.col("u").alias(a), F.col("v").alias(b),
                                      F.col("file").alias(f"file{i}")), ["graph_id", a, b], "left")
    return (found.select("graph_id", F.greatest("file0", "file1", "file2").alias("file"))
            .where(F.col("file").isNotNull())
            .groupBy("graph_id", "file").agg(F.count(F.lit(1)).alias("new_triangles")))


def deliver_edge_files(lines: DataFrame, root: str) -> None:
    """Add delivered lines (``graph_id``, ``file_name``, ``line``) to the saved graphs under ``root``.

    Invalid lines and self-loops add nothing.  One delivery runs at a time.
    """
    spark = lines.sparkSession
    epoch = last_epoch(spark, root) + 1
    by_name = Window.partitionBy("graph_id").orderBy("file_name")
    files = materialize(lines.select("graph_id", "file_name").distinct()
                        .withColumn("file", F.row_number().over(by_name)))
    pairs = valid_edges(lines).where(F.col("src") != F.col("dst")).join(files, ["graph_id", "file_name"])
    known = read_epochs(spark, root, "edges", "graph_id bigint, u bigint, v bigint").select(*EDGE)
    new = materialize(
        pairs.groupBy("graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .agg(F.min("file").alias("file")).join(known, EDGE, "left_anti"))
    edges = new.groupBy("graph_id", "file").agg(F.count(F.lit(1)).alias("new_edges"))
    growth = (files.join(edges, ["graph_id", "file"], "left")
              .join(_completed_triangles(known, new), ["graph_id", "file"], "left")
              .select("graph_id", "file_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                 for c in ("new_edges", "new_triangles")]))
    write_epoch(growth, root, "growth", epoch)
    write_epoch(new.select(*EDGE), root, "edges", epoch)
    commit_epoch(spark, root, epoch)


def read_growth(spark: SparkSession, root: str) -> DataFrame:
    """``(graph_id, file_name, new_edges, new_triangles, total_edges, total_triangles)``.

    Files are in order of their first delivery, then of their names.  What a
    corrected file adds later counts for that file.
    """
    d = read_epochs(spark, root, "growth",
                    "graph_id bigint, file_name string, new_edges bigint, new_triangles bigint")
    so_far = Window.partitionBy("graph_id").orderBy("first", "file_name")
    return (d.groupBy("graph_id", "file_name")
            .agg(F.sum("new_edges").alias("new_edges"), F.sum("new_triangles").alias("new_triangles"),
                 F.min("epoch").alias("first"))
            .select("graph_id", "file_name", "new_edges", "new_triangles",
                    F.sum("new_edges").over(so_far).alias("total_edges"),
                    F.sum("new_triangles").over(so_far).alias("total_triangles")))
