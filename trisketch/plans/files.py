"""Jobs over delivered edge-list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import coloring as col
from ..operators import graph as g
from ..operators import growth
from ..session import materialize, new_work_dir
from ..sources import edge_files as ef
from ..sources.tables import Tables
from .common import DEFAULT_COLORS, DEFAULT_SALT, launches_on
from .estimates import _launch_triangles, _median_estimates, _report

STRICT_GRAPH = 202


def edge_file_scan(spark: SparkSession, data_dir: str, graph_id: int = STRICT_GRAPH) -> DataFrame:
    """Strict read of one graph's files: any invalid line fails the job."""
    lines = Tables(spark, data_dir).edge_lines.where(F.col("graph_id") == graph_id)
    return ef.strict_edge_scan(lines)


def edge_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid edge line with the first reason it fails."""
    return ef.edge_line_rejects(Tables(spark, data_dir).edge_lines)


def ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> dict[str, str]:
    """Ingest every delivered file into typed, quarantine and report tables."""
    target = target or new_work_dir(spark, "edge-ingest")
    return ef.ingest_edge_files(Tables(spark, data_dir).edge_lines, target)


def edge_file_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Content of the typed edge table after an (idempotent) ingest run."""
    paths = ingest(spark, data_dir, target)
    return ef.read_ingested(spark, paths["edges"], "edges")


def edge_file_quality(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per-file line accounting, as written beside the ingested table."""
    paths = ingest(spark, data_dir, target)
    return ef.read_ingested(spark, paths["file_report"], "file_report")


def _file_graph_pairs(t: Tables, target: str | None) -> tuple[DataFrame, DataFrame]:
    """Launches on file graphs and those graphs' edges, read through an ingest run.

    The run leaves invalid lines in the quarantine table under ``target``.
    """
    launches = launches_on(t, "file")
    ids = launches.select("graph_id").distinct()
    target = target or new_work_dir(t.spark, "edge-ingest")
    paths = ef.ingest_edge_files(t.edge_lines.join(ids, "graph_id", "left_semi"), target)
    return launches, ef.read_ingested(t.spark, paths["edges"], "edges").select("graph_id", "src", "dst")


def file_triangle_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Median estimate (flag 0) or exact count per file-graph launch."""
    t = Tables(spark, data_dir)
    launches, pairs = _file_graph_pairs(t, target)
    return _report(launches, pairs, t)


def file_triangle_estimates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Median node-colour and edge-partition estimates per file-graph launch."""
    t = Tables(spark, data_dir)
    launches, pairs = _file_graph_pairs(t, target)
    n_edges = pairs.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_edges"))
    canon = materialize(g.canonical_edges(pairs))
    triangles = _launch_triangles(canon, launches)
    med = _median_estimates(t, canon, launches, triangles).withColumnRenamed("estimate", "color_estimate")
    part = (col.edge_partition_estimates(canon, launches.select("run_id", "graph_id", "colors", "split_salt"),
                                         triangles=triangles)
            .select("run_id", F.col("estimate").alias("partition_estimate")))
    return (launches.join(n_edges, "graph_id", "left").join(med, "run_id", "left").join(part, "run_id", "left")
            .select("run_id", "graph_id", F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges"),
                    "colors", "repetitions", "color_estimate", "partition_estimate"))


def edge_delivery_growth(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Edges and triangles that each delivered file adds to its graph, and the totals after it.

    Each graph's latest file comes as a delivery of its own, counted from the
    saved edges of all earlier files.  Running again with the same ``work_dir``
    delivers every file once more, which changes nothing.
    """
    lines = Tables(spark, data_dir).edge_lines
    root = work_dir or new_work_dir(spark, "edge-growth")
    latest = materialize(lines.groupBy("graph_id").agg(F.max("file_name").alias("file_name")))
    for how in ("left_anti", "left_semi"):
        growth.deliver_edge_files(lines.join(latest, ["graph_id", "file_name"], how), root)
    return growth.read_growth(spark, root)


def text_file_estimates(spark: SparkSession, path: str, hash_coeffs: DataFrame, target: str | None = None,
                        strict: bool = False, colors: int = DEFAULT_COLORS, repetitions: int = 5,
                        salt: int = DEFAULT_SALT) -> DataFrame:
    """Edge count and both triangle estimates of each text file under ``path``, a graph of its own.

    Invalid lines go to the quarantine table under ``target``, with file, line
    number and text.  With ``strict`` the first of them fails the job instead.
    """
    lines = ef.read_edge_text(spark, path)
    if strict:
        ef.strict_edge_scan(lines)
    by_name = F.row_number().over(Window.orderBy("file_name")).cast("long").alias("graph_id")
    names = materialize(lines.select("file_name").distinct().select("file_name", by_name))
    lines = lines.drop("graph_id").join(names, "file_name")
    paths = ef.ingest_edge_files(lines, target or new_work_dir(spark, "edge-text"))
    report = ef.read_ingested(spark, paths["file_report"], "file_report")
    canon = materialize(g.canonical_edges(ef.read_ingested(spark, paths["edges"], "edges")))
    runs = hash_coeffs.where(F.col("row_id") < repetitions).select(
        F.col("row_id").alias("repetition"), F.lit(colors).alias("colors"), "a", "b")
    ids = names.select("graph_id")
    color = col.median_estimate(col.node_color_estimates(canon, runs, ["repetition"], graphs=ids), ["graph_id"])
    split = spark.range(1).select(F.lit(colors).alias("colors"), F.lit(salt).cast("long").alias("split_salt"))
    part = col.edge_partition_estimates(canon, split, graphs=ids)
    return (names.join(report.drop("graph_id"), "file_name")
            .join(color.withColumnRenamed("estimate", "color_estimate"), "graph_id")
            .join(part.select("graph_id", F.col("estimate").alias("partition_estimate")), "graph_id")
            .select("file_name", F.col("n_valid").alias("n_edges"), "n_invalid", "color_estimate",
                    "partition_estimate"))
