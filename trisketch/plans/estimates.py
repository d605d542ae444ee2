"""Catalogue jobs built on colourings, edge parts and colour triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import affine_hash, draw_affine_coefficients
from ..operators import coloring as col
from ..operators import graph as g
from ..operators import triangles as tr
from ..session import save_table
from ..sources.tables import Tables
from .common import (DEFAULT_COLORS, DEFAULT_SALT, TRIPLE_COLORS, edge_graph_ids,
                     launches_on, shared_runs, table_canonical)


def vertex_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour of every vertex (any non-null end, loops included), row 0, four colours."""
    t = Tables(spark, data_dir)
    e = t.edges
    verts = (e.where(F.col("src").isNotNull()).select("graph_id", F.col("src").alias("vertex"))
             .unionByName(e.where(F.col("dst").isNotNull()).select("graph_id", F.col("dst").alias("vertex")))
             .distinct())
    h = (t.hash_coeffs.where(F.col("row_id") == 0).select("a", "b"))
    return (verts.crossJoin(h)
            .select("graph_id", "vertex",
                    affine_hash(F.col("vertex"), F.col("a"), F.col("b"), DEFAULT_COLORS).alias("color")))


def monochromatic_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple edges whose ends share a colour under row 0, four colours."""
    t = Tables(spark, data_dir)
    runs = t.hash_coeffs.where(F.col("row_id") == 0).select(
        F.lit(DEFAULT_COLORS).alias("colors"), "a", "b")
    mono = col.monochromatic_edges(table_canonical(t), runs)
    return mono.select("graph_id", F.col("color").cast("int"), "u", "v")


def color_class_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and monochromatic edges per colour class."""
    t = Tables(spark, data_dir)
    canon = table_canonical(t)
    h = (t.hash_coeffs.where(F.col("row_id") == 0).select("a", "b"))
    ends = (canon.select("graph_id", F.col("u").alias("x"))
            .unionByName(canon.select("graph_id", F.col("v").alias("x"))).distinct())
    vc = (ends.crossJoin(h).select("graph_id", affine_hash(F.col("x"), F.col("a"), F.col("b"),
                                                             DEFAULT_COLORS).alias("color"))
          .groupBy("graph_id", "color").agg(F.count(F.lit(1)).alias("n_vertices")))
    runs = t.hash_coeffs.where(F.col("row_id") == 0).select(F.lit(DEFAULT_COLORS).alias("colors"), "a", "b")
    ec = (col.monochromatic_edges(canon, runs).groupBy("graph_id", "color")
          .agg(F.count(F.lit(1)).alias("n_edges")))
    grid = edge_graph_ids(t).crossJoin(
        spark.range(DEFAULT_COLORS).select(F.col("id").cast("int").alias("color")))
    return (grid.join(vc, ["graph_id", "color"], "left").join(ec, ["graph_id", "color"], "left")
            .select("graph_id", "color",
                    F.coalesce("n_vertices", F.lit(0)).cast("long").alias("n_vertices"),
                    F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges")))


def node_color_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``C^2`` times the monochromatic triangles, row 0, four colours."""
    t = Tables(spark, data_dir)
    est = col.node_color_estimates(table_canonical(t), shared_runs(t, [DEFAULT_COLORS], [0]),
                                   run_keys=("repetition",), graphs=edge_graph_ids(t))
    return est.select("graph_id", "estimate")


def triangles_per_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles whose three vertices share each colour, row 0, four colours."""
    t = Tables(spark, data_dir)
    found = col.triangles_per_color(table_canonical(t), shared_runs(t, [DEFAULT_COLORS], [0]),
                                    graphs=edge_graph_ids(t))
    return found.select("graph_id", "color", "triangles")


def _default_split(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.lit(DEFAULT_COLORS).alias("colors"),
                                 F.lit(DEFAULT_SALT).cast("long").alias("split_salt"))


def edge_partition_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges and same-part triangles per seeded part, four parts, salt 42."""
    t = Tables(spark, data_dir)
    found = col.edge_partition_triangles(table_canonical(t), _default_split(spark), graphs=edge_graph_ids(t))
    return found.select("graph_id", "part", "n_edges", "triangles")


def edge_partition_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``C^2`` times the same-part triangles, four parts, salt 42."""
    t = Tables(spark, data_dir)
    found = col.edge_partition_estimates(table_canonical(t), _default_split(spark), graphs=edge_graph_ids(t))
    return found.select("graph_id", "estimate")


def edge_partition_physical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition estimate over the engine's own round-robin split into four parts."""
    t = Tables(spark, data_dir)
    per = col.physical_partition_triangles(t.edges, DEFAULT_COLORS)
    tot = per.groupBy("graph_id").agg(F.sum("triangles").alias("_t"))
    return (edge_graph_ids(t).join(tot, "graph_id", "left")
            .select("graph_id", F.lit(DEFAULT_COLORS).alias("colors"),
                    (F.lit(DEFAULT_COLORS * DEFAULT_COLORS) * F.coalesce("_t", F.lit(0)))
                    .cast("long").alias("estimate")))


def unseeded_color_estimate(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Node-colour estimate with coefficients drawn afresh on each call."""
    t = Tables(spark, data_dir)
    (a, b), = draw_affine_coefficients(1, seed)
    runs = spark.range(1).select(F.lit(0).alias("repetition"), F.lit(DEFAULT_COLORS).alias("colors"),
                                 F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b"))
    est = col.node_color_estimates(table_canonical(t), runs, run_keys=("repetition",), graphs=edge_graph_ids(t))
    return est.select("graph_id", F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b"),
                      "colors", "estimate")


def _launch_runs(t: Tables, launches: DataFrame) -> DataFrame:
    return col.color_runs(launches, t.hash_coeffs)


def color_run_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single-run node-colour estimate of every table-graph launch."""
    t = Tables(spark, data_dir)
    runs = _launch_runs(t, launches_on(t, "table"))
    est = col.node_color_estimates(table_canonical(t), runs)
    return est.select("run_id", "repetition", "graph_id", "colors", "estimate")


def color_run_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each table-graph launch's single-run estimates around their median.

    The median of repeated colourings is what makes the estimator usable; the
    minimum, maximum and population standard deviation of the runs show how
    far a single colouring strays.
    """
    t = Tables(spark, data_dir)
    runs = _launch_runs(t, launches_on(t, "table"))
    est = col.node_color_estimates(table_canonical(t), runs)
    e = F.col("estimate").cast("double")
    return (est.groupBy("run_id", "graph_id", "colors")
            .agg(F.count(F.lit(1)).alias("repetitions"), F.min("estimate").alias("min_estimate"),
                 F.max("estimate").alias("max_estimate"), F.median(e).alias("median_estimate"),
                 F.stddev_pop(e).alias("stddev"))
            .select(F.col("run_id").cast("int"), "graph_id", F.col("colors").cast("int"),
                    F.col("repetitions").cast("int"), "min_estimate", "max_estimate",
                    "median_estimate", "stddev"))


def _launch_triangles(canon: DataFrame, launches: DataFrame) -> DataFrame:
    """Triangles of the graphs that have launches, written once for several estimators."""
    return save_table(tr.list_triangles(canon.join(launches.select("graph_id"), "graph_id", "left_semi")), "triangles")


def _exact(triangles: DataFrame) -> DataFrame:
    return triangles.groupBy("graph_id").agg(F.count(F.lit(1)).alias("triangles"))


def _spread(est: DataFrame, estimator: str) -> DataFrame:
    e = F.col("estimate").cast("double")
    return (est.groupBy("run_id", "graph_id", "colors")
            .agg(F.count(F.lit(1)).alias("repetitions"), F.min("estimate").alias("min_estimate"),
                 F.max("estimate").alias("max_estimate"), F.median(e).alias("median_estimate"),
                 F.stddev_pop(e).alias("stddev"))
            .select(F.col("run_id").cast("int"), "graph_id", F.col("colors").cast("int"),
                    F.lit(estimator).alias("estimator"), F.col("repetitions").cast("int"),
                    "min_estimate", "max_estimate", "median_estimate", "stddev"))


def estimator_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-to-run spread of both estimators for every table-graph launch.

    Each launch is estimated ``repetitions`` times both ways: by node colours
    (repetition ``j`` uses hash row ``j``) and by seeded edge parts
    (repetition ``j`` salts the split with ``split_salt + j``, so repetition 0
    is the launch's own partition estimate).  One row per launch and
    estimator gives the minimum, maximum, median and population standard
    deviation of the single-run estimates.  Both estimators read the same
    triangles, which are listed once for all launches and repetitions.
    """
    t = Tables(spark, data_dir)
    launches = launches_on(t, "table")
    canon = table_canonical(t)
    triangles = _launch_triangles(canon, launches)
    node = col.node_color_estimates(canon, _launch_runs(t, launches), triangles=triangles)
    splits = (launches.where(F.col("repetitions") > 0)
              .select("run_id", "graph_id", "colors", "split_salt",
                      F.explode(F.sequence(F.lit(0), F.col("repetitions") - 1)).alias("repetition"))
              .select("run_id", F.col("repetition").cast("int"), "graph_id", "colors",
                      (F.col("split_salt").cast("long") + F.col("repetition")).alias("split_salt")))
    part = col.edge_partition_estimates(canon, splits, triangles=triangles)
    return _spread(node, "node_color").unionByName(_spread(part, "edge_partition"))


def _median_estimates(t: Tables, canon: DataFrame, launches: DataFrame,
                      triangles: DataFrame | None = None) -> DataFrame:
    est = col.node_color_estimates(canon, _launch_runs(t, launches), triangles=triangles)
    return col.median_estimate(est, ["run_id"])


def median_color_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median over repetitions of each table-graph launch's estimate."""
    t = Tables(spark, data_dir)
    launches = launches_on(t, "table")
    med = _median_estimates(t, table_canonical(t), launches)
    return (launches.select("run_id", "graph_id", "colors", "repetitions").join(med, "run_id", "left")
            .select("run_id", "graph_id", "colors", "repetitions", "estimate"))


def _rel_error(est: str, exact: str) -> F.Column:
    return F.when(F.col(exact) != 0, F.abs(F.col(est) - F.col(exact)) / F.col(exact))


def estimator_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count beside the median colour and partition estimates, per launch."""
    t = Tables(spark, data_dir)
    launches = launches_on(t, "table")
    canon = table_canonical(t)
    triangles = _launch_triangles(canon, launches)
    exact = _exact(triangles)
    med = _median_estimates(t, canon, launches, triangles).withColumnRenamed("estimate", "median_estimate")
    part = (col.edge_partition_estimates(canon, launches.select("run_id", "graph_id", "colors", "split_salt"),
                                         triangles=triangles)
            .select("run_id", F.col("estimate").alias("partition_estimate")))
    return (launches.select("run_id", "graph_id")
            .join(exact, "graph_id", "left").join(med, "run_id", "left").join(part, "run_id", "left")
            .select("run_id", "graph_id", F.coalesce("triangles", F.lit(0)).cast("long").alias("exact"),
                    "median_estimate", "partition_estimate")
            .withColumn("color_rel_error", _rel_error("median_estimate", "exact"))
            .withColumn("partition_rel_error", _rel_error("partition_estimate", "exact")))


SWEEP_COLORS = (1, 2, 4, 8, 16)
SWEEP_ROWS = (0, 1, 2, 3, 4)


def color_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median node-colour estimate against the number of colours."""
    t = Tables(spark, data_dir)
    canon = table_canonical(t)
    triangles = save_table(tr.list_triangles(canon), "triangles")
    exact = _exact(triangles)
    runs = shared_runs(t, SWEEP_COLORS, SWEEP_ROWS).withColumn("run_id", F.col("colors"))
    est = col.node_color_estimates(canon, runs, graphs=edge_graph_ids(t), triangles=triangles)
    med = col.median_estimate(est, ["graph_id", "run_id"]).withColumnRenamed("estimate", "median_estimate")
    return (med.join(exact, "graph_id", "left")
            .select("graph_id", F.col("run_id").cast("int").alias("colors"),
                    F.coalesce("triangles", F.lit(0)).cast("long").alias("exact"), "median_estimate")
            .withColumn("rel_error", _rel_error("median_estimate", "exact")))


def _triple_runs(t: Tables) -> DataFrame:
    return t.hash_coeffs.where(F.col("row_id") == 0).select(
        F.lit(TRIPLE_COLORS).alias("colors"), "a", "b")


def color_triple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges received by each sorted colour triple, three colours, row 0."""
    t = Tables(spark, data_dir)
    return col.color_triple_loads(table_canonical(t), _triple_runs(t)).select(
        "graph_id", F.col("c1").cast("int"), F.col("c2").cast("int"), F.col("c3").cast("int"), "n_edges")


def color_triple_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles per sorted colour triple, each counted once."""
    t = Tables(spark, data_dir)
    return col.color_triple_triangles(table_canonical(t), _triple_runs(t)).select(
        "graph_id", F.col("c1").cast("int"), F.col("c2").cast("int"), F.col("c3").cast("int"),
        F.col("triangles").cast("long"))


def exact_by_color_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count by colour triples for each exact launch, with its largest subproblem."""
    t = Tables(spark, data_dir)
    launches = launches_on(t, "table").where(F.col("exact_flag") != 0)
    h = t.hash_coeffs.where(F.col("row_id") == 0).select("a", "b")
    runs = launches.select("run_id", "graph_id", "colors").crossJoin(h)
    canon = table_canonical(t)
    loads = col.color_triple_loads(canon, runs)
    load_stats = loads.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_keys"),
                                             F.max("n_edges").alias("max_key_edges"))
    tri = (col.color_triple_triangles(canon, runs).groupBy("run_id")
           .agg(F.sum("triangles").alias("triangles")))
    return (launches.select("run_id", "graph_id", "colors")
            .join(load_stats, "run_id", "left").join(tri, "run_id", "left")
            .select("run_id", "graph_id", "colors",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("n_keys", "max_key_edges", "triangles")]))


def _report(launches: DataFrame, pairs: DataFrame, t: Tables) -> DataFrame:
    """Exact count or median estimate per launch, as the launch's flag asks."""
    n_edges = pairs.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_edges"))
    canon = save_table(g.canonical_edges(pairs), "edges")
    exact = F.col("exact_flag") != 0
    # With one colour every triangle counts, so an exact count is such a run.
    runs = launches.select("run_id", "graph_id", *[F.when(exact, 1).otherwise(F.col(c)).alias(c)
                                                   for c in ("colors", "repetitions")])
    found = _median_estimates(t, canon, runs)
    return (launches.join(n_edges, "graph_id", "left").join(found, "run_id", "left")
            .select("run_id", "graph_id", F.when(exact, "exact").otherwise("estimate").alias("method"),
                    F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges"),
                    "colors", "repetitions", F.col("estimate").alias("triangles")))


def table_triangle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median estimate (flag 0) or exact count per table-graph launch."""
    t = Tables(spark, data_dir)
    launches = launches_on(t, "table")
    pairs = t.edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("graph_id", "src", "dst")
    return _report(launches, pairs, t)
