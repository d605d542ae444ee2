"""Parameter checks for triangle and sketch launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import PRIME
from ..sources.tables import Tables


def launch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failing check of every launch, or null when it may run."""
    t = Tables(spark, data_dir)
    n_rows = t.hash_coeffs.agg(F.count(F.lit(1)).alias("n_hash_rows"))
    known = t.graphs.select("graph_id", F.lit(True).alias("known"))
    tri = (t.color_runs.join(known, "graph_id", "left").crossJoin(n_rows)
           .select(F.lit("triangle").alias("kind"), F.col("run_id").alias("id"),
                   F.when(F.col("known").isNull(), F.lit("unknown_graph"))
                   .when(~F.col("colors").between(1, PRIME), F.lit("bad_colors"))
                   .when(~F.col("repetitions").between(F.lit(1), F.col("n_hash_rows")), F.lit("bad_repetitions"))
                   .alias("problem")))
    sk = (t.sketch_specs.crossJoin(n_rows)
          .select(F.lit("sketch").alias("kind"), F.col("spec_id").alias("id"),
                  F.when(~F.col("depth").between(F.lit(1), F.col("n_hash_rows")), F.lit("bad_depth"))
                  .when(~F.col("width").between(1, PRIME), F.lit("bad_width"))
                  .when(F.col("range_lo") > F.col("range_hi"), F.lit("bad_range"))
                  .when(F.col("top_k") < 1, F.lit("bad_top_k"))
                  .when(F.col("max_items").isNotNull() & (F.col("max_items") < 1), F.lit("bad_max_items"))
                  .alias("problem")))
    return (tri.unionByName(sk)
            .select("kind", F.col("id").cast("int"), F.col("problem").isNull().alias("ok"), "problem"))
