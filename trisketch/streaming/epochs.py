"""Epoch-keyed output folders: the idempotent write path of every stream job.

A micro-batch writes each of its outputs to ``<table>/epoch=<id>`` with
overwrite, and writes its commit marker last.  A batch replayed after a
restart carries the same input (the source offsets are in the checkpoint),
so it rewrites the same folders with the same rows; readers take only
committed epochs, so a half-written batch is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .runner import path_exists


def epoch_path(root: str, table: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/epoch={int(epoch_id)}"


def write_epoch(df: DataFrame, root: str, table: str, epoch_id: int) -> None:
    """Replace this epoch's rows of ``table``."""
    df.write.mode("overwrite").parquet(epoch_path(root, table, epoch_id))


def commit_epoch(spark: SparkSession, root: str, epoch_id: int) -> None:
    """Mark the epoch complete; written after all of its outputs."""
    marker = spark.range(1).select(F.lit(int(epoch_id)).cast("long").alias("epoch_marker"))
    write_epoch(marker.coalesce(1), root, "commits", epoch_id)


def read_epochs(spark: SparkSession, root: str, table: str, schema: str,
                before: int | None = None) -> DataFrame:
    """Rows of ``table`` from committed epochs, with an ``epoch`` column.

    ``before`` keeps only epochs below that id, which is how a batch decides
    from earlier batches alone.
    """
    base = f"{root.rstrip('/')}/{table}"
    commits = f"{root.rstrip('/')}/commits"
    full = f"epoch bigint, {schema}" if schema else "epoch bigint"
    if not (path_exists(spark, base) and path_exists(spark, commits)):
        return spark.createDataFrame([], full)
    df = spark.read.option("basePath", base).schema(f"{schema}, epoch bigint" if schema else "epoch bigint") \
        .parquet(base)
    done = spark.read.option("basePath", commits).schema("epoch_marker bigint, epoch bigint") \
        .parquet(commits).select("epoch").distinct()
    df = df.join(done, "epoch", "left_semi")
    if before is not None:
        df = df.where(F.col("epoch") < F.lit(int(before)))
    return df


def last_epoch(spark: SparkSession, root: str) -> int:
    """The latest committed epoch, or -1."""
    commits = f"{root.rstrip('/')}/commits"
    if not path_exists(spark, commits):
        return -1
    last = spark.read.schema("epoch_marker bigint").parquet(commits).agg(F.max("epoch_marker")).first()[0]
    return -1 if last is None else last


def read_snapshot(spark: SparkSession, root: str, table: str, schema: str, epoch_id: int) -> DataFrame:
    """Rows that one epoch wrote to ``table``; none if it wrote nothing."""
    path = epoch_path(root, table, epoch_id)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's values from its latest epoch (update-mode snapshots)."""
    s = F.struct(F.col("epoch"), *[F.col(v) for v in values])
    return (df.groupBy(*keys).agg(F.max(s).alias("_last"))
            .select(*keys, *[F.col("_last")[v].alias(v) for v in values]))
