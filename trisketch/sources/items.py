"""Item lines: parsing, batch reads, and the streaming sources.

A received line is meant to hold one integer.  Streams come from a socket
(the live form) or from replayable files of the line table, read with a fixed
schema so that a restarted query sees the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_int64, trim_ascii
from .tables import SCHEMAS


def parse_items(lines: DataFrame, line: str = "line", on_error: str = "null") -> DataFrame:
    """Add ``item`` (long or null) and ``blank`` to every line.

    ``on_error="null"`` keeps invalid lines with a null item, ``"drop"``
    removes them and ``"fail"`` raises when a task meets one.
    """
    item = parse_int64(F.col(line))
    out = lines.withColumns({"item": item, "blank": F.length(trim_ascii(F.col(line))) == 0})
    if on_error == "drop":
        return out.where(F.col("item").isNotNull())
    if on_error == "fail":
        bad = F.raise_error(F.concat(F.lit("invalid item line: "), F.col(line)))
        return out.withColumn("item", F.when(F.col("item").isNull(), bad.cast("long"))
                              .otherwise(F.col("item")))
    if on_error != "null":
        raise ValueError("on_error must be 'null', 'drop' or 'fail'")
    return out


def item_file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Replayable stream of item-line Parquet files under ``folder``.

    Uses the fixed line-table schema; ``glob`` restricts the files read and
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    r = spark.readStream.schema(SCHEMAS["item_lines"])
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def item_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Live stream of text lines from ``host:port`` in the line-table shape.

    A socket cannot replay, so recovery guarantees hold only for file
    streams; ``batch_id`` is filled from the micro-batch id by the sink.
    """
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", True).load())
    return raw.select(F.lit(port).cast("int").alias("port"),
                      F.lit(None).cast("long").alias("batch_id"),
                      F.col("timestamp").alias("received_at"),
                      F.col("value").alias("line"))
