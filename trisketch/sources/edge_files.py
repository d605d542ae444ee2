"""Edge-list text files: strict scan, reject listing and idempotent ingest.

A delivered file holds one ``u,v`` pair per line.  Lines arrive either as raw
text files (``read_edge_text``) or as a line table with ``file_name``,
``line_no``, ``graph_id`` and ``line``.  Parsing is one projection of native
expressions (``trim``, ``split``, pattern test, ``try_cast``), so a bad line
costs nothing but its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import edge_line_fields
from ..session import materialize
from ..streaming.runner import path_exists

EDGE_LINE_COLUMNS = ["file_name", "line_no", "graph_id", "line"]
# Lines of one file written by one task during ingest.
LINES_PER_WRITE_TASK = 4_000_000

# Declared schemas of the ingested tables; partition columns are read back
# with these types instead of inferred ones.
INGESTED_SCHEMAS = {
    "edges": "file_name string, line_no bigint, graph_id bigint, src bigint, dst bigint",
    "quarantine": "file_name string, line_no bigint, graph_id bigint, line string, reason string",
    "file_report": "file_name string, graph_id bigint, n_lines bigint, n_valid bigint, "
                   "n_invalid bigint, n_self_loops bigint, max_line_no bigint",
}

# A column that is null only in the empty row of an emptied partition.
ALWAYS_SET = {"edges": "src", "quarantine": "reason", "file_report": "n_lines"}


def read_edge_text(spark: SparkSession, paths: str | list[str], graph_id: int | None = None) -> DataFrame:
    """Text files as parsed lines, written once: the columns of :func:`parse_edge_lines`.

    A line ends at LF, CR or CR LF.  Files are read in splits, by many tasks if
    they are large.  Each task numbers the lines of its splits, and the lengths of
    the splits before one give its first line number.  ``line`` is kept for invalid
    lines only.
    """
    split = ["file_name", "_split"]
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"), F.lit(graph_id).cast("long").alias("graph_id"),
        F.col("value").alias("line"))
    f = edge_line_fields(F.col("line"))
    parsed = materialize(raw.select(
        *split, "_row", "graph_id", F.when(f["reason"].isNotNull(), F.col("line")).alias("line"),
        f["src"].alias("src"), f["dst"].alias("dst"), f["reason"].alias("reason")))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("_split")
                             .rowsBetween(Window.unboundedPreceding, -1))
    splits = materialize(parsed.groupBy(*split).agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("_first"))
                         .withColumn("_before", F.coalesce(before, F.lit(0))))
    number = (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no")
    return parsed.join(splits, split).select("file_name", number, "graph_id", "line", "src", "dst", "reason")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``src``, ``dst`` and ``reason`` (null when valid); parsed lines stay as they are."""
    if "reason" in lines.columns:
        return lines
    f = edge_line_fields(F.col("line"))
    return lines.select(*[c for c in EDGE_LINE_COLUMNS if c in lines.columns],
                        f["src"].alias("src"), f["dst"].alias("dst"),
                        f["reason"].alias("reason"))


def valid_edges(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, graph_id, src, dst)`` of the valid lines only."""
    if "reason" in lines.columns:
        valid = lines.where(F.col("reason").isNull())
    else:
        # Two fields that are both numbers leave no reason to reject a line.  Spark repeats
        # a filter's expressions, and this one has far fewer than the reason.
        f = edge_line_fields(F.col("line"))
        valid = (lines.where(f["n_fields"] == 2).select("*", f["src"].alias("src"), f["dst"].alias("dst"))
                 .where("src is not null and dst is not null"))
    return valid.select("file_name", "line_no", "graph_id", "src", "dst")


def edge_line_rejects(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, graph_id, line, reason)`` for every invalid line."""
    return (parse_edge_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "graph_id", "line", "reason"))


def strict_edge_scan(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, src, dst)``; any invalid line is an error.

    All lines are checked before any row is returned, so no choice of columns
    and no limit can skip the check.  The error names file, line and reason.
    """
    p = parse_edge_lines(lines)
    bad = p.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason").first()
    if bad:
        raise ValueError(f"invalid edge line {bad['file_name']}:{bad['line_no']} ({bad['reason']})")
    return p.select("file_name", "line_no", "src", "dst")


def file_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid, invalid, valid self-loops and the last line number."""
    p = parse_edge_lines(lines)
    ok = F.col("reason").isNull()
    return p.groupBy("file_name").agg(
        F.first("graph_id", ignorenulls=True).alias("graph_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(ok).alias("n_valid"),
        F.count_if(~ok).alias("n_invalid"),
        F.count_if(ok & (F.col("src") == F.col("dst"))).alias("n_self_loops"),
        F.max("line_no").alias("max_line_no"))


def ingest_edge_files(lines: DataFrame, target: str) -> dict[str, str]:
    """Write typed edges, quarantined lines and a per-file report under ``target``.

    * ``edges``: valid lines, partitioned by ``graph_id`` and ``file_name``;
    * ``quarantine``: invalid lines with file name, line number, text and
      reason, partitioned the same way;
    * ``file_report``: one row per file, from :func:`file_quality`.

    Partitions are overwritten dynamically, so rerunning a file replaces its
    rows and leaves other files untouched; a rerun never appends copies.  Where a
    corrected file has no more rows for a partition it once filled, that partition
    is overwritten with an empty row, which :func:`read_ingested` leaves out.
    Returns the three table paths.
    """
    p = materialize(parse_edge_lines(lines)) if "reason" not in lines.columns else lines
    report = materialize(file_quality(p))
    paths = {name: f"{target.rstrip('/')}/{name}" for name in INGESTED_SCHEMAS}
    good = (p.where(F.col("reason").isNull())
            .select("file_name", "line_no", "graph_id", "src", "dst"))
    bad = (p.where(F.col("reason").isNotNull())
           .select("file_name", "line_no", "graph_id", "line", "reason"))
    # Rows are spread by file and line-number chunk, so one huge file is
    # written by many tasks (one Parquet file each) rather than by one.
    chunk = F.floor(F.col("line_no") / F.lit(LINES_PER_WRITE_TASK))
    tables = {"edges": (good, report.where("n_valid > 0"), [chunk]),
              "quarantine": (bad, report.where("n_invalid > 0"), [chunk]),
              "file_report": (report, report, [])}
    for name, (df, filled, spread) in tables.items():
        if path_exists(lines.sparkSession, paths[name]):
            emptied = _emptied_partitions(lines.sparkSession, paths[name], name, report, filled)
            df = df.unionByName(emptied, allowMissingColumns=True)
        (df.repartition("graph_id", "file_name", *spread).write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("graph_id", "file_name").parquet(paths[name]))
    return paths


def _emptied_partitions(spark: SparkSession, path: str, table: str, delivered: DataFrame,
                        filled: DataFrame) -> DataFrame:
    """Partitions that the delivered files once filled and now don't."""
    keys = ["graph_id", "file_name"]
    there = spark.read.schema(INGESTED_SCHEMAS[table]).parquet(path).select(*keys).distinct()
    return materialize(there.join(delivered.select("file_name"), "file_name", "left_semi")
                       .join(filled.select(*keys), keys, "left_anti").select(*keys))


def read_ingested(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one ingested table (``edges``, ``quarantine`` or ``file_report``) back."""
    schema = INGESTED_SCHEMAS[table]
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.schema(schema).parquet(path).where(F.col(ALWAYS_SET[table]).isNotNull()).select(*columns)
