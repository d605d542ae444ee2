"""Readers for the catalogue, edge, item and parameter tables.

Each table is Parquet named ``<data_dir>/<name>.parquet`` and is read with
its declared schema, so column pruning and filter pushdown reach the scan and
a changed file fails loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "graphs": "graph_id bigint, name string, kind string, source string, "
              "note string, created_at timestamp",
    "edges": "graph_id bigint, src bigint, dst bigint",
    "edge_lines": "file_name string, line_no bigint, graph_id bigint, line string",
    "item_lines": "port int, batch_id bigint, received_at timestamp, line string",
    "hash_coeffs": "row_id int, a bigint, b bigint, c3 bigint, c2 bigint, "
                   "c1 bigint, c0 bigint",
    "sketch_specs": "spec_id int, port int, depth int, width int, range_lo bigint, "
                    "range_hi bigint, top_k int, max_items bigint",
    "color_runs": "run_id int, graph_id bigint, colors int, repetitions int, "
                  "exact_flag int, split_salt bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; known tables get their fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).edges``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
