"""Shared inputs of the catalogue jobs: graphs, launches and hash rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import canonical_edges
from ..session import save_table
from ..sources.edge_files import valid_edges
from ..sources.tables import Tables

# Colours, hash row and salt of the single-run catalogue reports.
DEFAULT_COLORS = 4
DEFAULT_SALT = 42
TRIPLE_COLORS = 3


def edge_graph_ids(t: Tables) -> DataFrame:
    """Distinct ``graph_id`` of the edge rows (registered or not)."""
    return t.edges.select("graph_id").distinct()


def table_canonical(t: Tables) -> DataFrame:
    """Canonical edges of every graph held in the edge table, written once.

    Most reports read the simple graph in several branches (degrees, both
    degree joins, colourings, parts); materialising it keeps the dedup
    shuffle of the raw rows to a single pass.
    """
    return save_table(canonical_edges(t.edges), "edges")


def file_pairs(t: Tables) -> DataFrame:
    """``(graph_id, src, dst)`` from valid lines of file-delivered graphs."""
    files = t.graphs.where(F.col("source") == "file").select("graph_id")
    return (valid_edges(t.edge_lines).join(files, "graph_id", "left_semi")
            .select("graph_id", "src", "dst"))


def hash_row(t: Tables, row_id: int = 0) -> DataFrame:
    return t.hash_coeffs.where(F.col("row_id") == row_id).select("a", "b")


def shared_runs(t: Tables, colors: Sequence[int], rows: Sequence[int]) -> DataFrame:
    """``(repetition, colors, a, b)``: colourings of every graph by these hash rows."""
    return t.hash_coeffs.where(F.col("row_id").isin(list(rows))).select(
        F.col("row_id").cast("int").alias("repetition"),
        F.explode(F.array(*map(F.lit, colors))).alias("colors"), "a", "b")


def launches_on(t: Tables, source: str) -> DataFrame:
    """Launch rows whose graph is registered with the given source."""
    g = t.graphs.where(F.col("source") == source).select("graph_id")
    return t.color_runs.join(g, "graph_id", "left_semi")
