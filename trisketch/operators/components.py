"""Connected components by repeated contraction.

In each pass every vertex picks, within its closed neighbourhood, the vertex
with the smallest pseudo-random priority, and all vertices with the same pick
merge.  Priorities are drawn anew in each pass, so a long chain shrinks by
about half per pass whatever its ids are, and a clique or a star collapses at
once.  The passes' pick tables shrink in the same way; they are joined in
reverse to label the original vertices.

Every pass is one aggregate and two equality joins over shuffled tables.
Tables that are joined were written first, so that both sides of a join are
shuffled afresh and adaptive execution can split a hub's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import PassTable, materialize
from .graph import _by, canonical_edges


def _picks(edges: DataFrame, keys: list[str], salt: int) -> DataFrame:
    """``(by..., x, root)``: each vertex and the neighbour, or itself, that it joins."""
    ends = (edges.select(*keys, F.col("u").alias("x"), F.col("v").alias("y"))
            .unionByName(edges.select(*keys, F.col("v").alias("x"), F.col("u").alias("y"))))

    def priority(c: str):
        return F.xxhash64(F.col(c), F.lit(salt))

    # Two numbers, not a struct of them: a struct's minimum would have every edge sorted.  The hash of
    # one long and one salt is never the same for two ids, so there are no ties.
    return (ends.groupBy(*keys, "x").agg(F.min(priority("y")).alias("least"), F.min_by("y", priority("y")).alias("best"))
            .select(*keys, "x", F.when(F.col("least") < priority("x"), F.col("best")).otherwise(F.col("x")).alias("root")))


def connected_components(edges: DataFrame, by: Sequence[str] | str | None = ("graph_id",),
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """``(by..., vertex, component)``: the smallest vertex id that each vertex reaches.

    ``edges`` has two long endpoint columns.  Direction, repeats, self-loops
    and rows with a null end don't matter.  Vertices without an edge to
    another vertex are absent; an edgeless input gives an empty result.
    """
    keys = _by(by)
    edge_table, label_table = (PassTable(edges.sparkSession, "components-" + x) for x in ("edges", "labels"))
    rest = edge_table.save(canonical_edges(edges, keys, src, dst))
    picks: list[DataFrame] = []
    while not picks or not rest.isEmpty():
        p = materialize(_picks(rest, keys, len(picks)))
        picks.append(p)
        # Each vertex is there once, so its table is hashed and the edges needn't be sorted.
        p = p.hint("shuffle_hash")
        merged = (rest
                  .join(p.select(*keys, F.col("x").alias("u"), F.col("root").alias("src")), [*keys, "u"])
                  .join(p.select(*keys, F.col("x").alias("v"), F.col("root").alias("dst")), [*keys, "v"]))
        rest = edge_table.save(canonical_edges(merged, keys))
    labels = picks.pop()
    while picks:
        later = labels.select(*keys, F.col("x").alias("root"), F.col("root").alias("final"))
        labels = label_table.save(
            picks.pop().join(later, [*keys, "root"], "left")
            .select(*keys, "x", F.coalesce("final", "root").alias("root")))
    least = materialize(labels.groupBy(*keys, "root").agg(F.min("x").alias("component")))
    return labels.join(least, [*keys, "root"]).select(*keys, F.col("x").alias("vertex"), "component")
