"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Centres fitted to a bounded sample divide the sphere into cells.  A vector close
to a border may have a near copy on the other side, so it is also sent, as a
guest, to every cell that could hold one; the triangle inequality tells which.
Each vector is compared, in its own cell, with the cell's owners and guests, and
so meets all its near copies exactly once.

Equal vectors are compared as one.  A cell with more vectors than fit a block is
split into a grid of blocks, each of which is a task's work of its own.  A block
passes on how many links each vector has and a spanning forest of the links,
never all pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize
from ..sources.tables import read_table

BLOCK = 2048
# Bound of the sample that the centres are fitted to.
SAMPLE_VECTORS = 20_000
MOST_CELLS = 256
# How many times its expected share a difference between near copies may point across a border.
SPREAD = 4.0


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision, from a column of equally long lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme components finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Unit centres of unit vectors ``x``."""
    rng = np.random.default_rng(seed)
    centres = x[rng.permutation(len(x))[:cells]]
    for _ in range(rounds):
        home = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.where(norm > 0, norm, 1), centres)
    return centres


def cells_of(x: np.ndarray, centres: np.ndarray, threshold: float, spread: float | None = None
             ) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a mask of all cells in which it must appear.

    Let ``y`` be nearest to centre ``b`` and ``x`` to centre ``a``, with ``x``
    within distance ``r`` of ``y``.  Then ``y (b - a) <= r |b - a|``.  Equality needs
    ``x - y`` to point from one centre to the other.  In ``d`` dimensions such a
    difference has only a share of about ``1 / sqrt(d)`` in any one direction, so
    ``spread`` times that share is reached, or all of ``r`` without ``spread``.
    """
    sims = x @ centres.T
    home = sims.argmax(axis=1)
    reach = (2 - 2 * threshold) ** 0.5 * min(1.0, spread / x.shape[1] ** 0.5 if spread else 1.0)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    near = sims.max(axis=1, keepdims=True) - sims <= reach * apart[home] + 1e-6
    near[np.arange(len(x)), home] = True
    return home, near


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) of a boolean matrix that connect what all its links connect."""
    found = []
    open_rows = linked.any(axis=1)
    open_columns = np.ones(linked.shape[1], dtype=bool)
    for start in np.flatnonzero(open_rows):
        todo = [start] if open_rows[start] else []
        open_rows[start] = False
        while todo:
            row = todo.pop()
            columns = np.flatnonzero(linked[row] & open_columns)
            open_columns[columns] = False
            found += [(row, c) for c in columns]
            rows = np.flatnonzero(open_rows)
            seen = linked[np.ix_(rows, columns)]
            hit = seen.any(axis=1)
            found += zip(rows[hit], columns[seen[hit].argmax(axis=1)]) if hit.any() else []
            open_rows[rows[hit]] = False
            todo += rows[hit].tolist()
    return found


def _compare(threshold: float):
    """Links between a block's owners and members, as rows ``(u, v, n)``.

    ``v`` is null where ``n`` counts links, copies included; else the row is a
    link of the spanning forest.
    """
    def run(rows: pa.Table) -> pa.Table:
        own = rows.filter(rows["owner"])
        other = rows.filter(pa.compute.invert(rows["owner"]))
        if not own.num_rows or not other.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("u", "v", "n")})
        u, v = own["id"].to_numpy(), other["id"].to_numpy()
        linked = _matrix(own["vector"]) @ _matrix(other["vector"]).T >= threshold
        linked &= u[:, None] != v
        counts = linked @ other["copies"].to_numpy()
        pairs = np.array(forest(linked), dtype=np.int64).reshape(-1, 2)
        return pa.table({
            "u": np.concatenate([u, u[pairs[:, 0]]]),
            "v": pa.array([None] * len(u) + v[pairs[:, 1]].tolist(), pa.int64()),
            "n": np.concatenate([counts, np.zeros(len(pairs), dtype=np.int64)]).astype(np.int64)})

    return run


def _links(same: DataFrame, dim: int, n: int, threshold: float, spread: float | None) -> DataFrame:
    """Links between ``n`` distinct vectors of length ``dim``, as rows ``(u, v, n)`` of :func:`_compare`."""
    cells = min(MOST_CELLS, max(1, n // BLOCK))
    centres = np.eye(1, dim)
    if cells > 1:
        sample = same.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1, SAMPLE_VECTORS / n) * (1 << 30)))
        fit = sample.select("id", "vector").toArrow().sort_by("id")
        centres = spherical_kmeans(_matrix(fit["vector"]), cells)

    def place(batches):
        for b in batches:
            home, near = cells_of(_matrix(b.column("vector")), centres, threshold, spread)
            row, cell = np.nonzero(near)
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(row)) for c in b.columns), pa.array(cell), pa.array(home[row] == cell)],
                names=[*b.schema.names, "cell", "at_home"])

    placed = materialize(same.mapInArrow(place, same.select("*").schema.add("cell", "long").add("at_home", "boolean")))
    # Owners are cut into ``gi`` parts and members into ``gj``; part meets part.
    grid = placed.groupBy("cell").agg(F.ceil(F.greatest(F.count_if(F.col("at_home")), F.lit(1)) / BLOCK).alias("gi"),
                                      F.ceil(F.count(F.lit(1)) / BLOCK).alias("gj"))
    placed = placed.join(F.broadcast(grid), "cell")  # at most MOST_CELLS rows

    def part(g: str):
        return F.pmod(F.xxhash64("id"), F.col(g))

    def every(g: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(g) - 1))

    carried = ["id", "vector", "copies"]
    blocks = (placed.where("at_home").select("cell", part("gi").alias("i"), every("gj").alias("j"),
                                             F.lit(True).alias("owner"), *carried)
              .unionByName(placed.select("cell", every("gi").alias("i"), part("gj").alias("j"),
                                         F.lit(False).alias("owner"), *carried)))
    return materialize(blocks.groupBy("cell", "i", "j").applyInArrow(_compare(threshold), "u long, v long, n long"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95, spread: float | None = SPREAD) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each row of ``vectors``.

    Two rows are linked when their cosine is at least ``threshold``.
    ``component_id`` is the smallest identifier that links reach, and ``kept``
    marks its row.  A vector that is null, empty, zero or has a null or
    non-finite component links with nothing; others link with vectors of their
    own length only.  A null identifier forms no link either.
    An empty table gives an empty result; other columns are not read.

    In tables of many cells a link across a border can be missed.  With a ``spread`` of
    4 none of 13,000 links between random vectors in 64 dimensions was, with 3 two
    were.  With None no link can be missed, but vectors without clusters are then
    compared with nearly all others.
    """
    x = F.col("vector")
    usable = (F.col("id").isNotNull() & x.isNotNull() & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(x, lambda c: c != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).withColumn(
        "vector", F.when(usable, x))
    distinct = materialize(rows.where(x.isNotNull()).groupBy("vector")
                           .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    sizes = distinct.groupBy(F.size("vector").alias("d")).count().orderBy("d").collect()
    if not sizes:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = reduce(DataFrame.unionByName, [
        _links(distinct.where(F.size("vector") == dim), dim, n, threshold, spread) for dim, n in sizes])
    counts = links.where("v is null").groupBy("u").agg(F.sum("n").alias("n"))
    groups = connected_components(links.where("v is not null"), None, "u", "v")
    named = materialize(
        distinct.join(counts, distinct["id"] == counts["u"], "left")
        .join(groups, distinct["id"] == groups["vertex"], "left")
        .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")))
    return (rows.join(named, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links at a cosine of 0.95 or more, its group, and whether it stays."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
