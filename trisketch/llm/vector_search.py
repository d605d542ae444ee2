"""Exact search for the vectors of highest inner product, with block-at-a-time pruning.

Components are scaled and rounded down to integers, so scores are exact.  Vectors are
dealt to shards of bounded size.  A shard cuts its vectors into small blocks that lie
close together and keeps, for each block, a forward index (the vectors themselves) and
the highest and lowest value of each component.

No vector of a block can score higher than the sum of each component's best product.
A query takes a shard's blocks in order of that bound and stops at the first block
whose bound is below its k-th best score so far.  The best of all shards are merged.
Queries come in packs, so that a pack and a shard fit one task at any table size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

BLOCK = 256
# Vectors of a shard: a 64th of the table between these bounds.
LEAST_SHARD, MOST_SHARD = 8_192, 262_144
PACK = 131_072
# Queries whose bounds are held at once.
QUERIES_AT_ONCE = 2_048
# Scores are kept within these bounds; the lower one also marks a free place.
HIGHEST = (1 << 63) - 1
LOWEST = -HIGHEST


def _integers(column: pa.ChunkedArray | pa.Array, scale: float) -> np.ndarray:
    """Scaled components, rounded down; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(
        scale * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def close_blocks(x: np.ndarray, size: int = BLOCK) -> list[np.ndarray]:
    """Row numbers of ``x`` in blocks: halved along the widest component until they fit."""
    todo, out = [np.arange(len(x))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            out.append(rows)
            continue
        widest = np.ptp(x[rows], axis=0).argmax() if x.shape[1] else 0
        half = np.argpartition(x[rows, widest], len(rows) // 2) if x.shape[1] else np.arange(len(rows))
        todo += [rows[half[:len(rows) // 2]], rows[half[len(rows) // 2:]]]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for whole numbers held as doubles, exact and kept within 64 bits."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, LOWEST, HIGHEST).astype(np.int64)


def _index_shard(scale: float):
    def run(rows: pa.Table) -> pa.Table:
        x, ids = _integers(rows["vector"], scale), rows["id"].to_numpy()
        kind = "<f4" if (x.astype("<f4") == x).all() else "<f8"
        out = [(len(b), ids[b].astype("<i8").tobytes(), x[b].astype(kind).tobytes(),
                x[b].max(axis=0).astype("<f8").tobytes(), x[b].min(axis=0).astype("<f8").tobytes())
               for b in close_blocks(x)]
        names = ["n", "ids", "vectors", "high", "low"]
        types = [pa.int64()] + 4 * [pa.binary()]
        return pa.table({"shard": pa.array([rows["shard"][0].as_py()] * len(out), pa.int64()),
                         **{c: pa.array(v, t) for c, t, v in zip(names, types, zip(*out))}})

    return run


class _Best:
    """The ``k`` highest scores of each query so far, ties to the smaller identifier."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores = np.full((n, k), LOWEST)
        self.ids = np.full((n, k), HIGHEST)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        hit = scores.max(axis=1) >= self.scores[queries, -1]
        queries, scores, ids = queries[hit], scores[hit], ids[hit]
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.ids[queries], ids])
        first = np.lexsort((ids, -scores), axis=-1)[:, :self.k]
        self.scores[queries] = np.take_along_axis(scores, first, axis=1)
        self.ids[queries] = np.take_along_axis(ids, first, axis=1)


def search_blocks(q: np.ndarray, own: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], high: np.ndarray,
                  low: np.ndarray, k: int) -> tuple[_Best, int]:
    """The best of ``blocks``, given as ``(ids, vectors)``, for each query, and how many blocks they scored."""
    bounds = np.clip(products(np.maximum(q, 0), high).astype(object) + products(np.minimum(q, 0), low),
                     LOWEST, HIGHEST).astype(np.int64)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best, going, scored = _Best(len(q), k), np.arange(len(q)), 0
    for turn in range(len(blocks)):
        block = order[going, turn]
        worth = bounds[going, block] >= best.scores[going, -1]
        going, block = going[worth], block[worth]
        if not len(going):
            break
        by_block = np.argsort(block, kind="stable")
        for rows in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
            ids, x = blocks[block[rows[0]]]
            asked = going[rows]
            scores = products(q[asked], x)
            itself = own[asked][:, None] == ids
            best.add(asked, np.where(itself, LOWEST, scores), np.where(itself, HIGHEST, ids))
            scored += len(asked)
    return best, scored


def _search_shard(scale: float, k: int):
    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        names = ["q", "query_id", "vec_id", "score"]
        out = [pa.table({c: pa.array([], pa.int64()) for c in names})]
        if not queries.num_rows or not index.num_rows:
            return out[0]
        q = _integers(queries["vector"], scale)
        high, low = (np.stack([np.frombuffer(v.as_py(), "<f8") for v in index[c]]) for c in ("high", "low"))
        width = min(q.shape[1], high.shape[1])
        blocks = []
        for n, ids, raw in zip(*(index[c].to_pylist() for c in ("n", "ids", "vectors"))):
            kind = "<f4" if len(raw) == 4 * n * high.shape[1] else "<f8"
            x = np.frombuffer(raw, kind).reshape(n, high.shape[1])
            blocks.append((np.frombuffer(ids, "<i8"), x[:, :width].astype(float)))
        number, own = queries["q"].to_numpy(), queries["id"].to_numpy()
        for at in range(0, len(q), QUERIES_AT_ONCE):
            part = slice(at, at + QUERIES_AT_ONCE)
            best, _ = search_blocks(q[part, :width], own[part], blocks, high[:, :width], low[:, :width], k)
            row, place = np.nonzero((best.scores != LOWEST) | (best.ids != HIGHEST))
            out.append(pa.table(dict(zip(names, (number[part][row], own[part][row], best.ids[row, place],
                                                 best.scores[row, place])))))
        return pa.concat_tables(out)

    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query, or all if fewer.

    Both tables hold a whole-number identifier and a list of numbers.  Components are
    multiplied by ``scale`` and rounded down.  Equal scores go to the smaller
    identifier, and rows with a query's own identifier are not its results.

    A vector takes no part if it or its identifier is null, or if a component is null
    or, once scaled, not finite.  Shorter vectors count as filled up with zeros, and a
    score beyond 64 bits as the nearest one within.  Of rows that repeat an identifier
    each is a query and a result of its own.  Without queries or vectors the result is
    empty; other columns are not read.
    """
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c)
                          & (F.abs(c.cast("double") * scale) < float("inf")))
        return (rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
                .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")))

    asked = materialize(usable(queries)).withColumn("q", F.monotonically_increasing_id())
    found = usable(vectors)
    n, n_asked = found.count(), asked.count()
    shards = max(1, -(-n // min(MOST_SHARD, max(LEAST_SHARD, n // 64))))
    packs = max(1, -(-n_asked // PACK))
    index = materialize(
        found.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))
        .groupBy("shard").applyInArrow(_index_shard(scale),
                                       "shard long, n long, ids binary, vectors binary, high binary, low binary"))

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    dealt = asked.select("q", "id", "vector", F.pmod("q", F.lit(packs)).alias("pack"), every(shards).alias("shard"))
    best = (dealt.groupBy("shard", "pack").cogroup(index.withColumn("pack", every(packs)).groupBy("shard", "pack"))
            .applyInArrow(_search_shard(scale, k), "q long, query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings of highest inner product for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % 50 == 0), vectors)
