"""Exact vector search against a plain comparison of all vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trisketch.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<double>, score int"


def plain_search(rows, k):
    def whole(v):
        return [math.floor(256 * x) for x in v]
    able = [(i, whole(v)) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(256 * x) for x in v)]
    out = []
    for i, q in able:
        if i % 50 == 0:
            scores = sorted((-max(vs.LOWEST, min(vs.HIGHEST, sum(a * b for a, b in zip(q, x)))), j)
                            for j, x in able if j != i)
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(out)


def searched(spark, rows, k=5):
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in vs.nearest_vectors(df.where(F.col("vec_id") % 50 == 0), df, k).collect())


def test_clusters_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vs, "LEAST_SHARD", 200)
    monkeypatch.setattr(vs, "BLOCK", 16)
    monkeypatch.setattr(vs, "PACK", 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.05 * rng.normal(size=8)).tolist()) for i in range(700)]
    rows += [(i, [0.5] * 8) for i in range(700, 900)]
    rows += [(1000, None), (1050, [math.nan] * 8), (1100, [0.1, None]), (1150, [math.inf]), (None, [1.0] * 8),
             (1200, [0.3, -0.2]), (1250, []), (1300, [0.0] * 8), (-50, [-1.0] * 8)]
    assert searched(spark, rows) == plain_search(rows, 5)


def test_extreme_components_stay_exact(spark):
    rows = [(0, [1e17, 3.0]), (1, [1e-3, 1e15]), (2, [7e16, 0.5]), (50, [-1e200, 1.0]), (3, [-5e9, 2e8]), (4, [1e306])]
    assert searched(spark, rows, 3) == plain_search(rows, 3)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_without_queries_or_vectors(spark, rows):
    assert searched(spark, rows) == []


def test_blocks_below_the_bound_are_skipped():
    rng = np.random.default_rng(0)
    centres = 300 * rng.normal(size=(40, 16))
    x = np.floor(np.repeat(centres, 64, axis=0) + rng.normal(size=(2560, 16)))
    blocks = vs.close_blocks(x, 64)
    assert sorted(np.concatenate(blocks).tolist()) == list(range(2560))
    high, low = (np.stack([f(x[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    best, scored = vs.search_blocks(x[:50], np.arange(50), [(b, x[b]) for b in blocks], high, low, 5)
    scores = x[:50] @ x.T
    scores[np.arange(50), np.arange(50)] = -np.inf
    assert (best.scores == -np.sort(-scores, axis=1)[:, :5]).all()
    assert scored < 50 * len(blocks) / 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings_of_the_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(path + "/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = vs.nearest_embeddings(spark, path)
    assert dict(got.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}
    assert sorted(tuple(r) for r in got.collect()) == plain_search(rows, 5)
