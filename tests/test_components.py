"""Connected components against a plain search, and the size columns of the job."""

import os
import random
import time

import pytest

from trisketch.operators.components import connected_components
from trisketch.plans import graphs


def plain_components(edges):
    near = {}
    for g, a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault((g, a), set()).add((g, b))
            near.setdefault((g, b), set()).add((g, a))
    out = {}
    for start in sorted(near):
        todo = [start] if start not in out else []
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = start[1]
                todo += near[x]
    return out


def test_chains_stars_and_odd_rows(spark):
    rng = random.Random(3)
    edges = [(1, i, i + 1) for i in range(60)] + [(1, 1000, 1000 + i) for i in range(50)]
    edges += [(2, rng.randint(-40, 40), rng.randint(-40, 40)) for _ in range(45)]
    edges += [(1, 5, 5), (1, None, 3), (3, 7, 7), (2, None, None), (1, 1, 0)]
    df = spark.createDataFrame(edges, "graph_id long, src long, dst long")
    got = {(r.graph_id, r.vertex): r.component for r in connected_components(df).collect()}
    assert got == plain_components(edges)
    assert connected_components(df.limit(0)).count() == 0


def test_many_passes_take_no_longer_to_plan(spark):
    start = time.monotonic()
    chain = spark.range(60_000).selectExpr("1L as graph_id", "id as src", "id + 1 as dst")
    labels = connected_components(chain)
    assert labels.count() == 60_001 and labels.where("component <> 0").isEmpty()
    assert time.monotonic() - start < 150


@pytest.mark.parametrize("folder", ["odd"])
def test_job_covers_both_sources(spark, data_root, folder):
    rows = graphs.connected_components(spark, os.path.join(data_root, folder)).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault((r.graph_id, r.component), []).append(r)
    assert rows and all(r.n_vertices == len(v) >= 2 and r.component == min(x.vertex for x in v)
                        for v in sizes.values() for r in v)
    assert {201, 101} <= {r.graph_id for r in rows}
