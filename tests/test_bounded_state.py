"""Streams with state of fixed size: frequent items and triangle estimates within their bounds."""

import datetime
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import LINE_SCHEMA
from trisketch.operators.graph import canonical_edges
from trisketch.operators.triangles import count_triangles
from trisketch.plans import streams
from trisketch.streaming import bounded_state as bs
from trisketch.streaming.epochs import read_epochs
from trisketch.streaming.runner import path_exists


def stream_rows(spark, folder, rows, schema, parts):
    """The rows as a stream of one file per micro-batch."""
    for k in range(parts):
        spark.createDataFrame(rows[k::parts], schema).coalesce(1).write.parquet(f"{folder}/p{k}")
    return lambda: (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                    .option("pathGlobFilter", "*.parquet").parquet(folder + "/*"))


def test_frequent_items_with_few_counters(spark, scratch):
    rng = random.Random(3)
    items = [rng.choice([-7, 5, 5, 9]) if rng.random() < 0.4 else rng.randint(0, 10 ** 6) for _ in range(6000)]
    now = datetime.datetime(2026, 1, 1)
    rows = [(1, 0, now, f" {x}") for x in items] + [(2, 0, now, "no item")]
    stream = stream_rows(spark, scratch + "/in", rows, LINE_SCHEMA, 4)
    state, ckpt = scratch + "/s", scratch + "/c"
    first = lambda: path_exists(spark, state + "/commits/epoch=1")
    bs.frequent_items(stream(), state, ckpt, counters=30, should_stop=first)
    bs.frequent_items(stream(), state, ckpt, counters=30)
    saved = read_epochs(spark, state, "counters", bs.COUNTERS).groupBy("epoch").count().collect()
    assert len(saved) == 4 and all(r["count"] <= 30 for r in saved)
    counts, n = Counter(items), len(items)
    found = {r.item: r.estimate for r in bs.read_frequent_items(spark, state, 0.08, 30).collect()}
    assert {x for x, c in counts.items() if c >= 0.08 * n} <= set(found)
    assert all(counts[x] - n / 31 <= e <= counts[x] and counts[x] >= n * (0.08 - 1 / 31) for x, e in found.items())


def test_triangle_estimates_average_to_the_count(spark, scratch):
    rng = random.Random(5)
    pairs = [(a, b) for a in range(45) for b in range(a) if rng.random() < 0.7]
    rows = [(1, a, b) for a, b in pairs] + [(1, b, a) for a, b in pairs[::3]] + [(2, 4, 4), (2, None, 1), (3, 1, 2)]
    rng.shuffle(rows)
    stream = stream_rows(spark, scratch + "/in", rows, "graph_id long, src long, dst long", 2)
    exact = count_triangles(canonical_edges(spark.createDataFrame(rows, "graph_id long, src long, dst long")))
    exact = {r.graph_id: r.triangles for r in exact.collect()}[1]
    found = []
    for seed in range(4):
        state = f"{scratch}/s{seed}"
        bs.sampled_edges(stream(), state, f"{scratch}/c{seed}", 400, seed)
        got = {(r.graph_id, r.sample_size): (r.sampled_edges, r.estimate)
               for r in bs.sampled_triangles(spark, state, [200, 400]).collect()}
        assert got[2, 200] == got[2, 400] == (0, 0.0) and got[3, 200] == (1, 0.0)
        assert (got[1, 200][0], got[1, 400][0]) == (200, 400)
        found.append(got[1, 400][1])
    assert abs(sum(found) / len(found) / exact - 1) < 0.12 and len(set(found)) > 1
    bs.sampled_edges(stream(), scratch + "/all", scratch + "/call", 5000)
    whole = bs.sampled_triangles(spark, scratch + "/all", [5000]).where("graph_id = 1").first()
    assert (whole.sampled_edges, whole.estimate) == (len(pairs), exact)


@pytest.mark.parametrize("folder", ["odd"])
def test_reports_over_the_tables(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {r.graph_id: r.triangles for r in count_triangles(canonical_edges(
        streams.Tables(spark, d).edges)).collect()}
    for r in streams.edge_stream_triangles(spark, d, sizes=(5_000, 100_000)).collect():
        true = exact.get(r.graph_id, 0)
        assert r.estimate == true if r.sampled_edges < r.sample_size else abs(r.estimate - true) <= 0.5 * true
    items = streams.Tables(spark, d).item_lines.where(F.trim("line").try_cast("long").isNotNull())
    top = items.groupBy("port", F.trim("line").try_cast("long").alias("item")).count()
    frequent = {(r.port, r.item) for r in streams.stream_frequent_items(spark, d).collect()}
    sizes = {r.port: r["count"] for r in items.groupBy("port").count().collect()}
    assert {(r.port, r.item) for r in top.collect() if r["count"] >= 0.012 * sizes[r.port]} <= frequent


def test_only_edges_of_low_priority_are_brought_together(spark, monkeypatch):
    plans = []
    write = bs.materialize

    def noting(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(bs, "materialize", noting)
    step = 1 << (bs.PRIORITY_BITS - bs.UPPER_BITS)
    edges = spark.createDataFrame([(1, i, i + 1, i * step) for i in range(50)], bs.SAMPLE)
    kept, left_out = bs.lowest_priorities(edges, 5)
    assert sorted(r.u for r in kept.collect()) == [0, 1, 2, 3, 4]
    assert left_out.first().cut == 5 * step
    assert "BroadcastHashJoin [graph_id#" in plans[0] and "SortMergeJoin" not in plans[0]
