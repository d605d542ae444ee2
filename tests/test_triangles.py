"""Triangle counts, colourings and colour triples on small graphs built here."""

import hashlib
import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trisketch.operators import coloring as col
from trisketch.operators import graph as g
from trisketch.operators import triangles as tr


def edges_df(spark, pairs, graph_id=1):
    return spark.createDataFrame([(graph_id, a, b) for a, b in pairs], "graph_id long, src long, dst long")


def brute_triangles(pairs):
    es = {(min(a, b), max(a, b)) for a, b in pairs if a is not None and b is not None and a != b}
    adj = {}
    for u, v in es:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    out = set()
    for u, v in es:
        for w in adj[u] & adj[v]:
            out.add(tuple(sorted((u, v, w))))
    return out


def count(spark, pairs):
    canon = g.canonical_edges(edges_df(spark, pairs))
    rows = tr.count_triangles(canon).collect()
    return sum(r.triangles for r in rows)


def runs_df(spark, a, b, colors, graph_id=1):
    return spark.createDataFrame([(graph_id, 0, colors, a, b)],
                                 "graph_id long, repetition int, colors int, a long, b long")


G1 = [(0, 1), (0, 2), (1, 2), (1, 3), (1, 4), (2, 3), (3, 4)]
G2 = [(0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]


def test_g1_exact_and_node_colour(spark):
    assert count(spark, G1) == 3
    canon = g.canonical_edges(edges_df(spark, G1))
    mono = col.monochromatic_edges(canon, runs_df(spark, 3456, 789, 4)).collect()
    assert sorted((r.color, r.u, r.v) for r in mono) == [(1, 0, 1), (1, 0, 2), (1, 1, 2), (2, 3, 4)]
    est = col.node_color_estimates(canon, runs_df(spark, 3456, 789, 4), run_keys=("repetition",)).collect()
    assert [(r.monochromatic, r.estimate) for r in est] == [(1, 16)]
    listed = tr.list_triangles(canon).collect()
    assert sorted((r.u, r.v, r.w) for r in listed) == [(0, 1, 2), (1, 2, 3), (1, 3, 4)]


def test_g2_colour_triples(spark):
    # a = 4099, b = 4086 with three colours gives vertex colours 0, 1, 1, 1, 2.
    canon = g.canonical_edges(edges_df(spark, G2))
    runs = spark.createDataFrame([(1, 0, 3, 4099, 4086)], "graph_id long, run_id int, colors int, a long, b long")
    loads = {(r.c1, r.c2, r.c3): r.n_edges for r in col.color_triple_loads(canon, runs).collect()}
    assert loads == {(0, 0, 1): 2, (0, 1, 1): 5, (0, 1, 2): 4, (1, 1, 1): 3, (1, 1, 2): 5, (1, 2, 2): 2}
    assert sum(loads.values()) == 3 * 7
    tri = {(r.c1, r.c2, r.c3): r.triangles for r in col.color_triple_triangles(canon, runs).collect()}
    assert tri == {(0, 1, 1): 1, (1, 1, 1): 1, (1, 1, 2): 1}


def test_g3_untidy_input(spark):
    pairs = [(0, 1), (1, 0), (1, 2), (0, 2), (0, 2), (2, 2), (-1, 0), (-1, 1)]
    assert edges_df(spark, pairs).count() == 8
    assert g.canonical_edges(edges_df(spark, pairs)).count() == 5
    assert count(spark, pairs) == 2


def test_boundaries(spark):
    assert count(spark, []) == 0
    canon = g.canonical_edges(edges_df(spark, [(2, 3)]))
    est = col.node_color_estimates(canon, runs_df(spark, 3456, 789, 4), run_keys=("repetition",)).collect()
    assert est[0].estimate == 0
    n = 9
    assert count(spark, list(itertools.combinations(range(n), 2))) == n * (n - 1) * (n - 2) // 6
    assert count(spark, [(0, i) for i in range(1, 50)]) == 0
    assert count(spark, [(a, b) for a in range(5) for b in range(100, 110)]) == 0


def test_hub_wheel_is_exact(spark):
    # A hub joined to every vertex of a long cycle: n triangles, one hot vertex.
    n = 3000
    cycle = [(i, (i + 1) % n) for i in range(n)]
    spokes = [(-7, i) for i in range(n)]
    assert count(spark, cycle + spokes) == n
    canon = g.canonical_edges(edges_df(spark, cycle + spokes))
    out = tr.orient_by_degree(canon).groupBy("s").count().agg(F.max("count")).first()[0]
    assert out <= 3


def test_unbroadcast_lists_give_the_same_triangles(spark):
    # Lists too large to broadcast go through a sort-merge join instead.
    rnd = random.Random(5)
    pairs = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(500)] + [(-7, i) for i in range(60)]
    canon = g.canonical_edges(edges_df(spark, pairs))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        listed = tr.list_triangles(canon)
        plan = listed._jdf.queryExecution().executedPlan().toString()
        got = {(r.u, r.v, r.w) for r in listed.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" not in plan
    assert got == brute_triangles(pairs)


def test_broadcast_threshold_units(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for value, expected in [("10485760", 10485760), ("10485760b", 10485760), ("10MB", 10 << 20),
                                ("64m", 64 << 20), ("1g", 1 << 30), ("-1", -1)]:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
            assert tr._broadcast_limit(spark) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_grouped_counts_stay_separate(spark):
    k4 = list(itertools.combinations(range(4), 2))
    df = spark.createDataFrame([(1, a, b) for a, b in k4] + [(2, a, b) for a, b in [(0, 1), (0, 2), (1, 2)]],
                               "graph_id long, src long, dst long")
    got = {r.graph_id: r.triangles for r in tr.count_triangles(g.canonical_edges(df)).collect()}
    assert got == {1: 4, 2: 1}


small_graphs = st.lists(st.tuples(st.integers(-6, 12), st.integers(-6, 12)), max_size=60)


@settings(max_examples=15, deadline=None)
@given(small_graphs)
def test_listing_matches_brute_force(spark, pairs):
    canon = g.canonical_edges(edges_df(spark, pairs))
    got = sorted((r.u, r.v, r.w) for r in tr.list_triangles(canon).collect())
    assert got == sorted(brute_triangles(pairs))


@settings(max_examples=8, deadline=None)
@given(small_graphs, st.integers(1, 8190), st.integers(0, 8190), st.integers(2, 5))
def test_colour_triples_sum_to_exact(spark, pairs, a, b, c):
    canon = g.canonical_edges(edges_df(spark, pairs))
    runs = spark.createDataFrame([(1, 0, c, a, b)], "graph_id long, run_id int, colors int, a long, b long")
    total = sum(r.triangles for r in col.color_triple_triangles(canon, runs).collect())
    assert total == len(brute_triangles(pairs))


def test_estimators_exact_at_one_colour(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(40), rnd.randrange(40)) for _ in range(300)]
    exact = len(brute_triangles(pairs))
    canon = g.canonical_edges(edges_df(spark, pairs))
    est = col.node_color_estimates(canon, runs_df(spark, 17, 5, 1), run_keys=("repetition",)).first()
    assert est.estimate == exact
    launch = spark.createDataFrame([(1, 7, 1, 42)], "graph_id long, run_id int, colors int, split_salt long")
    part = col.edge_partition_estimates(canon, launch).first()
    assert part.estimate == exact


def _counted_listings(monkeypatch):
    calls = []
    listed = tr.list_triangles

    def counting(*args):
        calls.append(args)
        return listed(*args)

    monkeypatch.setattr(tr, "list_triangles", counting)
    monkeypatch.setattr(col, "list_triangles", counting)
    monkeypatch.setattr(col, "count_triangles", counting)
    return calls


def test_repetitions_share_one_listing(spark, monkeypatch):
    rnd = random.Random(11)
    pairs = [(rnd.randrange(30), rnd.randrange(30)) for _ in range(300)]
    canon = g.canonical_edges(edges_df(spark, pairs))
    rows = [(1, j, c, 17 + 90 * j, 5 + j) for j in range(4) for c in (1, 2, 3)]
    runs = spark.createDataFrame(rows, "graph_id long, repetition int, colors int, a long, b long")
    calls = _counted_listings(monkeypatch)
    got = {(r.repetition, r.colors): r.monochromatic for r in
           col.node_color_estimates(canon, runs.withColumn("c", F.col("colors")), ("repetition", "c")).collect()}
    assert len(calls) == 1

    def color(x, a, b, c):
        return (a * x + b) % 8191 % c

    assert got == {(j, c): sum(len({color(x, a, b, c) for x in t}) == 1 for t in brute_triangles(pairs))
                   for _, j, c, a, b in rows}


def test_edge_splits_share_one_listing(spark, monkeypatch):
    rnd = random.Random(12)
    pairs = [(rnd.randrange(30), rnd.randrange(30)) for _ in range(300)]
    canon = g.canonical_edges(edges_df(spark, pairs))
    rows = [(1, c * 10 + salt, c, salt) for c in (1, 2, 3) for salt in (7, 8)]
    launches = spark.createDataFrame(rows, "graph_id long, run_id int, colors int, split_salt long")
    calls = _counted_listings(monkeypatch)
    got = {r.run_id: r.estimate for r in col.edge_partition_estimates(canon, launches).collect()}
    assert len(calls) == 1

    def part(u, v, c, salt):
        return int(hashlib.md5(f"{salt}:{u}:{v}".encode()).hexdigest()[:8], 16) % c

    assert got == {run: c * c * sum(len({part(*e, c, salt) for e in itertools.combinations(t, 2)}) == 1
                                    for t in brute_triangles(pairs)) for _, run, c, salt in rows}


def test_parameters_of_unknown_size_are_broadcast(spark):
    launch = spark.createDataFrame([(4, 42)], "colors int, split_salt long")
    canon = g.canonical_edges(edges_df(spark, G1))
    plan = col.attach_params(canon, launch, [])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan


def test_counts_ignore_direction_and_repeats(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(30), rnd.randrange(30)) for _ in range(200)]
    messy = pairs + [(b, a) for a, b in pairs[:80]] + pairs[:50]
    rnd.shuffle(messy)
    assert count(spark, pairs) == count(spark, messy) == len(brute_triangles(pairs))


def test_median_of_even_repetitions(spark):
    est = spark.createDataFrame([(1, 1.0), (1, 4.0)], "run_id int, estimate double")
    assert col.median_estimate(est, ["run_id"]).first().estimate == 2.5


def test_vertex_and_edge_support_sum_to_three_times(spark):
    rnd = random.Random(9)
    pairs = [(rnd.randrange(25), rnd.randrange(25)) for _ in range(150)]
    canon = g.canonical_edges(edges_df(spark, pairs))
    t = len(brute_triangles(pairs))
    assert sum(r.triangles for r in tr.vertex_triangle_counts(canon).collect()) == 3 * t
    sup = tr.edge_triangle_support(canon).collect()
    assert sum(r.support for r in sup) == 3 * t
    assert len(sup) == canon.count()


def test_edges_are_dealt_to_tasks_by_their_number(spark):
    from trisketch.session import TASK_ROWS, task_count
    least = spark.sparkContext.defaultParallelism
    assert task_count(spark, 0) == least
    assert task_count(spark, 100 * TASK_ROWS + 1) == 101
    pairs = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 3)], "src long, dst long")
    dealt = g.canonical_edges(pairs, by=None, tasks=7)
    assert dealt.rdd.getNumPartitions() == 7
    assert sorted(map(tuple, dealt.collect())) == [(1, 2), (2, 3)]


def test_lists_are_intersected_once_for_each_edge(spark):
    canon = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4)], "u long, v long")
    found = tr.list_triangles(canon, by=None)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_intersect") == 1
    assert [tuple(r) for r in found.collect()] == [(1, 2, 3)]


def test_edges_are_not_sorted_to_meet_their_degrees(spark, capsys):
    canonical = spark.createDataFrame([(1, 1, 2), (1, 1, 3), (1, 2, 3), (2, 4, 5)], "graph_id long, u long, v long")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")
        tr.orient_by_degree(canonical).explain()
        assert "Sort" not in capsys.readouterr().out
    finally:
        spark.conf.set(limit, old)
