"""Triangle counts kept current over deliveries, against a count from scratch."""

import random
from itertools import combinations

import pytest

from trisketch.operators import growth


def plain_growth(files):
    """Rows of one graph's files, given as ``(name, pairs)`` in order of arrival."""
    known, triangles, out = set(), 0, []
    for name, pairs in files:
        before = len(known)
        known |= {tuple(sorted(p)) for p in pairs if p[0] != p[1]}
        ends = sorted({x for e in known for x in e})
        now = sum({(a, b), (a, c), (b, c)} <= known for a, b, c in combinations(ends, 3))
        out.append((name, len(known) - before, now - triangles, len(known), now))
        triangles = now
    return out


def lines_of(spark, files, graph=1):
    rows = [(graph, name, i + 1, f"{a}, {b}") for name, pairs in files for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows + [(graph, files[0][0], 99, "no edge")],
                                 "graph_id long, file_name string, line_no long, line string")


@pytest.fixture
def files():
    rng = random.Random(8)
    found = [(f"f{k}", [(rng.randint(-8, 8), rng.randint(-8, 8)) for _ in range(25)]) for k in range(5)]
    return found + [("f5", [(b, a) for a, b in found[0][1]]), ("f6", [(30, i) for i in range(-8, 9)])]


def grown(spark, root):
    return sorted(tuple(r)[1:] for r in growth.read_growth(spark, root).where("graph_id = 1").collect())


@pytest.mark.parametrize("cuts", [(7,), (3, 7), (1, 2, 6, 7)])
def test_any_split_into_deliveries(spark, scratch, files, cuts):
    for a, b in zip((0, *cuts), cuts):
        growth.deliver_edge_files(lines_of(spark, files[a:b]).unionByName(lines_of(spark, files[a:b], 2)), scratch)
    assert grown(spark, scratch) == plain_growth(files)


def test_redelivery_and_failed_delivery_change_nothing(spark, scratch, files, monkeypatch):
    growth.deliver_edge_files(lines_of(spark, files[:3]), scratch)
    with monkeypatch.context() as m:
        m.setattr(growth, "commit_epoch", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            growth.deliver_edge_files(lines_of(spark, files[3:5]), scratch)
    assert grown(spark, scratch) == plain_growth(files[:3])
    growth.deliver_edge_files(lines_of(spark, files[1:2]), scratch)
    growth.deliver_edge_files(lines_of(spark, files[3:]), scratch)
    assert grown(spark, scratch) == plain_growth(files)
