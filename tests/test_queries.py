"""Every catalogue job against its reference SQL, on the small and the odd tables."""

import os

import pytest

from oracle import compare
from trisketch.plans import estimates, files, graphs, items, launches, streams

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "trisketch", "plans", "sql")
MODULES = [graphs, estimates, files, items, launches, streams]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    with open(os.path.join(SQL_DIR, name + ".sql")) as fh:
        sql = fh.read()
    problems = compare(_job(name)(spark, data_dir), sql, data_dir)
    assert not problems, problems


def test_strict_scan_rejects_dirty_graph(spark, data_root):
    with pytest.raises(Exception, match=r"invalid edge line .+:\d+"):
        files.edge_file_scan(spark, os.path.join(data_root, "sf0.001"), graph_id=201).collect()


def test_physical_split_and_fresh_coefficients_run(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    phys = {r.graph_id: r.estimate for r in estimates.edge_partition_physical(spark, d).collect()}
    assert phys[104] == 0 and all(v >= 0 and v % 16 == 0 for v in phys.values())
    a = estimates.unseeded_color_estimate(spark, d, seed=11).collect()
    b = estimates.unseeded_color_estimate(spark, d, seed=11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(r.estimate % 16 == 0 for r in a)
