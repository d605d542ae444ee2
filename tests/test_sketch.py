"""Count Sketch and exact statistics on the three-batch stream."""

import pytest
from pyspark.sql import functions as F

from fixtures import BATCHES, coeffs, spec
from trisketch.operators import frequency as fq
from trisketch.operators import sketch as sk


def freqs_of(spark, items, lo=1, hi=5):
    df = spark.createDataFrame([(1, x) for x in items], "spec_id int, item long")
    return fq.item_frequencies(fq.in_interval(df, lo, hi), "spec_id")


ALL = [x for b in BATCHES for x in b]


def build(spark, depth=3, k=3):
    s = spec(spark, depth=depth, k=k)
    rows = sk.sketch_rows(s, coeffs(spark))
    f = freqs_of(spark, ALL)
    return s, rows, f, sk.build_sketch(f, rows)


def test_counts_and_exact_f2(spark):
    f = freqs_of(spark, ALL)
    m = fq.f2_moments(f, "spec_id").first()
    assert (len(ALL), m.length, m.distinct, m.f2) == (15, 12, 5, 40)
    assert abs(int(m.f2) / m.length ** 2 - 0.277778) < 1e-6


def test_sketch_rows_and_estimates(spark):
    s, rows, f, cells = build(spark)
    dense = sk.dense_cells(cells, rows).orderBy("row_id", "bucket").collect()
    grid = [[r.counter for r in dense if r.row_id == j] for j in range(3)]
    assert grid == [[0, 2, 3, 1], [-2, 0, 4, 4], [8, 0, 2, 0]]
    est = {r.item: r.estimate for r in sk.estimate_frequencies(f, cells, rows).collect()}
    assert est == {1: 4.0, 2: 2.0, 3: 3.0, 4: -2.0, 5: 4.0}
    sums = [r.sum_sq for r in sk.row_sums_of_squares(cells, rows).orderBy("row_id").collect()]
    assert [int(x) for x in sums] == [14, 36, 68]
    assert sk.estimate_f2(cells, rows).first().f2_estimate == 36.0


@pytest.mark.parametrize("k, expected, used", [(3, 0.344444, 3), (10, 0.703333, 5)])
def test_top_k_error(spark, k, expected, used):
    s, rows, f, cells = build(spark, k=k)
    est = sk.estimate_frequencies(f, cells, rows)
    top = fq.ranked_top_k(f.join(s.select("spec_id", "top_k"), "spec_id"), "top_k", "spec_id", k)
    r = sk.top_k_error(top, est, s).first()
    assert (r.k, r.k_used) == (k, used)
    assert abs(r.avg_rel_error - expected) < 1e-6


def test_even_depth_averages_middle(spark):
    s, rows, f, cells = build(spark, depth=2)
    est = {r.item: r.estimate for r in sk.estimate_frequencies(f, cells, rows).collect()}
    assert est == {1: 3.0, 2: 1.0, 3: 2.5, 4: -0.5, 5: 2.5}
    assert sk.estimate_f2(cells, rows).first().f2_estimate == 25.0


def test_sketch_is_additive(spark):
    s = spec(spark)
    rows = sk.sketch_rows(s, coeffs(spark))
    parts = [sk.build_sketch(freqs_of(spark, b), rows) for b in BATCHES]
    summed = (parts[0].unionByName(parts[1]).unionByName(parts[2])
              .groupBy("spec_id", "row_id", "bucket").agg(F.sum("counter").alias("counter")))
    whole = sk.build_sketch(freqs_of(spark, ALL), rows)
    norm = lambda df: sorted((r.row_id, r.bucket, r.counter) for r in sk.dense_cells(df, rows).collect())
    assert norm(summed) == norm(whole)


def test_shared_sign_uses_row_zero(spark):
    s = spec(spark)
    rows = sk.sketch_rows(s, coeffs(spark), sign="shared")
    signs = sk.item_hash_rows(freqs_of(spark, ALL), rows).groupBy("item").agg(
        F.countDistinct("sign").alias("n")).collect()
    assert all(r.n == 1 for r in signs)


def test_ties_break_to_smaller_item(spark):
    f = freqs_of(spark, [3, 3, 1, 1, 2, 2, 5], lo=0, hi=10)
    top = fq.ranked_top_k(f, 2, "spec_id").orderBy("rank").collect()
    assert [(r.rank, r.item, r.freq) for r in top] == [(1, 1, 2), (2, 2, 2)]


def test_second_moment_of_a_very_frequent_item(spark):
    freqs = spark.createDataFrame([(1, 7, 4_000_000_001)], "spec_id int, item long, freq long")
    assert int(fq.f2_moments(freqs, "spec_id").first().f2) == 4_000_000_001 ** 2
