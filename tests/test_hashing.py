"""Hash families against plain Python arithmetic, and the hand-worked colourings."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trisketch.functions.hashing import affine_hash, draw_affine_coefficients, edge_part, sign_hash

M = 2147483647
LONGS = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)


def py_affine(x, a, b, m, p=8191):
    return ((a * (x % p) + b) % p) % m


def py_sign(x, c3, c2, c1, c0):
    y = x % M
    t = (((c3 * y + c2) % M * y + c1) % M * y + c0) % M
    return 1 - 2 * (t % 2)


def py_part(u, v, parts, salt):
    return int(hashlib.md5(f"{salt}:{u}:{v}".encode()).hexdigest()[:8], 16) % parts


def test_worked_colouring(spark):
    # Row 0 of the hand-worked example: a = 3456, b = 789, four colours.
    df = spark.createDataFrame([(x,) for x in range(5)] + [(-1,)], "x long")
    got = {r.x: r.c for r in df.select("x", affine_hash(F.col("x"), 3456, 789, 4).alias("c")).collect()}
    assert [got[i] for i in range(5)] == [1, 1, 1, 2, 2]
    assert got[-1] == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(LONGS, min_size=1, max_size=30), st.integers(1, 8190), st.integers(0, 8190),
       st.integers(1, 64), st.integers(0, 2 ** 31 - 2))
def test_hashes_match_python(spark, xs, a, b, m, c):
    df = spark.createDataFrame([(x,) for x in xs], "x long")
    rows = df.select("x", affine_hash(F.col("x"), a, b, m).alias("h"),
                     sign_hash(F.col("x"), c, 12345, 1664525, 1013904223).alias("s")).collect()
    for r in rows:
        assert r.h == py_affine(r.x, a, b, m)
        assert r.s == py_sign(r.x, c, 12345, 1664525, 1013904223)


def test_edge_part_matches_md5(spark):
    pairs = [(-5, 3), (0, 1), (7, 10 ** 12), (-(2 ** 63), 2 ** 63 - 1)]
    df = spark.createDataFrame(pairs, "u long, v long")
    for r in df.select("u", "v", edge_part(F.col("u"), F.col("v"), 4, 42).alias("p")).collect():
        assert r.p == py_part(r.u, r.v, 4, 42)


def test_drawn_coefficients_in_range():
    for a, b in draw_affine_coefficients(50, seed=1):
        assert 1 <= a <= 8190 and 0 <= b <= 8190
    assert draw_affine_coefficients(3, seed=7) == draw_affine_coefficients(3, seed=7)
