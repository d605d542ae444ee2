"""Small inputs shared by the sketch and stream tests."""

# Hash rows 0..4: a, b of the affine hash and c3..c0 of the sign polynomial.
COEFFS = [
    (0, 3456, 789, 1103515245, 12345, 1664525, 1013904223),
    (1, 1237, 4001, 22695477, 1812433253, 69069, 362437),
    (2, 7001, 55, 134775813, 214013, 2531011, 1566083941),
    (3, 2749, 6007, 1140671485, 12820163, 16807, 48271),
    (4, 5113, 1999, 742938285, 950706376, 1226874159, 62089911),
]
COEFF_SCHEMA = "row_id int, a bigint, b bigint, c3 bigint, c2 bigint, c1 bigint, c0 bigint"
SPEC_SCHEMA = ("spec_id int, port int, depth int, width int, range_lo bigint, range_hi bigint, "
               "top_k int, max_items bigint")
# Three micro-batches of one stream.
BATCHES = [[1, 2, 1, 3, 9], [1, 2, 4, 0, 1], [5, 2, 3, 1, 7]]
LINE_SCHEMA = "port int, batch_id bigint, received_at timestamp, line string"


def coeffs(spark):
    return spark.createDataFrame(COEFFS, COEFF_SCHEMA)


def spec(spark, depth=3, width=4, lo=1, hi=5, k=3, max_items=None, spec_id=1, port=9000):
    return spark.createDataFrame([(spec_id, port, depth, width, lo, hi, k, max_items)], SPEC_SCHEMA)


def line_rows(batches=BATCHES, port=9000):
    import datetime
    t0 = datetime.datetime(2026, 1, 1)
    return [(port, b, t0 + datetime.timedelta(seconds=b), str(x)) for b, items in enumerate(batches) for x in items]
