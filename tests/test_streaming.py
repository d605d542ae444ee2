"""Streams equal batch results, survive restarts, and stop on the right batch."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from fixtures import BATCHES, LINE_SCHEMA, coeffs, line_rows, spec
from trisketch.operators import frequency as fq
from trisketch.operators import sketch as sk
from trisketch.sources.items import item_file_stream, parse_items
from trisketch.streaming import jobs
from trisketch.streaming.runner import StateMismatch, path_exists


def stage(spark, folder, batches=BATCHES, port=9000):
    """One Parquet file per batch, with increasing modification times."""
    rows = line_rows(batches, port)
    for b in range(len(batches)):
        part = [r for r in rows if r[1] == b]
        d = f"{folder}/b{b:04d}"
        spark.createDataFrame(part, LINE_SCHEMA).coalesce(1).write.parquet(d)
        for fn in os.listdir(d):
            os.utime(os.path.join(d, fn), (1_700_000_000 + b, 1_700_000_000 + b))
    return folder


def stream_of(spark, folder):
    return item_file_stream(spark, folder + "/*", glob="*.parquet", max_files_per_trigger=1)


def batch_freqs(spark, s):
    df = spark.createDataFrame(line_rows(), LINE_SCHEMA)
    items = parse_items(df).where(F.col("item").isNotNull())
    return fq.spec_frequencies(fq.item_frequencies(items, "port"), s)


def cells_of(df):
    return sorted((r.row_id, r.bucket, r.counter) for r in df.collect())


def test_stream_sketch_equals_batch_and_survives_restart(spark, scratch):
    folder = stage(spark, scratch + "/in")
    s = spec(spark)
    rows = sk.sketch_rows(s, coeffs(spark))
    state, ckpt = scratch + "/state", scratch + "/ckpt"
    first = lambda: path_exists(spark, state + "/commits/epoch=0")
    jobs.running_sketch(stream_of(spark, folder), s, rows, state, ckpt, should_stop=first)
    jobs.running_sketch(stream_of(spark, folder), s, rows, state, ckpt)
    streamed = sk.dense_cells(jobs.read_running_sketch(spark, state), rows)
    batch = sk.dense_cells(sk.build_sketch(batch_freqs(spark, s), rows), rows)
    assert cells_of(streamed) == cells_of(batch)
    other = sk.sketch_rows(spec(spark, width=8), coeffs(spark))
    with pytest.raises(StateMismatch):
        jobs.running_sketch(stream_of(spark, folder), spec(spark, width=8), other, state, ckpt)


def test_stream_frequencies_and_lengths(spark, scratch):
    folder = stage(spark, scratch + "/in")
    s = spec(spark)
    jobs.running_frequencies(stream_of(spark, folder), s, scratch + "/f", scratch + "/fc")
    got = sorted((r.item, r.freq) for r in jobs.read_running_frequencies(spark, scratch + "/f").collect())
    assert got == sorted((r.item, r.freq) for r in batch_freqs(spark, s).collect())
    jobs.running_lengths(stream_of(spark, folder), scratch + "/l", scratch + "/lc")
    r = jobs.read_running_lengths(spark, scratch + "/l").first()
    assert (r.n_total, r.n_invalid) == (15, 0)


def test_ingest_deltas_restart_is_idempotent(spark, scratch):
    folder = stage(spark, scratch + "/in")
    state, ckpt = scratch + "/d", scratch + "/dc"
    first = lambda: path_exists(spark, state + "/commits/epoch=0")
    jobs.ingest_item_deltas(stream_of(spark, folder), state, ckpt, should_stop=first)
    jobs.ingest_item_deltas(stream_of(spark, folder), state, ckpt)
    jobs.ingest_item_deltas(stream_of(spark, folder), state, ckpt)
    got = sorted(tuple(r) for r in jobs.read_item_deltas(spark, state).collect())
    want = {}
    for b, items in enumerate(BATCHES):
        for x in items:
            want[(9000, b, x)] = want.get((9000, b, x), 0) + 1
    assert got == sorted((p, b, x, n) for (p, b, x), n in want.items())


@pytest.mark.parametrize("cap, n_batches, total, in_range, distinct, f2", [
    (5, 1, 5, 4, 3, 6), (8, 2, 10, 8, 4, 22), (100, 3, 15, 12, 5, 40)])
def test_stop_rule(spark, scratch, cap, n_batches, total, in_range, distinct, f2):
    folder = stage(spark, scratch + "/in")
    s = spec(spark, max_items=cap)
    rows = sk.sketch_rows(s, coeffs(spark))
    launch = [r.asDict() for r in s.collect()]
    state, ckpt = scratch + "/b", scratch + "/bc"
    jobs.bounded_launches(stream_of(spark, folder), launch, state, ckpt, rows)
    jobs.bounded_launches(stream_of(spark, folder), launch, state, ckpt, rows)
    out = jobs.read_bounded(spark, state)
    lengths = out["lengths"].collect()
    assert (len(lengths), sum(r.n_items for r in lengths)) == (n_batches, total)
    m = fq.f2_moments(out["freqs"], "spec_id").first()
    assert (m.length, m.distinct, m.f2) == (in_range, distinct, f2)
    cells = out["cells"].groupBy().agg(F.sum(F.abs("counter"))).first()[0]
    assert cells is not None


def test_stop_rule_waits_for_the_rest_of_a_batch(spark, scratch):
    """The crossing batch arrives in three files, each a micro-batch of its own."""
    rows = line_rows([list(range(12)), [1]], 9000)
    for k in range(4):
        d = f"{scratch}/in/f{k}"
        part = rows[12:] if k == 3 else rows[4 * k:4 * k + 4]
        spark.createDataFrame(part, LINE_SCHEMA).coalesce(1).write.parquet(d)
        for fn in os.listdir(d):
            os.utime(os.path.join(d, fn), (1_700_000_000 + k, 1_700_000_000 + k))
    launch = [r.asDict() for r in spec(spark, max_items=3).collect()]
    jobs.bounded_launches(stream_of(spark, scratch + "/in"), launch, scratch + "/b", scratch + "/bc")
    assert [tuple(r)[1:] for r in jobs.read_bounded(spark, scratch + "/b")["lengths"].collect()] == [(0, 12)]


def stage_by_time(spark, folder, rows, order):
    """One file per batch, whose times follow ``order`` instead of the batch."""
    for when, batch in enumerate(order):
        d = f"{folder}/b{batch}"
        part = [r for r in rows if r[1] == batch]
        spark.createDataFrame(part, LINE_SCHEMA).coalesce(1).write.parquet(d)
        for fn in os.listdir(d):
            os.utime(os.path.join(d, fn), (1_700_000_000 + when, 1_700_000_000 + when))


@pytest.mark.parametrize("order", [(2, 0, 1), (1, 2, 0), (2, 1, 0)])
def test_stop_rule_ignores_the_order_of_files(spark, scratch, order):
    """A batch that was admitted first gives way when earlier ones arrive."""
    stage_by_time(spark, scratch + "/in", line_rows(), order)
    s = spec(spark, max_items=8)
    rows = sk.sketch_rows(s, coeffs(spark))
    launch = [r.asDict() for r in s.collect()]
    jobs.bounded_launches(stream_of(spark, scratch + "/in"), launch, scratch + "/b", scratch + "/bc", rows)
    out = jobs.read_bounded(spark, scratch + "/b")
    assert sorted((r.batch_id, r.n_items) for r in out["lengths"].collect()) == [(0, 5), (1, 5)]
    freqs = batch_freqs_of(spark, s, line_rows(BATCHES[:2]))
    assert sorted(map(tuple, out["freqs"].collect())) == sorted(map(tuple, freqs.collect()))
    want = sk.build_sketch(freqs, rows).where("counter != 0")
    assert cells_of(out["cells"].where("counter != 0")) == cells_of(want)


def batch_freqs_of(spark, s, rows):
    items = parse_items(spark.createDataFrame(rows, LINE_SCHEMA)).where(F.col("item").isNotNull())
    return fq.spec_frequencies(fq.item_frequencies(items, "port"), s)


def test_stop_rule_ends_early_on_an_ordered_stream(spark, scratch):
    folder = stage(spark, scratch + "/in", BATCHES + [[4], [5], [6]])
    launch = [r.asDict() for r in spec(spark, max_items=5).collect()]
    jobs.bounded_launches(stream_of(spark, folder), launch, scratch + "/b", scratch + "/bc", in_order=True)
    assert [tuple(r)[1:] for r in jobs.read_bounded(spark, scratch + "/b")["lengths"].collect()] == [(0, 5)]


def minute_rows():
    """Items of three minutes in three batches; the last batch brings lines of all minutes late."""
    t0 = datetime.datetime(2026, 1, 1, 10, 0)
    found = [(0, 0, "5"), (0, 30, " +5"), (0, 59, "7"), (1, 60, "7"), (1, 61, "x"), (1, 125, "8"),
             (2, 2, "7"), (2, 3, "007"), (2, 70, "1"), (2, 179, "8")]
    return [(9000, b, t0 + datetime.timedelta(seconds=s), line) for b, s, line in found]


def test_minute_counts_take_late_lines_and_restarts(spark, scratch):
    stage_by_time(spark, scratch + "/in", minute_rows(), (0, 1, 2))
    state, ckpt = scratch + "/m", scratch + "/mc"
    first = lambda: path_exists(spark, state + "/commits/epoch=0")
    jobs.ingest_minute_counts(stream_of(spark, scratch + "/in"), state, ckpt, should_stop=first)
    jobs.ingest_minute_counts(stream_of(spark, scratch + "/in"), state, ckpt)
    got = fq.ranked_top_k(jobs.read_minute_counts(spark, state), 2, ["port", "minute"]).collect()
    assert sorted((r.minute.minute, r["rank"], r.item, r.freq) for r in got) == [
        (0, 1, 7, 3), (0, 2, 5, 2), (1, 1, 1, 1), (1, 2, 7, 1), (2, 1, 8, 2)]


def test_minute_sketches_survive_a_restart(spark, scratch):
    stage_by_time(spark, scratch + "/in", minute_rows(), (2, 0, 1))
    s = spec(spark, width=64, hi=7)
    rows = sk.sketch_rows(s, coeffs(spark))
    state, ckpt = scratch + "/m", scratch + "/mc"
    first = lambda: path_exists(spark, state + "/commits/epoch=0")
    jobs.ingest_minute_sketches(stream_of(spark, scratch + "/in"), s, rows, state, ckpt, should_stop=first)
    jobs.ingest_minute_sketches(stream_of(spark, scratch + "/in"), s, rows, state, ckpt)
    got = {r.minute.minute: (r.n_in_range, round(r.f2_est_norm * r.n_in_range ** 2))
           for r in sk.window_f2(*jobs.read_minute_sketches(spark, state), 2).collect()}
    # Minute 0 holds 5, 5 and 7, 7, 7; minute 1 holds 7 and 1; 8 is out of range.
    assert got == {0: (5, 13), 1: (7, 21)}


def test_items_of_a_port_stay_spread_over_tasks(spark, scratch, monkeypatch):
    plans = {}
    write = jobs.write_epoch

    def noting(df, root, table, epoch_id):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        write(df, root, table, epoch_id)

    monkeypatch.setattr(jobs, "write_epoch", noting)
    s = spec(spark)
    jobs.bounded_launches(stream_of(spark, stage(spark, scratch + "/in")), [s.first().asDict()], scratch + "/s",
                          scratch + "/c", sk.sketch_rows(s, coeffs(spark)))
    for table in ("freqs", "cells"):
        assert "hashpartitioning(port#" not in plans[table]
        assert "BroadcastHashJoin [port#" in plans[table]
