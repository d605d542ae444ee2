"""Strict integer and edge-line parsing, including malformed lines."""

import os

import pytest
from pyspark.sql import functions as F

from trisketch.plans import files
from trisketch.sources import edge_files as ef
from trisketch.sources.items import parse_items

# Deliberately malformed lines, made up for the test.
ITEM_CASES = [
    (" 12", 12), ("+012", 12), ("-5\r", -5), ("\t7\x0b", 7), ("0", 0), ("-0", 0),
    ("9223372036854775807", 9223372036854775807), ("-9223372036854775808", -9223372036854775808),
    ("9223372036854775808", None), ("1.5", None), ("1e3", None), ("0x1f", None), ("", None),
    ("   ", None), ("1 2", None), ("abc", None), ("٣", None), ("１", None),
    (" 12", None), ("1_000", None), ("+", None), ("x" * 2000, None),
]


def test_item_parse(spark):
    df = spark.createDataFrame([(s,) for s, _ in ITEM_CASES], "line string")
    got = [r.item for r in parse_items(df).collect()]
    assert got == [v for _, v in ITEM_CASES]


EDGE_CASES = [
    ("1,2", None), (" 1 , 2 ", None), ("+01,-3", None), ("", "blank"), (" \t\r", "blank"),
    ("src,dst", "not_integer"), ("1", "field_count"), ("1,2,3", "field_count"), ("1;2", "field_count"),
    ("1\t2", "field_count"), ("1.5,2", "not_integer"), ("0x1,2", "not_integer"), ("1,", "not_integer"),
    ("1,99999999999999999999", "out_of_range"), ("# comment", "field_count"), ("１,2", "not_integer"),
]


def lines(spark, cases):
    rows = [("f.csv", i + 1, 5, s) for i, (s, _) in enumerate(cases)]
    return spark.createDataFrame(rows, "file_name string, line_no long, graph_id long, line string")


def test_edge_line_reasons(spark):
    got = [r.reason for r in ef.parse_edge_lines(lines(spark, EDGE_CASES)).orderBy("line_no").collect()]
    assert got == [r for _, r in EDGE_CASES]
    ok = ef.valid_edges(lines(spark, EDGE_CASES)).orderBy("line_no").collect()
    assert [(r.src, r.dst) for r in ok] == [(1, 2), (1, 2), (1, -3)]


def test_strict_scan_fails_on_bad_line(spark):
    good = lines(spark, [("1,2", None), ("2,3", None)])
    assert ef.strict_edge_scan(good).count() == 2
    bad = lines(spark, [("1,2", None), ("x,3", "not_integer")])
    with pytest.raises(Exception, match=r"f\.csv:2"):
        ef.strict_edge_scan(bad).collect()


def test_ingest_rerun_replaces(spark, scratch):
    df = lines(spark, EDGE_CASES)
    target = scratch + "/ingest"
    for _ in range(2):
        paths = ef.ingest_edge_files(df, target)
    edges = spark.read.parquet(paths["edges"])
    assert edges.count() == 3
    quarantine = spark.read.parquet(paths["quarantine"])
    assert quarantine.count() == len(EDGE_CASES) - 3
    assert set(quarantine.columns) >= {"file_name", "line_no", "line", "reason"}
    report = spark.read.parquet(paths["file_report"]).first()
    assert (report.n_lines, report.n_valid, report.n_invalid) == (len(EDGE_CASES), 3, len(EDGE_CASES) - 3)
    other = spark.createDataFrame([("g.csv", 1, 5, "7,8")], "file_name string, line_no long, graph_id long, line string")
    ef.ingest_edge_files(other, target)
    names = {r.file_name for r in spark.read.parquet(paths["edges"]).select(F.col("file_name")).collect()}
    assert names == {"f.csv", "g.csv"}


def test_line_separators_are_not_digits(spark):
    from trisketch.sources.edge_files import parse_edge_lines
    rows = [("f", i, 1, f"1,2{c}") for i, c in enumerate("\u0085\u2028\u2029")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, graph_id long, line string")
    assert [r.reason for r in parse_edge_lines(df).collect()] == ["not_integer"] * 3


def test_strict_scan_checks_whatever_is_read(spark):
    from trisketch.sources.edge_files import strict_edge_scan
    rows = [("f", 1, 1, "1,2"), ("f", 2, 1, "x")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, graph_id long, line string")
    for read in (lambda d: d.count(), lambda d: d.select("dst").collect(), lambda d: d.limit(1).collect()):
        with pytest.raises(ValueError, match=r"invalid edge line f:2 \(field_count\)"):
            read(strict_edge_scan(df))


def delivery(spark, graph_id, *texts):
    """A file delivered with these lines."""
    rows = [("f.csv", i, graph_id, text) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, graph_id long, line string")


def test_redelivered_file_leaves_no_old_rows(spark, scratch):
    def tables():
        return [ef.read_ingested(spark, paths[t], t).count() for t in ("edges", "quarantine", "file_report")]

    paths = ef.ingest_edge_files(delivery(spark, 1, "1,2", "x"), scratch + "/ingest")
    assert tables() == [1, 1, 1]
    ef.ingest_edge_files(delivery(spark, 1, "x", "y"), scratch + "/ingest")
    assert tables() == [0, 2, 1]
    ef.ingest_edge_files(delivery(spark, 2, "1,2", "2,3"), scratch + "/ingest")
    assert tables() == [2, 0, 1]
    assert ef.read_ingested(spark, paths["file_report"], "file_report").first().graph_id == 2


def test_text_files_are_read_and_checked(spark, scratch):
    with open(scratch + "/edges.csv", "w") as fh:
        fh.write("1,2\n2, 3\n")
    read = ef.read_edge_text(spark, scratch + "/edges.csv", 9)
    assert sorted((r.src, r.dst) for r in ef.strict_edge_scan(read).collect()) == [(1, 2), (2, 3)]
    with open(scratch + "/bad.csv", "w") as fh:
        fh.write("1,2\n1;2\n")
    with pytest.raises(ValueError, match=r"bad\.csv:2 \(field_count\)"):
        ef.strict_edge_scan(ef.read_edge_text(spark, scratch + "/bad.csv"))


def test_line_numbers_of_files_read_in_splits(spark, scratch):
    """Line ends of all three kinds, and splits that cut lines anywhere."""
    ends = ["\n", "\r", "\r\n"]
    rows = [f"{i},{i * 7}" if i % 5 else f"bad {i}" for i in range(1, 1500)]
    os.makedirs(scratch + "/text")
    with open(scratch + "/text/a.csv", "w", newline="") as fh:
        fh.write("".join(r + ends[i % 3] for i, r in enumerate(rows)))
    with open(scratch + "/text/b.csv", "w") as fh:
        fh.write("1,2")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997b")
    try:
        got = ef.read_edge_text(spark, scratch + "/text").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    a = {r.line_no: r for r in got if r.file_name.endswith("a.csv")}
    assert len(got) == len(rows) + 1 and sorted(a) == list(range(1, len(rows) + 1))
    assert all((a[i].src, a[i].line) == ((i, None) if i % 5 else (None, f"bad {i}")) for i in a)


def test_text_file_report_and_quarantine(spark, scratch):
    os.makedirs(scratch + "/in")
    with open(scratch + "/in/k4.csv", "w") as fh:
        fh.write("".join(f"{a},{b}\n" for a in range(4) for b in range(4)) + "x\n")
    coeffs = spark.createDataFrame([(j, 1, 0) for j in range(5)], "row_id int, a long, b long")
    r = files.text_file_estimates(spark, scratch + "/in", coeffs, scratch + "/out", colors=1).first()
    assert tuple(r)[1:] == (16, 1, 4.0, 4)
    bad = ef.read_ingested(spark, scratch + "/out/quarantine", "quarantine").first()
    assert (bad.line_no, bad.line) == (17, "x") and bad.file_name.endswith("k4.csv")
    with pytest.raises(ValueError, match=r"k4\.csv:17"):
        files.text_file_estimates(spark, scratch + "/in", coeffs, strict=True)
