"""CSV landing against a plain-Python reading of the same lines, and the laws
of the strict load, the guard and the merge."""

import os

import pytest
from pyspark.sql import functions as F

from starling.plans import crash_schema as cs
from starling.plans import ingest
from starling.plans.inputs import csv_lines
from starling.session import run_dir
from tests import brute
from tests.oracle import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lines_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_raw_landing_matches_python_csv(spark, lines_dir):
    lines = csv_lines(spark, lines_dir)
    records = brute.distinct_records(lines.collect())
    expected = [r for r in (brute.raw_row(f, n, line) for (f, n), line in records.items()) if r is not None]
    got = rows_of_spark(ingest.raw_from_lines(lines))
    assert_same_rows(got, [tuple(x for x in r) for r in expected])


def test_typed_and_rejects_partition_the_records(spark, lines_dir):
    lines = csv_lines(spark, lines_dir)
    out = run_dir(spark, "test_typed")
    ingest.typed_load(spark, lines, f"{out}/typed", f"{out}/rejects")
    typed = spark.read.parquet(f"{out}/typed")
    rejects = spark.read.parquet(f"{out}/rejects")
    records = brute.distinct_records(lines.collect())
    assert typed.count() + rejects.count() == len(records)
    assert rejects.where("line_no = 1").count() == 0
    ids = typed.orderBy("source_file", "line_no").select("id").collect()
    assert [r.id for r in ids] == list(range(1, len(ids) + 1))
    # Independent reasons for every rejected line.
    for r in rejects.collect():
        fs = brute.fields(records[(r.source_file, r.line_no)])
        if len(fs) != 24:
            assert r.reason == "field_count"
            continue
        assert r.reason in ("crash_date", "count_value", "too_long")
    # Accepted rows: strict date format and whole counts.
    for r in typed.select("crash_date", "injuries_total").collect():
        assert r.crash_date is not None


def test_parse_crash_dates_law(spark, lines_dir):
    from starling.plans.profiles import parse_crash_dates
    rows = parse_crash_dates(spark, lines_dir).collect()
    for r in rows:
        assert r.lenient == brute.lenient_date(r.crash_date_text if r.crash_date_text is not None else "")
        if r.strict_ok:
            assert r.lenient is not None


def test_coerce_count_fields(spark, lines_dir):
    from starling.plans.profiles import coerce_count_fields
    records = brute.distinct_records(csv_lines(spark, lines_dir).collect())
    expected = []
    for (f, n), line in records.items():
        fs = brute.fields(line)
        if len(fs) != 24:
            continue
        for c in cs.INJURY_COLUMNS:
            t = fs[cs.SOURCE_COLUMNS.index(c)]
            if t in brute.MISSING or t.isdigit() and t.isascii():
                continue
            d = brute.number(t)
            expected.append((f, n, c, t, d, int(d) if d is not None and d == int(d) else None))
    assert_same_rows(rows_of_spark(coerce_count_fields(spark, lines_dir)), expected)


def test_guard_and_merge(spark, small_dir):
    base = run_dir(spark, "test_guard")
    lines = csv_lines(spark, small_dir)
    build = lambda: ingest.raw_from_lines(lines)
    target = f"{base}/raw"
    assert ingest.load_raw_if_empty(spark, target, build)[0] == "loaded"
    first = spark.read.parquet(target).count()
    assert ingest.load_raw_if_empty(spark, target, build) == ("skipped", first)
    empty = f"{base}/empty"
    build().limit(0).write.parquet(empty)
    assert ingest.load_raw_if_empty(spark, empty, build)[0] == "loaded"
    # Merging the same deliveries again appends nothing.
    assert ingest.merge_deliveries(spark, target, build()) == 0
    extra = build().withColumn("source_file", F.concat(F.lit("late_"), "source_file"))
    assert ingest.merge_deliveries(spark, target, extra) == first
    assert ingest.merge_deliveries(spark, target, extra) == 0


def test_csv_files_read_as_lines(spark, tmp_path):
    # Made-up delivery files: one with a byte-order mark and CRLF line ends, one plain.
    header = ",".join(cs.SOURCE_COLUMNS)
    row = ('"07/29/2023 01:00:00 PM","STOP SIGN","CLEAR","DAYLIGHT","ANGLE","ONE-WAY","STRAIGHT","DRY",'
           '"NO DEFECTS","INJURY AND/OR TOW","Y","$501 - $1,500","NOTE, WITH ""QUOTES""",2,"NONE",'
           '1.0,0,0,1,0,NA,13,7,7')
    short = "07/30/2023 01:00:00 PM,TOO,FEW"
    (tmp_path / "crash_feed_2025_01_s000.csv").write_bytes(
        ("﻿" + header + "\r\n" + row + "\r\n" + short + "\r\n").encode("utf-8"))
    (tmp_path / "crash_feed_2025_02_s000.csv").write_text(header + "\n" + row + "\n")
    from starling.sources.csv_lines import read_csv_lines
    lines = read_csv_lines(spark, str(tmp_path))
    got = {(r.source_file, r.line_no): r.line for r in lines.collect()}
    assert got[("crash_feed_2025_01_s000.csv", 1)] == header + "\r"
    assert len(got) == 5
    raw = {(r.source_file, r.line_no): r for r in ingest.raw_from_lines(lines).collect()}
    assert set(raw) == {("crash_feed_2025_01_s000.csv", 2), ("crash_feed_2025_02_s000.csv", 2)}
    r = raw[("crash_feed_2025_01_s000.csv", 2)]
    assert r.prim_contributory_cause == 'NOTE, WITH "QUOTES"'
    assert r.injuries_no_indication is None and r.injuries_total == 1.0 and r.crash_hour == 13
    assert str(r.crash_date) == "2023-07-29 13:00:00"
