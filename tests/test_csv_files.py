"""Whole CSV files against Python's csv module."""

import csv
import os
import re

import pytest

from starling.plans import crash_schema as cs
from starling.plans import ingest
from starling.sources.csv_files import parse_files, read_csv_files
from tests import brute
from tests.oracle import assert_same_rows, rows_of_spark


def records(content: str) -> list:
    """(line_no, fields) of every record that isn't empty."""
    reader = csv.reader(re.findall(r"[^\n]*\n|[^\n]+", content.removeprefix("\ufeff")))
    out, line = [], 1
    for fields in reader:
        if fields:
            out.append((line, fields))
        line = reader.line_num + 1
    return out


def landed(path: str, content: str) -> list:
    (_, header), *rest = records(content) or [(1, [])]
    rows = []
    for line_no, fields in rest:
        if len(fields) == 24:
            named = dict(zip(header, fields, strict=True))
            typed = [brute.lenient_date(named[c]) if c == "crash_date" else brute.number(named[c]) if c in cs.INJURY_COLUMNS
                     else brute.whole(named[c]) if c in cs.INT_COLUMNS else brute.text(named[c]) for c in cs.SOURCE_COLUMNS]
            rows.append((*typed, path, line_no))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_equals_csv_module(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    files = spark.read.parquet(os.path.join(data_dir, "crash_csv_files.parquet")).collect()
    want = [row for f in files for row in landed(f.file_path, f.content)]
    assert len(want) > 100 and any("\n" in (row[12] or "") for row in want)
    got = ingest.ingest_csv_files(spark, data_dir)
    assert got.columns == [*cs.SOURCE_COLUMNS, "file_path", "line_no"]
    assert_same_rows(rows_of_spark(got), [tuple(r) for r in want])


def test_records_over_many_lines(spark):
    # Made-up files with odd record ends.
    contents = {"a/x.csv": '\ufeffb,a\r\n"one\r\n\r\n1,""2""",3\r\n\r\n4,5\r\n', "b/x.csv": 'a,b\n\n1,"x\ny"', "c": "", "d": "a,b", "e": 'a,b\n5" pipe,2\n1,2,3\n"never closed,1\n'}
    df = spark.createDataFrame(list(contents.items()), "file_path string, content string")
    got = {(r.file_path, r.line_no): (r.n_fields, r.fields) for r in parse_files(df, ["a", "b", "z"]).collect()}
    assert got == {("a/x.csv", 2): (2, ["3", 'one\r\n\r\n1,"2"', None]), ("a/x.csv", 6): (2, ["5", "4", None]), ("b/x.csv", 3): (2, ["1", "x\ny", None]),
                   ("e", 2): (2, ['5" pipe', "2", None]), ("e", 3): (3, ["1", "2", None]), ("e", 4): (2, ['"never closed', "1", None])}


def test_files_of_one_name_stay_apart(spark, tmp_path):
    for office in ("north", "south"):
        (tmp_path / office).mkdir()
        (tmp_path / office / "notes.csv").write_text(f'a,b\n"{office}\n",1\n')
    rows = parse_files(read_csv_files(spark, str(tmp_path / "*")), ["a"]).collect()
    assert {(r.file_path.split("/")[-2], r.fields[0]) for r in rows} == {("north", "north\n"), ("south", "south\n")}
