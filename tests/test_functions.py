"""Column expressions on small hand-made rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starling.functions import (cast_int_strict, coerce_int, decimal_text_to_double, is_source_format,
                                normalize_text, parse_money_range, parse_timestamp_lenient,
                                parse_timestamp_source_format, strip_edges)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


@pytest.mark.parametrize("text,lo,hi", [
    ("$501 - $1,500", 501.0, 1500.0),
    ("OVER $1,500", 1500.0, None),
    ("over $9,000", 1500.0, None),
    ("COVERED", 1500.0, None),
    ("$500 OR LESS", None, None),
    ("501 - 1500", None, None),
    ("$1 - $2 - $3", 1.0, 2.0),
    ("$900 - $100", 900.0, 100.0),
    (None, None, None),
    ("", None, None),
    ("$501-$1,500", None, None),
    ("$1.50 - $2", None, None),
    ("-$5", None, None),
    (" \t$501 - $1,500 ", 501.0, 1500.0),
    ("$501 - $1,500 - $2.5", None, None),
])
def test_money_ranges(spark, text, lo, hi):
    r = one_col(spark, [text]).select(parse_money_range("v").alias("m")).first()["m"]
    assert (r["min"], r["max"]) == (lo, hi)


def test_money_range_strict_raises(spark):
    with pytest.raises(Exception):
        one_col(spark, ["$501-$1,500 - x"]).select(parse_money_range("v", strict=True)).collect()


def test_strip_and_normalize(spark):
    # Made-up spellings with tab, newline, no-break and ideographic spaces and full-width letters.
    vals = [" Clear ", "\tclear\n", " CLEAR　", "ＣＬＥＡＲ", "rain ", None]
    rows = one_col(spark, vals).select(strip_edges("v").alias("s"), normalize_text("v").alias("n")).collect()
    assert [r["s"] for r in rows] == ["Clear", "clear", "CLEAR", "ＣＬＥＡＲ", "rain", None]
    assert [r["n"] for r in rows] == ["clear", "clear", "clear", "ｃｌｅａｒ", "rain", None]
    again = one_col(spark, [r["n"] for r in rows]).select(normalize_text("v").alias("n")).collect()
    assert [r["n"] for r in again] == [r["n"] for r in rows]


@pytest.mark.parametrize("text,expected", [
    ("7/9/2023 1:00:00 pm", dt.datetime(2023, 7, 9, 13, 0)),
    ("01/01/2020 12:05:00 AM", dt.datetime(2020, 1, 1, 0, 5)),
    ("12/31/2020 12:00:00 PM", dt.datetime(2020, 12, 31, 12, 0)),
    ("02/30/2023 01:00:00 PM", None),
    ("junk", None),
    ("2023-07-09 13:05:09", dt.datetime(2023, 7, 9, 13, 5, 9)),
    ("7/9/2023", dt.datetime(2023, 7, 9)),
    ("2023-07-09", dt.datetime(2023, 7, 9)),
    ("07/09/2023 13:00:00", dt.datetime(2023, 7, 9, 13, 0)),
    ("  07/09/2023 01:00:00 AM ", dt.datetime(2023, 7, 9, 1, 0)),
    ("13/01/2023 01:00:00 PM", None),
    ("07/09/2023 13:00:00 PM", None),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-02-29", None),
    (None, None),
])
def test_lenient_timestamps(spark, text, expected):
    assert one_col(spark, [text]).select(parse_timestamp_lenient("v").alias("t")).first()["t"] == expected


@pytest.mark.parametrize("text,ok", [
    ("7/9/2023 1:00:00 pm", True), ("07/29/2023 01:00:00 PM", True), ("02/30/2023 01:00:00 PM", False),
    (" 07/29/2023 01:00:00 PM", False), ("07/29/2023 01:00:00  PM", False), ("2023-07-29 13:00:00", False),
    ("07/29/2023", False), (None, False), ("07/29/2023 00:30:00 AM", False),
])
def test_source_format(spark, text, ok):
    assert one_col(spark, [text]).select(is_source_format("v").alias("b")).first()["b"] is ok


def test_strict_timestamp_raises(spark):
    assert one_col(spark, ["01/01/2020 12:05:00 AM"]).select(
        parse_timestamp_source_format("v").alias("t")).first()["t"] == dt.datetime(2020, 1, 1, 0, 5)
    with pytest.raises(Exception):
        one_col(spark, ["junk"]).select(parse_timestamp_source_format("v")).collect()


def test_numbers(spark):
    rows = one_col(spark, ["25", "25.0", "abc", "5d", "25.5", " 2", "NaN", None]).select(
        coerce_int("v").alias("i"), decimal_text_to_double("v").alias("d")).collect()
    assert [r["i"] for r in rows] == [25, 25, None, None, None, 2, None, None]
    assert [r["d"] for r in rows] == [25.0, 25.0, None, None, 25.5, 2.0, None, None]


def test_cast_int_strict(spark):
    assert [r[0] for r in one_col(spark, [1.0, None], "double").select(cast_int_strict("v")).collect()] == [1, None]
    with pytest.raises(Exception):
        one_col(spark, [1.5], "double").select(cast_int_strict("v")).collect()


@pytest.mark.parametrize("space", ["\u2028", "\x85", "\u00a0", "\n"])
def test_money_range_with_odd_white_space(spark, space):
    rows = [f"$501{space} - $1,500", f"{space}$501 -{space} $1,500", f"$5{space}01 - $1,500", f"$501 - {space}", "$501 - $1e3", "$" + "9" * 40 + " - $1"]
    got = [tuple(r.d) for r in spark.createDataFrame([(x,) for x in rows], "x string").select(parse_money_range("x").alias("d")).collect()]
    assert got == [(501.0, 1500.0), (None, None), (None, None), (None, None), (None, None), (float("9" * 40), 1.0)]
