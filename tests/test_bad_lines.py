"""Lines that once stopped a load: each must give a null or a reject, and good lines still land. All lines are made up."""

from pyspark.sql import functions as F

from starling.functions.dates import is_source_format, parse_timestamp_lenient
from starling.functions.numbers import coerce_int
from starling.plans import crash_schema as cs
from starling.plans.audits import delivery_month_start
from starling.plans.ingest import classify_typed, typed_rows
from starling.sources.csv_lines import split_fields


def line(**values):
    known = {"crash_date": "01/02/2025 03:04:05 PM", **dict.fromkeys(cs.INJURY_COLUMNS, "0")}
    return ",".join({**dict.fromkeys(cs.SOURCE_COLUMNS, "1"), **known, **values}[c] for c in cs.SOURCE_COLUMNS)


def test_typed_load_survives_any_line(spark):
    count = cs.INJURY_COLUMNS[0]
    lines = [line(), line(prim_contributory_cause='"' + "a,b" * 70_000 + '"'), line(**{count: "3000000000"}), line(**{count: "2\u2028"}), line(crash_date="01/02/2025 01:59:60 PM")]
    df = spark.createDataFrame([("f.csv", i + 2, x) for i, x in enumerate(lines)], "source_file string, line_no long, line string")
    classified = classify_typed(df)
    assert {r.line_no: r.reason for r in classified.collect()} == {2: None, 3: "too_long", 4: "count_value", 5: "count_value", 6: "crash_date"}
    assert [r.line_no for r in typed_rows(classified).collect()] == [2]


def test_long_quoted_fields(spark):
    fields = ["x" * 200_000, 'say "hi", ' * 20_000, "c"]
    text = ",".join('"' + f.replace('"', '""') + '"' for f in fields)
    assert spark.createDataFrame([(text,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


def test_odd_values_give_null(spark):
    df = spark.createDataFrame([("2\u2028", "01/02/2025 01:59:60 PM", "crash_2024_05.csv"), ("2.0", "01/02/2025 01:59:59 PM", "notes.csv")], "n string, d string, f string")
    bad, good = df.select(coerce_int("n"), parse_timestamp_lenient("d").isNull(), is_source_format("d"), delivery_month_start(F.col("f")).cast("string")).collect()
    assert tuple(bad) == (None, True, False, "2024-05-01 00:00:00") and tuple(good) == (2, False, True, None)
