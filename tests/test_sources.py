"""Sinks and table helpers: overwrite, append by name, partition replacement,
JSON records, layer paths."""

import pytest
from pyspark.sql import functions as F

from starling.operators.cleaning import drop_if_present, select_by_type
from starling.functions.numbers import nan_to_null
from starling.session import run_dir
from starling.sources.json_records import read_json_records, write_json_records
from starling.sources.tables import append, layer_path, overwrite, overwrite_partitions, table_exists, table_has_rows


def test_append_by_name_and_overwrite(spark):
    base = run_dir(spark, "test_sources")
    overwrite(spark.createDataFrame([(1, "a")], "k int, v string"), f"{base}/t")
    append(spark.createDataFrame([("b", 2)], "v string, k int"), f"{base}/t")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{base}/t").collect()) == [(1, "a"), (2, "b")]
    overwrite(spark.createDataFrame([(3, "c")], "k int, v string"), f"{base}/t")
    assert [tuple(r) for r in spark.read.parquet(f"{base}/t").collect()] == [(3, "c")]
    assert table_exists(spark, f"{base}/t") and not table_exists(spark, f"{base}/missing")
    assert not table_has_rows(spark, f"{base}/missing")


def test_partition_overwrite_keeps_other_years(spark):
    base = run_dir(spark, "test_sources")
    first = spark.createDataFrame([(2020, "a"), (2021, "b"), (None, "n")], "crash_year int, v string")
    overwrite_partitions(first, f"{base}/p", ["crash_year"])
    overwrite_partitions(spark.createDataFrame([(2021, "c")], "crash_year int, v string"), f"{base}/p", ["crash_year"])
    got = sorted((r.crash_year or 0, r.v) for r in spark.read.parquet(f"{base}/p").collect())
    assert got == [(0, "n"), (2020, "a"), (2021, "c")]


def test_json_round_trip_keeps_nulls_and_text(spark):
    base = run_dir(spark, "test_sources")
    # Made-up text with tab, no-break space, full-width letters and quotes.
    rows = [("a\tb", None, 1.5), (" x ", 3, None), ("ＦＵＬＬ \"q\"", None, None)]
    df = spark.createDataFrame(rows, "t string, i int, d double")
    write_json_records(df, f"{base}/j")
    text = "".join(r.value for r in spark.read.text(f"{base}/j").collect())
    assert text.count("null") == 4
    back = read_json_records(spark, f"{base}/j", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_layers_and_projections(spark):
    assert layer_path("/w", "clean", "t") == "/w/clean/t"
    with pytest.raises(ValueError):
        layer_path("/w", "model_accidents", "t")
    df = spark.createDataFrame([(1, "a", 2.0)], "id int, s string, d double")
    assert select_by_type(df, ("numeric",), exclude=("id",)).columns == ["d"]
    assert select_by_type(df, ("numeric", "text")).columns == ["id", "s", "d"]
    assert drop_if_present(df, ["s", "absent"]).columns == ["id", "d"]
    nan = spark.createDataFrame([(float("nan"),), (1.0,)], "d double").select(nan_to_null("d").alias("d"))
    assert [r.d for r in nan.collect()] == [None, 1.0]


def test_json_records_take_little_space(spark, tmp_path):
    # Made up for this test: short values under long names, as in a wide record table.
    rows = spark.range(2000).select(*[(F.col("id") % 5).alias(f"a_rather_long_column_name_{i}") for i in range(20)])
    path = str(tmp_path / "records")
    write_json_records(rows, path)
    written = sum(f.stat().st_size for f in (tmp_path / "records").glob("part-*"))
    assert written < 2000 * 20 * len("a_rather_long_column_name_") / 10
    assert read_json_records(spark, path, rows.schema).exceptAll(rows).isEmpty()
