"""Packed rows: exact on the way back, and few columns on the way."""

from pyspark.sql import functions as F

from starling.operators.cleaning import dedup_rows
from starling.operators.packing import MOST_VALUES, Packing
from starling.plans.clean import clean_frame


def made_up_rows(spark):
    """Made up for these tests: nulls, empty text, both zeros, NaN and a column with more values than get a place."""
    odd = [("a", 0.0, 1, None), ("a", -0.0, 1, None), ("", float("nan"), None, "x"), ("", float("nan"), None, "x"), (None, None, None, None)]
    many = [(f"v{i}", i / 7, i, "x") for i in range(3 * MOST_VALUES)]
    return spark.createDataFrame((odd + many) * 2, "t string, d double, i int, u string")


def as_text(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_packed_rows_come_back(spark):
    df = made_up_rows(spark).where("d is null or d != 0")
    packing = Packing(df)
    assert as_text(packing.unpack(packing.pack(df))) == as_text(df)


def test_dedup_keeps_one_of_equal_rows(spark):
    df = made_up_rows(spark)
    kept = dedup_rows(df)
    assert kept.schema.simpleString() == df.schema.simpleString()
    assert as_text(kept) == as_text(df.distinct())
    assert dedup_rows(df.limit(0)).isEmpty()


def test_clean_rows_are_packed_when_they_move(spark, small_dir):
    plan = clean_frame(spark, small_dir).select(F.count("*"))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert moved and not any("traffic_control_device" in line for line in moved)


def test_dedup_by_key_moves_packed_rows_once(spark):
    df = made_up_rows(spark).where("d is null or d != 0").withColumn("key", F.coalesce("i", F.length("t"), F.lit(-1)))
    kept = dedup_rows(df, ["key"])
    above, below = kept._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(key")
    assert "first(__packed_0" in above and "first(t#" not in above and "Sort" not in below
    assert as_text(kept) == as_text(df.distinct())
    assert as_text(dedup_rows(df, ["key"], like=df.limit(3))) == as_text(kept)
