"""Streaming jobs fed in several drops with restarts in between: the result
equals the batch answer whatever the arrival order and repeats."""

from pyspark.sql import functions as F

from starling.plans import crash_schema as cs
from starling.plans.ingest import raw_from_lines
from starling.plans.inputs import csv_lines, raw_reports
from starling.session import run_dir
from starling.streaming.counts_stream import count_daily_closed, count_monthly
from starling.streaming.csv_stream import land_available
from tests.oracle import assert_same_rows, rows_of_spark


def drops(df):
    g = F.pmod(F.xxhash64("source_file"), F.lit(2))
    return [df.where(g == 1), df.where(g == 0), df.where(g == 1)]


def test_csv_landing_stream_equals_batch(spark, small_dir):
    base = run_dir(spark, "test_stream")
    lines = csv_lines(spark, small_dir)
    for i, part in enumerate(drops(lines)):
        part.write.parquet(f"{base}/landing/drop={i}")
        land_available(spark, f"{base}/landing", f"{base}/raw", f"{base}/ckpt")
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{base}/raw")), rows_of_spark(raw_from_lines(lines)))


def test_monthly_counts_stream(spark, small_dir):
    base = run_dir(spark, "test_stream")
    raw = raw_reports(spark, small_dir)
    for i, part in enumerate(drops(raw)):
        part.write.parquet(f"{base}/landing/drop={i}")
        count_monthly(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt")
    expected = (raw.dropDuplicates(["source_file", "line_no"])
                .groupBy(F.year("crash_date").cast("int").alias("crash_year"),
                         F.month("crash_date").cast("int").alias("crash_month")).count())
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{base}/out")), rows_of_spark(expected))


def test_daily_windows_close_and_count_once(spark, small_dir):
    base = run_dir(spark, "test_stream")
    raw = raw_reports(spark, small_dir)
    for i, part in enumerate(drops(raw)):
        part.write.parquet(f"{base}/landing/drop={i}")
        count_daily_closed(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt", lateness="3 days")
    out = spark.read.parquet(f"{base}/out")
    days = out.select("day_start").distinct().count()
    assert out.count() == days > 0
    # A closed day never counts more crashes than distinct lines of that day.
    exact = (raw.dropDuplicates(["source_file", "line_no"]).where(F.col("crash_date").isNotNull())
             .groupBy(F.date_trunc("day", "crash_date").cast("timestamp_ntz").alias("day_start")).count())
    joined = out.join(exact, "day_start")
    assert joined.count() == out.count()
    assert joined.where(F.col("crashes") > F.col("count")).count() == 0


def test_days_count_every_crash_but_those_later_than_the_allowance(spark):
    """Made-up rows: the second drop brings a crash within the allowance and one far beyond it."""
    base = run_dir(spark, "test_stream")
    fed = [["2024-01-01", "2024-01-01", "2024-01-20"], ["2024-01-15", "2023-12-01", "2024-03-01"], ["2024-06-01"], ["2024-06-02"]]
    for i, days in enumerate(fed):
        rows = spark.createDataFrame([(f"crash_{i}.csv", n, day) for n, day in enumerate(days)], "source_file string, line_no long, day string")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in cs.RAW_SCHEMA if f.name not in ("source_file", "line_no", "crash_date")]
        rows.select("source_file", "line_no", F.col("day").cast("timestamp_ntz").alias("crash_date"), *missing).write.parquet(f"{base}/landing/drop={i}")
        count_daily_closed(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt", lateness="10 days")
    got = {str(r.day_start.date()): r.crashes for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {"2024-01-01": 2, "2024-01-15": 1, "2024-01-20": 1, "2024-03-01": 1}
