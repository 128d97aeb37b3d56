"""Running counts over raw rows arriving as a stream.

* ``count_monthly`` - crashes per (year, month) of the crash date, each
  (source_file, line_no) counted once across repeats and restarts. The seen
  keys and the running counts live in the checkpoint; each micro-batch
  replaces the small result table (one row per month) with the complete counts.
* ``count_daily_closed`` - crashes per calendar day by event time, de-duplicated
  within the lateness allowance; a day is emitted once the watermark passes its
  end plus the allowance, and rows arriving later than that are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans import crash_schema as cs
from starling.session import utc
from starling.streaming.common import run_to_end, use_rocksdb_state

KEY = ["source_file", "line_no"]


def monthly_counts(rows: DataFrame) -> DataFrame:
    """Streaming (crash_year, crash_month, crashes) over distinct line keys."""
    distinct = rows.select("source_file", "line_no", "crash_date").dropDuplicates(KEY)
    return (distinct.groupBy(F.year("crash_date").cast("int").alias("crash_year"),
                             F.month("crash_date").cast("int").alias("crash_month"))
            .agg(F.count(F.lit(1)).alias("crashes")))


def count_monthly(spark: SparkSession, landing_dir: str, result_dir: str, checkpoint_dir: str) -> None:
    """Fold every raw row now in ``landing_dir`` into the running monthly counts."""
    use_rocksdb_state(spark)
    rows = spark.readStream.schema(cs.RAW_SCHEMA).parquet(landing_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    q = (monthly_counts(rows).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint_dir)
         .foreachBatch(publish).trigger(availableNow=True).start())
    run_to_end(q)


def daily_counts(rows: DataFrame, lateness: str) -> DataFrame:
    """Streaming (day_start, day_end, crashes): event-time days closed after
    ``lateness``; lines repeated within the allowance are counted once. Days
    are calendar days of the zone-free crash time (the session zone is UTC)."""
    timed = rows.where(F.col("crash_date").isNotNull()).select(
        "source_file", "line_no", F.col("crash_date").cast("timestamp").alias("event_time"))
    distinct = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(KEY)
    days = distinct.groupBy(F.window("event_time", "1 day").alias("day")).agg(F.count(F.lit(1)).alias("crashes"))
    return days.select(F.col("day.start").cast("timestamp_ntz").alias("day_start"),
                       F.col("day.end").cast("timestamp_ntz").alias("day_end"), "crashes")


def count_daily_closed(spark: SparkSession, landing_dir: str, result_dir: str, checkpoint_dir: str,
                       lateness: str = "3 days") -> None:
    """Append every day closed by the rows now in ``landing_dir`` to ``result_dir``."""
    use_rocksdb_state(spark)
    utc(spark)
    rows = spark.readStream.schema(cs.RAW_SCHEMA).parquet(landing_dir)
    q = (daily_counts(rows, lateness).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start(result_dir))
    run_to_end(q)
