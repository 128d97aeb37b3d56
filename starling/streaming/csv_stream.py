"""Continuous landing of delivered CSV lines into the raw table.

Deliveries arrive in a landing folder as Parquet files of
(source_file, line_no, line). Each micro-batch drops header lines, drops lines
already landed (streaming de-duplication on (source_file, line_no), with the
seen keys kept in the checkpoint's state store), parses the remaining lines
exactly as the batch landing does and appends them to the raw table through
the exactly-once file sink. After a stop the job resumes from its checkpoint:
no line is lost and none lands twice, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.plans import crash_schema as cs
from starling.plans.ingest import N_FIELDS, typed_value
from starling.sources.csv_lines import split_fields, strip_line_end
from starling.streaming.common import run_to_end, use_rocksdb_state

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def parse_stream(lines: DataFrame) -> DataFrame:
    """Streaming parse of line rows into the 26 raw columns, each line once."""
    records = (lines.where(F.col("line_no") != 1)
               .dropDuplicates(["source_file", "line_no"])
               .withColumn("line", strip_line_end(F.col("line")))
               .withColumn("fields", split_fields(F.col("line")))
               .where(F.size("fields") == N_FIELDS))
    return records.select(*[typed_value(c).alias(c) for c in cs.SOURCE_COLUMNS], "source_file", "line_no")


def land_available(spark: SparkSession, landing_dir: str, raw_dir: str, checkpoint_dir: str,
                   files_per_batch: int | None = 1000) -> None:
    """Land every delivery now in ``landing_dir`` and stop (one restartable run)."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = parse_stream(reader.parquet(landing_dir))
    q = (rows.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start(raw_dir))
    run_to_end(q)
