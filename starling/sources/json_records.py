"""JSON records: one object per row, every column present, nulls explicit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzipped JSON lines, keeping null fields as explicit nulls. Every record repeats all
    column names, so plain text would take many times the space of the table."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("compression", "gzip").json(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Read JSON records with a declared schema (no inference); ``multiline``
    reads files that hold one JSON array or pretty-printed objects."""
    return spark.read.schema(schema).option("multiLine", multiline).option("mode", "FAILFAST").json(path)
