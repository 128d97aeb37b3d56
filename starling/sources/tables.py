"""Parquet tables: reading by name, overwriting, appending, partition
replacement and the load guards that decide whether to run at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

# The layers of the pipeline, each a folder under one root.
LAYERS = ("raw", "clean", "model")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def layer_path(root: str, layer: str, name: str) -> str:
    """Path of a table in one of the pipeline's layers; unknown layers are rejected."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{root.rstrip('/')}/{layer}/{name}"


def overwrite(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace the table at ``path``, schema and rows; errors propagate."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append rows by column name (the stored column order is used, never position)."""
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = spark.read.parquet(path).columns
        df = df.select(*stored)
    df.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def table_has_rows(spark: SparkSession, path: str) -> bool:
    """True when the table exists and holds at least one row (reads one row at most)."""
    return table_exists(spark, path) and not spark.read.parquet(path).isEmpty()


def row_count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count() if table_exists(spark, path) else 0


def with_landing_order(df: DataFrame) -> DataFrame:
    """Sort rows by (source_file, line_no); used only for small previews."""
    return df.orderBy(F.col("source_file").asc_nulls_first(), F.col("line_no").asc_nulls_first())
