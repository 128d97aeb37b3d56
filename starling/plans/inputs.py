"""Reading the pipeline's input tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators.star import StarSpec
from starling.sources.tables import read_table, table_path
from starling.session import utc


def raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed raw layer: 24 source columns, then source_file and line_no."""
    return read_table(utc(spark), data_dir, "crash_reports")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newer deliveries as CSV text: (source_file, line_no, line)."""
    return read_table(utc(spark), data_dir, "crash_csv_lines")


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole CSV files of the regional offices: (file_path, content)."""
    return read_table(utc(spark), data_dir, "crash_csv_files")


def previous_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table written by an earlier model load (``prev_<name>``)."""
    return read_table(utc(spark), data_dir, f"prev_{name}")


def previous_star(spark: SparkSession, data_dir: str, spec: StarSpec) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The fact and the dimensions of an earlier model load."""
    return previous_dimension(spark, data_dir, spec.fact), {d.name: previous_dimension(spark, data_dir, d.name) for d in spec.dimensions}


def raw_reports_path(data_dir: str) -> str:
    return table_path(data_dir, "crash_reports")
