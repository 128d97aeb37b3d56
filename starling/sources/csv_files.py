"""Whole CSV files: records whose quoted fields may run over several lines, and
columns found by the names in each file's own header.

A file is one text, as large as one delivery shard. One regular expression, evaluated by
Spark itself, cuts it into records: a field that starts with a quote runs to its closing
quote, line ends included; elsewhere a line end closes the record. A quote that is never closed is
ordinary text, so it spoils its own record and no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.sources.csv_lines import BYTE_ORDER_MARK, split_fields

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+")?+[^,\n]*+'
RECORD = rf"({_FIELD}(?:,{_FIELD})*+(?:\n|\z))"


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, content) for every file under ``path``, a folder, file or pattern. The whole path tells files apart."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def parse_files(files: DataFrame, columns) -> DataFrame:
    """(file_path, line_no, n_fields, fields) for each record after the header of each file.

    ``fields`` are in the order of ``columns``, whatever their order in the file, and null for a column that the header lacks.
    ``line_no`` is the number of the line, from 1, on which the record starts. Empty lines are skipped."""
    text = F.regexp_replace("content", f"^{BYTE_ORDER_MARK}", "")
    pieces = files.select("file_path", F.posexplode(F.regexp_extract_all(text, F.lit(RECORD), F.lit(1))).alias("at", "piece"))
    lines = F.length("piece") - F.length(F.replace("piece", F.lit("\n"), F.lit("")))
    in_file = Window.partitionBy("file_path").orderBy("at")
    records = (pieces.withColumn("line_no", 1 + F.coalesce(F.sum(lines).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("record", F.regexp_replace("piece", "(\r?\n|\r)\\z", "")).where("record != ''")
               .withColumn("fields", split_fields(F.col("record"))))
    header = F.first("fields").over(in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    places = F.transform(F.array(*[F.lit(c) for c in columns]), lambda name: F.array_position("header", name).cast("int"))
    return (records.withColumn("header", header).withColumn("first", F.row_number().over(in_file) == 1).where("not first")
            .select("file_path", F.col("line_no").cast("bigint").alias("line_no"), F.size("fields").alias("n_fields"),
                    F.transform(places, lambda place: F.when(place > 0, F.get("fields", place - 1))).alias("fields")))
