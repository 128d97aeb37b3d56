"""CSV parsing of line tables: (source_file, line_no, line) -> fields.

Comma-separated fields; a double-quoted field may hold commas, and a doubled
quote inside stands for one quote. The split is one regular expression per
line, evaluated by Spark itself, so parsing is a narrow, vectorised projection.
It keeps the exact field count, which the CSV data source cannot report.
Files whose quoted fields run over several lines are read by ``csv_files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import MISSING_TOKENS
from starling.operators.cleaning import one_per_key

# One field: a quoted field that ends at a comma or the end of the line, or
# else any text up to the next comma. The look-behind anchors each field at
# the start of the line or just after a comma.
FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
BYTE_ORDER_MARK = "\ufeff"
QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def unquote(field: Column) -> Column:
    """Text of a field after quote removal."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """``array<string>`` of the line's fields after quote removal."""
    return F.transform(F.regexp_extract_all(line, F.lit(FIELD), 1), unquote)


def field_value(fields: Column, i: int, tokens=MISSING_TOKENS) -> Column:
    """Field ``i`` (0-based), null when absent or a missing-value token."""
    f = F.get(fields, i)
    return F.when(~f.isin(*tokens), f)


def parse_lines(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Record lines of a line table, one per (source_file, line_no): header
    lines dropped, repeated deliveries of a line collapsed (copies are
    identical), trailing carriage return removed. Adds ``fields`` and
    ``n_fields``."""
    records = (one_per_key(lines.where(F.col("line_no") != header_line), ["source_file", "line_no"])
               .withColumn("line", strip_line_end(F.col("line"))))
    return (records.withColumn("fields", split_fields(F.col("line")))
            .withColumn("n_fields", F.size("fields")))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into a line table (source_file, line_no, line): each file
    is one record of ``wholetext`` input split into numbered lines, so line
    numbers are exact; a file is as large as one delivery shard. The byte-order
    mark, if any, is removed from line 1. For files whose quoted fields hold line ends, or that
    share a name in different folders, use ``csv_files.read_csv_files``."""
    files = (spark.read.text(path, wholetext=True)
             .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("source_file"),
                     F.split("value", "\n").alias("lines")))
    lines = files.select("source_file", F.size("lines").alias("n"), F.posexplode("lines").alias("pos", "line"))
    # A final line feed leaves one empty piece after it, which is not a line.
    lines = lines.where(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == "")))
    return lines.select(
        "source_file",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.when(F.col("pos") == 0, F.regexp_replace("line", f"^{BYTE_ORDER_MARK}", "")).otherwise(F.col("line")).alias("line"),
    )
