"""Landing delivered CSV extracts in the raw layer.

* ``raw_from_lines`` - lenient landing: dates in any of five forms, missing
  tokens to null, counts as doubles, lines with a wrong field count dropped.
* ``classify_typed`` / ``typed_from_lines`` / ``rejects_from_lines`` - strict
  typed landing with a quarantine: exact date format, whole counts, declared
  text lengths; each failing line is kept with the first rule it breaks.
* ``load_raw_if_empty`` - run the landing only when the target is missing or
  empty.
* ``merge_deliveries`` - add only lines whose (source_file, line_no) the raw
  table lacks, so re-sent lines land once and reruns change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.dates import is_source_format, parse_timestamp_lenient
from starling.functions.numbers import coerce_int, decimal_text_to_double, whole_number_to_int
from starling.operators.cleaning import dedup_rows
from starling.operators.keys import number_in_order
from starling.plans import crash_schema as cs
from starling.plans.inputs import csv_files, csv_lines, raw_reports, raw_reports_path
from starling.session import NARROW_ROW_SETTINGS, run_dir, session_conf
from starling.sources.csv_files import parse_files
from starling.sources.csv_lines import field_value, parse_lines
from starling.sources.tables import append, overwrite, table_exists, table_has_rows

N_FIELDS = len(cs.SOURCE_COLUMNS)
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _to_int(text: Column) -> Column:
    v = coerce_int(text)
    return F.when(v.between(_INT_MIN, _INT_MAX), v.cast("int"))


def field(column: str) -> Column:
    """The text of a source column's field, null for a missing token."""
    return field_value(F.col("fields"), cs.SOURCE_COLUMNS.index(column))


def typed_value(column: str) -> Column:
    """Lenient typed value of a source column from its field text."""
    t = field(column)
    if column == "crash_date":
        return parse_timestamp_lenient(t)
    if column in cs.INJURY_COLUMNS:
        return decimal_text_to_double(t)
    if column in cs.INT_COLUMNS:
        return _to_int(t)
    return t


def raw_from_lines(lines: DataFrame) -> DataFrame:
    """Lenient landing of a line table into the 26 raw columns, one row per
    distinct (source_file, line_no) record line with exactly 24 fields."""
    parsed = parse_lines(lines).where(F.col("n_fields") == N_FIELDS)
    return parsed.select(*[typed_value(c).alias(c) for c in cs.SOURCE_COLUMNS], "source_file", "line_no")


def raw_from_files(files: DataFrame) -> DataFrame:
    """Lenient landing of whole files (file_path, content): the 24 source columns, file_path and line_no
    of each record with exactly 24 fields."""
    parsed = parse_files(files, cs.SOURCE_COLUMNS).where(F.col("n_fields") == N_FIELDS)
    return parsed.select(*[typed_value(c).alias(c) for c in cs.SOURCE_COLUMNS], "file_path", "line_no")


def classify_typed(lines: DataFrame) -> DataFrame:
    """Every distinct record line with ``reason``: the first strict rule it breaks
    ('field_count', 'crash_date', 'count_value', 'too_long'), or null if accepted."""
    parsed = parse_lines(lines)
    bad_count = F.lit(False)
    for c in cs.INJURY_COLUMNS:
        t = field(c)
        bad_count = bad_count | (t.isNotNull() & coerce_int(t).try_cast("int").isNull())
    too_long = F.lit(False)
    for c in cs.TEXT_COLUMNS:
        too_long = too_long | F.coalesce(F.length(field(c)) > cs.declared_length(c), F.lit(False))
    reason = (F.when(F.col("n_fields") != N_FIELDS, "field_count")
              .when(~is_source_format(field("crash_date")), "crash_date")
              .when(bad_count, "count_value")
              .when(too_long, "too_long"))
    return parsed.withColumn("reason", reason)


def typed_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed rows: id 1..n in (source_file, line_no) order,
    the 24 source columns with counts as ints, then source_file and line_no."""
    accepted = classified.where(F.col("reason").isNull())
    cols = []
    for c in cs.SOURCE_COLUMNS:
        if c in cs.INJURY_COLUMNS:
            cols.append(whole_number_to_int(decimal_text_to_double(field(c))).alias(c))
        else:
            cols.append(typed_value(c).alias(c))
    rows = accepted.select(*cols, "source_file", "line_no")
    numbered = number_in_order(rows, ["source_file"], "line_no", "id")
    return numbered.select("id", *cs.SOURCE_COLUMNS, "source_file", "line_no")


def reject_rows(classified: DataFrame) -> DataFrame:
    """The quarantine list: (source_file, line_no, reason, line)."""
    return classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line")


def typed_load(spark: SparkSession, lines: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Strict typed load: the typed table and its quarantine, each written in one
    job (one commit). Bad lines never fail the load."""
    classified = classify_typed(lines).persist()
    try:
        overwrite(reject_rows(classified), quarantine_path)
        overwrite(typed_rows(classified), typed_path)
    finally:
        classified.unpersist()


def load_raw_if_empty(spark: SparkSession, target: str, build) -> tuple:
    """Guard: when the table at ``target`` is missing or empty, overwrite it with
    ``build()``; otherwise read and write nothing. Returns (action, rows)."""
    if table_has_rows(spark, target):
        return "skipped", spark.read.parquet(target).count()
    overwrite(build(), target)
    return "loaded", spark.read.parquet(target).count()


def merge_deliveries(spark: SparkSession, raw_path: str, new_rows: DataFrame) -> int:
    """Append rows whose (source_file, line_no) the raw table lacks; returns how
    many were appended. Running it again with the same input appends nothing."""
    key = ["source_file", "line_no"]
    incoming = new_rows.dropDuplicates(key)
    if table_exists(spark, raw_path):
        # Stored keys take so few bytes that millions of them would be taken for a table to broadcast.
        present = spark.read.parquet(raw_path).select(*key).hint("merge")
        incoming = incoming.join(present, key, "left_anti")
    before = spark.read.parquet(raw_path).count() if table_exists(spark, raw_path) else 0
    append(incoming, raw_path)
    return spark.read.parquet(raw_path).count() - before


# ---------------------------------------------------------------- jobs


def ingest_csv_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered CSV lines into a fresh raw table and return it."""
    target = f"{run_dir(spark, 'ingest_csv_raw')}/raw_accidents"
    overwrite(raw_from_lines(csv_lines(spark, data_dir)), target)
    return spark.read.parquet(target)


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the regional offices' CSV files, whose notes run over several lines, into a table of
    their own, and return it."""
    target = f"{run_dir(spark, 'ingest_csv_files')}/office_accidents"
    overwrite(raw_from_files(csv_files(spark, data_dir)), target)
    return spark.read.parquet(target)


def ingest_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict typed load of the delivered lines; returns the typed table."""
    out = run_dir(spark, "ingest_csv_typed")
    typed_load(spark, csv_lines(spark, data_dir), f"{out}/accidents", f"{out}/rejected_lines")
    return spark.read.parquet(f"{out}/accidents")


def csv_reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine list the strict typed load writes."""
    out = run_dir(spark, "csv_reject_rows")
    typed_load(spark, csv_lines(spark, data_dir), f"{out}/accidents", f"{out}/rejected_lines")
    return spark.read.parquet(f"{out}/rejected_lines")


def ingest_csv_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV landing guarded by the raw table: skipped while it has rows."""
    action, rows = load_raw_if_empty(spark, raw_reports_path(data_dir),
                                     lambda: raw_from_lines(csv_lines(spark, data_dir)))
    return spark.createDataFrame([(action, rows)], "action string, target_rows bigint")


def append_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered lines into a copy of the raw table, keyed by file and
    line; returns the merged raw table, one row per key."""
    target = f"{run_dir(spark, 'append_new_deliveries')}/raw_accidents"
    with session_conf(spark, NARROW_ROW_SETTINGS):
        overwrite(dedup_rows(raw_reports(spark, data_dir), cs.LANDING_COLUMNS), target)
        merge_deliveries(spark, target, raw_from_lines(csv_lines(spark, data_dir)))
    return spark.read.parquet(target)


# ---------------------------------------------------------------- reference SQL

# The guard over the given raw table: it has rows, so nothing is loaded.
GUARDED_LANDING_SQL = """
SELECT CASE WHEN count(*) > 0 THEN 'skipped' ELSE 'loaded' END AS action, count(*) AS target_rows FROM crash_reports"""
