"""Audits of the landed raw layer: repeated deliveries, duplicate records,
per-file statistics, late reports and internal consistency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.text import normalize_text
from starling.plans import crash_schema as cs
from starling.operators.cleaning import dedup_rows, one_per_key
from starling.operators.profiling import missing, row_digest, value_text
from starling.operators.star import sized_broadcast
from starling.plans.ingest import raw_from_lines
from starling.plans.inputs import csv_lines, raw_reports
from starling.session import NARROW_ROW_SETTINGS, ensure_checkpoint_dir, session_conf

KEY = ["source_file", "line_no"]
# Reports of one crash follow each other by at most so many minutes.
REPEAT_MINUTES = 10
# Severity implied by the injury counts, most severe first.
SEVERITY_LEVELS = ("FATAL", "INCAPACITATING", "NON-INCAPACITATING", "POSSIBLE INJURY", "NO INJURY INDICATED")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer with each (source_file, line_no) once (copies are identical)."""
    return one_per_key(raw_reports(spark, data_dir), KEY)


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source_file, line_no) landed more than once, with the number of copies."""
    return (raw_reports(spark, data_dir).groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line whose 24 source values repeat those of an earlier line, linked
    to the earliest line holding them. Records are grouped by a digest of their values with
    map-side ``min``/``max`` of the line key - copies of one line are identical,
    so a group spans several lines exactly when the two differ - and a record
    repeated on millions of lines costs one small group record. The repeated
    groups are checkpointed and broadcast back when a count proves them small."""
    raw = raw_reports(spark, data_dir)
    ensure_checkpoint_dir(spark)
    lines = raw.select(*KEY, *row_digest(raw, cs.SOURCE_COLUMNS))
    groups = (lines.groupBy("__digest")
              .agg(F.min(F.struct(*KEY)).alias("__first"), F.max(F.struct(*KEY)).alias("__last"))
              .where(F.col("__first") != F.col("__last")).drop("__last")
              .checkpoint(eager=True))
    linked = lines.join(sized_broadcast(groups), "__digest").where(F.struct(*KEY) != F.col("__first")).select(
        *KEY, F.col("__first.source_file").alias("first_source_file"), F.col("__first.line_no").alias("first_line_no"))
    return linked.dropDuplicates(KEY)


def probable_repeat_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that probably report an earlier line's crash again: the same file and values, but for the
    damage band, and at most ``REPEAT_MINUTES`` after another report of it. Reports in time order are cut wherever
    the gap is longer; each run is one crash, linked to its first line."""
    raw = raw_reports(spark, data_dir).where(F.col("crash_date").isNotNull())
    raw = raw.withColumns({c: normalize_text(c) for c in cs.NORMALIZED_COLUMNS if c in raw.columns})
    same = [c for c in cs.SOURCE_COLUMNS if c not in ("crash_date", "damage", "crash_hour", "crash_day_of_week", "crash_month")]
    lines = raw.select(*KEY, "crash_date", "damage", *row_digest(raw, same)).dropDuplicates(KEY)
    alike = Window.partitionBy("source_file", "__digest").orderBy("crash_date", "line_no")
    gap = F.timestamp_diff("MICROSECOND", F.lag("crash_date").over(alike), F.col("crash_date"))
    runs = lines.withColumn("__starts", F.when(gap <= REPEAT_MINUTES * 60_000_000, 0).otherwise(1))
    runs = runs.withColumn("__run", F.sum("__starts").over(alike.rowsBetween(Window.unboundedPreceding, 0)))
    crash = Window.partitionBy("source_file", "__digest", "__run").orderBy("crash_date", "line_no")
    first = F.first(F.struct("line_no", "crash_date", "damage")).over(crash.rowsBetween(Window.unboundedPreceding, 0))
    return (runs.withColumn("__first", first).where(F.col("line_no") != F.col("__first.line_no"))
            .select("source_file", "line_no", F.col("__first.line_no").alias("first_line_no"),
                    (F.timestamp_diff("MICROSECOND", F.col("__first.crash_date"), F.col("crash_date")) / 60_000_000).alias("minutes_later"),
                    F.col("damage").eqNullSafe(F.col("__first.damage")).alias("same_damage")))


def delivery_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, how far the values of newly delivered lines depart from the landed history: values never seen
    before, missing values, and half the sum of differences in share over all values.

    Both sides are counted value by value in one shuffle, so a distance costs no join of rows."""
    sides = {"history": dedup_rows(raw_reports(spark, data_dir), KEY), "delivery": raw_from_lines(csv_lines(spark, data_dir))}
    types = {c: cs.RAW_SCHEMA[c].dataType for c in cs.PROFILED_COLUMNS}
    stacked = reduce(DataFrame.unionByName, [rows.select(F.lit(side == "history").cast("int").alias("h"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.when(~missing(c, types[c]), value_text(c, types[c])).alias("value")) for c in cs.PROFILED_COLUMNS])).alias("v"))
        for side, rows in sides.items()])
    ensure_checkpoint_dir(spark)
    with session_conf(spark, NARROW_ROW_SETTINGS):
        counts = stacked.groupBy("v.column", "v.value").agg(F.sum("h").alias("h"), F.sum(1 - F.col("h")).alias("d")).checkpoint(eager=True)
    columns = spark.createDataFrame([(c,) for c in cs.PROFILED_COLUMNS], "column string")
    # One row per column.
    totals = columns.join(counts.groupBy("column").agg(F.sum("h").alias("all_h"), F.sum("d").alias("all_d")), "column", "left")
    unseen = F.col("value").isNotNull() & (F.col("h") == 0) & (F.col("d") > 0)
    share = lambda n, total: F.when(F.col(total) > 0, n / F.col(total))
    nulls = lambda side: F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(side))), F.lit(0))
    return (counts.join(F.broadcast(totals), "column", "right").groupBy("column", "all_h", "all_d")
            .agg(F.count_if(unseen).alias("unseen_values"), F.coalesce(F.sum(F.when(unseen, F.col("d"))), F.lit(0)).alias("unseen_rows"), nulls("h").alias("no_h"), nulls("d").alias("no_d"),
                 F.sum(F.abs(share(F.col("h"), "all_h") - share(F.col("d"), "all_d"))).alias("apart"))
            .select("column", "unseen_values", "unseen_rows", share(F.col("no_h"), "all_h").alias("history_null_share"),
                    share(F.col("no_d"), "all_d").alias("delivery_null_share"), (F.col("apart") / 2).alias("distance")))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: distinct lines, landed rows, repeats, missing dates and date span."""
    per_line = raw_reports(spark, data_dir).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("crash_date", ignorenulls=True).alias("crash_date"))
    g = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("landed_rows"),
        F.count_if(F.col("crash_date").isNull()).alias("null_dates"),
        F.min("crash_date").alias("first_crash"), F.max("crash_date").alias("last_crash"))
    return g.select("source_file", "lines", F.col("landed_rows").cast("bigint"),
                    (F.col("landed_rows") - F.col("lines")).cast("bigint").alias("repeated_rows"),
                    "null_dates", "first_crash", "last_crash")


def delivery_month_start(source_file: F.Column) -> F.Column:
    """First day of the delivery month named by ``..._YYYY_MM`` in the file name, before an underscore, a dot or
    the end; null if there is none."""
    month = r"_([0-9]{4})_([0-9]{2})(?=_|\.|\z)"
    y = F.regexp_extract(source_file, month, 1).try_cast("int")
    m = F.regexp_extract(source_file, month, 2).try_cast("int")
    return F.try_make_timestamp_ntz(y, m, F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))


def late_reports_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly extract: crashes that arrived after their month, and the largest lag in days."""
    lines = distinct_lines(spark, data_dir).select("source_file", "crash_date")
    start = delivery_month_start(F.col("source_file"))
    late = F.col("crash_date") < start
    # Whole days, rounded down, from the crash time to the first of the month.
    lag_days = F.floor(F.timestamp_diff("MICROSECOND", F.col("crash_date"), start) / F.lit(86_400_000_000))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count("crash_date").alias("dated_rows"),
        F.count_if(late).alias("late_rows"), F.max(F.when(late, lag_days)).cast("int").alias("max_lag_days"))


def raw_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose supplied time parts or injury fields contradict each other, per rule."""
    r = distinct_lines(spark, data_dir)
    d, h, mo, dow = F.col("crash_date"), F.col("crash_hour"), F.col("crash_month"), F.col("crash_day_of_week")
    fatal, incap = F.col("injuries_fatal"), F.col("injuries_incapacitating")
    nonincap, reported = F.col("injuries_non_incapacitating"), F.col("injuries_reported_not_evident")
    expected = (F.when(fatal > 0, SEVERITY_LEVELS[0]).when(incap > 0, SEVERITY_LEVELS[1])
                .when(nonincap > 0, SEVERITY_LEVELS[2]).when(reported > 0, SEVERITY_LEVELS[3])
                .otherwise(SEVERITY_LEVELS[4]))
    counts_present = fatal.isNotNull() & incap.isNotNull() & nonincap.isNotNull() & reported.isNotNull()
    rules = {
        "hour": d.isNotNull() & h.isNotNull() & (F.hour(d) != h),
        "month": d.isNotNull() & mo.isNotNull() & (F.month(d) != mo),
        "day_of_week": d.isNotNull() & dow.isNotNull() & (F.dayofweek(d) != dow),
        "range": h.isNotNull() & mo.isNotNull() & dow.isNotNull()
                 & (~h.between(0, 23) | ~mo.between(1, 12) | ~dow.between(1, 7)),
        "injury_total": counts_present & F.col("injuries_total").isNotNull()
                        & (F.col("injuries_total") != fatal + incap + nonincap + reported),
        "severity": counts_present & F.col("most_severe_injury").isNotNull() & (F.col("most_severe_injury") != expected),
    }
    agg = r.agg(*[F.count_if(c).alias(n) for n, c in rules.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations")) for n in rules])).alias("x")).select("x.*")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over ``crash_reports`` stating what each audit returns.

_SRC = ", ".join(cs.SOURCE_COLUMNS)
_LINES = "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM crash_reports) WHERE rn = 1)"

REDELIVERED_LINES_SQL = """
SELECT source_file, line_no, count(*) AS copies FROM crash_reports GROUP BY 1, 2 HAVING count(*) > 1"""

DUPLICATE_GROUPS_SQL = f"""
SELECT source_file, line_no, first_source_file, first_line_no FROM (
  SELECT source_file, line_no,
         first_value(source_file) OVER w AS first_source_file, first_value(line_no) OVER w AS first_line_no,
         row_number() OVER w AS k
  FROM {_LINES}
  WINDOW w AS (PARTITION BY {_SRC} ORDER BY source_file, line_no))
WHERE k > 1"""

FILE_LOAD_AUDIT_SQL = f"""
SELECT source_file, count(DISTINCT line_no) AS lines, count(*) AS landed_rows,
       count(*) - count(DISTINCT line_no) AS repeated_rows,
       (SELECT count(*) FROM {_LINES} l WHERE l.source_file = r.source_file AND l.crash_date IS NULL) AS null_dates,
       min(crash_date) AS first_crash, max(crash_date) AS last_crash
FROM crash_reports r GROUP BY source_file"""

LATE_REPORTS_BY_DELIVERY_SQL = f"""
SELECT source_file, count(*) AS rows, count(crash_date) AS dated_rows,
       count(*) FILTER (WHERE crash_date < start) AS late_rows,
       CAST(max(date_diff('microsecond', crash_date, start) // 86400000000) FILTER (WHERE crash_date < start) AS INTEGER)
         AS max_lag_days
FROM (SELECT *, make_timestamp(CAST(regexp_extract(source_file, '_([0-9]{{4}})_([0-9]{{2}})_', 1) AS BIGINT),
                               CAST(regexp_extract(source_file, '_([0-9]{{4}})_([0-9]{{2}})_', 2) AS BIGINT), 1, 0, 0, 0)
                AS start FROM {_LINES})
GROUP BY source_file"""

RAW_CONSISTENCY_CHECK_SQL = f"""
WITH l AS {_LINES}
SELECT 'hour' AS rule, count(*) FILTER (WHERE crash_date IS NOT NULL AND crash_hour IS NOT NULL
                                        AND hour(crash_date) <> crash_hour) AS violations FROM l
UNION ALL SELECT 'month', count(*) FILTER (WHERE crash_date IS NOT NULL AND crash_month IS NOT NULL
                                          AND month(crash_date) <> crash_month) FROM l
UNION ALL SELECT 'day_of_week', count(*) FILTER (WHERE crash_date IS NOT NULL AND crash_day_of_week IS NOT NULL
                                                AND dayofweek(crash_date) + 1 <> crash_day_of_week) FROM l
UNION ALL SELECT 'range', count(*) FILTER (WHERE crash_hour IS NOT NULL AND crash_month IS NOT NULL
     AND crash_day_of_week IS NOT NULL AND (crash_hour NOT BETWEEN 0 AND 23 OR crash_month NOT BETWEEN 1 AND 12
     OR crash_day_of_week NOT BETWEEN 1 AND 7)) FROM l
UNION ALL SELECT 'injury_total', count(*) FILTER (WHERE injuries_total IS NOT NULL AND injuries_fatal IS NOT NULL
     AND injuries_incapacitating IS NOT NULL AND injuries_non_incapacitating IS NOT NULL
     AND injuries_reported_not_evident IS NOT NULL AND injuries_total <> injuries_fatal + injuries_incapacitating
     + injuries_non_incapacitating + injuries_reported_not_evident) FROM l
UNION ALL SELECT 'severity', count(*) FILTER (WHERE most_severe_injury IS NOT NULL AND injuries_fatal IS NOT NULL
     AND injuries_incapacitating IS NOT NULL AND injuries_non_incapacitating IS NOT NULL
     AND injuries_reported_not_evident IS NOT NULL AND most_severe_injury <> CASE
       WHEN injuries_fatal > 0 THEN 'FATAL' WHEN injuries_incapacitating > 0 THEN 'INCAPACITATING'
       WHEN injuries_non_incapacitating > 0 THEN 'NON-INCAPACITATING'
       WHEN injuries_reported_not_evident > 0 THEN 'POSSIBLE INJURY' ELSE 'NO INJURY INDICATED' END) FROM l"""
