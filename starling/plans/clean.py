"""The clean layer: raw crash rows made analysis-ready.

Order matters and is kept exactly:

1. date parts (``crash_year``, ``crash_day_of_month``) from ``crash_date``;
2. the damage band parsed into ``damage_min`` / ``damage_max``;
3. missing ``damage_min`` filled with its mode (lowest on ties) and missing
   ``damage_max`` with its median - statistics over every raw row, repeats
   included, computed *before* de-duplication;
4. listed text columns normalised (edge white space stripped, lower-cased)
   *before* de-duplication, so spelling variants collapse;
5. rows equal in every column dropped to one;
6. ``crash_date`` and ``damage`` dropped *after* de-duplication, so crashes that
   differ only in minute or damage label both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.money import parse_money_range
from starling.functions.numbers import coerce_int
from starling.functions.text import normalize_text
from starling.operators.cleaning import dedup_rows, drop_if_present, fill_values, impute
from starling.plans import crash_schema as cs
from starling.plans.inputs import raw_reports
from starling.session import NARROW_ROW_SETTINGS, ensure_checkpoint_dir, run_dir, session_conf
from starling.sources.tables import overwrite

DAMAGE_FILLS = {"damage_min": "mode", "damage_max": "median"}


def add_date_parts(df: DataFrame, date_col: str = "crash_date") -> DataFrame:
    """Add ``crash_year`` and ``crash_day_of_month`` (null when the date is null)."""
    return (df.withColumn("crash_year", F.year(date_col).cast("int"))
            .withColumn("crash_day_of_month", F.dayofmonth(date_col).cast("int")))


def parse_damage(df: DataFrame, damage_col: str = "damage") -> DataFrame:
    """Add ``damage_min`` and ``damage_max`` parsed from the damage band, row by row."""
    parsed = df.withColumn("__damage", parse_money_range(F.col(damage_col)))
    return parsed.withColumns({"damage_min": F.col("__damage.min"), "damage_max": F.col("__damage.max")}).drop("__damage")


def damage_bands(df: DataFrame, damage_col: str = "damage") -> DataFrame:
    """(damage, rows, damage_min, damage_max): each distinct label once, parsed."""
    labels = df.groupBy(damage_col).agg(F.count(F.lit(1)).alias("rows"))
    return parse_damage(labels, damage_col).select(damage_col, "rows", "damage_min", "damage_max")


def damage_fills(raw: DataFrame, damage_col: str = "damage") -> dict:
    """Mode of damage_min and median of damage_max over every row of ``raw``. Each distinct
    label is parsed once and counts as often as it occurs."""
    ensure_checkpoint_dir(raw.sparkSession)
    bounds = damage_bands(raw, damage_col).select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in DAMAGE_FILLS])).alias("b"))
    hist = (bounds.select("rows", "b.*").where(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.sum("rows").alias("count")).checkpoint(eager=True))
    return fill_values(raw, DAMAGE_FILLS, hist)


def parsed_before_imputation(raw: DataFrame) -> DataFrame:
    """Raw rows with date parts and parsed damage bounds, nothing filled yet."""
    return parse_damage(add_date_parts(raw))


def clean_records(raw: DataFrame, normalize=cs.NORMALIZED_COLUMNS, coerce=("age_of_driver",),
                  drop=("crash_date", "damage"), fills: dict | None = None) -> DataFrame:
    """Raw rows (without landing columns) -> clean rows, as if in the documented order.
    ``fills`` may carry precomputed fill values; otherwise they are computed, from all rows.

    Date parts and damage bounds follow from ``crash_date`` and ``damage``, so rows that are equal without them are equal
    with them. They are added only after de-duplication, which has fewer columns to move then."""
    fills = fills if fills is not None else damage_fills(raw)
    df = raw
    for c in normalize:
        if c in df.columns:
            df = df.withColumn(c, normalize_text(c))
    for c in coerce:
        if c in df.columns:
            df = df.withColumn(c, coerce_int(F.col(c).cast("string")))
    return drop_if_present(impute(parsed_before_imputation(dedup_rows(df)), fills), drop)


def clean_records_keep_rows(raw: DataFrame, drop=("crash_date", "damage"), fills: dict | None = None) -> DataFrame:
    """Row-preserving form: date parts, parsed and imputed damage bounds; keeps every
    row, its identity and its original text."""
    df = impute(parsed_before_imputation(raw), fills if fills is not None else damage_fills(raw))
    return drop_if_present(df, drop)


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of the raw layer in ``data_dir`` (not written)."""
    raw = raw_reports(spark, data_dir).drop(*cs.LANDING_COLUMNS)
    return clean_records(raw).select(*cs.CLEAN_COLUMNS)


def keep_rows_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_reports(spark, data_dir)
    return clean_records_keep_rows(raw).select(*cs.LANDING_COLUMNS, *cs.CLEAN_COLUMNS)


def write_clean(spark: SparkSession, data_dir: str, folder: str, columns=cs.CLEAN_COLUMNS) -> DataFrame:
    """Write the clean layer, or some columns of it, under ``folder`` and return it read back."""
    path = f"{folder}/clean_accidents"
    with session_conf(spark, NARROW_ROW_SETTINGS):
        overwrite(clean_frame(spark, data_dir).select(*columns), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- jobs


def clean_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the clean table from the raw layer and return it."""
    return write_clean(spark, data_dir, run_dir(spark, "clean_crashes"))


def clean_crashes_keep_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the row-preserving clean table (every raw row kept) and return it."""
    target = f"{run_dir(spark, 'clean_crashes_keep_rows')}/accidents_clean"
    overwrite(keep_rows_frame(spark, data_dir), target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- reference SQL

# DuckDB SQL over the raw table ``crash_reports`` giving the same parse, fills,
# normalisation and de-duplication; used by the tests as an independent check.
# The character class is Unicode white space plus \x1c-\x1f.
_WS_SQL = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]"
EDGE_WS_SQL = f"'^{_WS_SQL}+|{_WS_SQL}+$'"

PARSED_DAMAGE_SQL = f"""
SELECT *,
  CASE WHEN damage IS NULL THEN NULL
       WHEN contains(dv, 'OVER') THEN 1500.0
       WHEN contains(dv, '$') AND contains(dv, '-') THEN
         CASE WHEN len(pieces) >= 2 AND list_bool_and(list_transform(pieces, lambda x: regexp_matches(x, '^\\s*[+-]?[0-9]+\\s*$')))
              THEN CAST(trim(pieces[1]) AS DOUBLE) END END AS damage_min,
  CASE WHEN damage IS NULL THEN NULL
       WHEN contains(dv, 'OVER') THEN NULL
       WHEN contains(dv, '$') AND contains(dv, '-') THEN
         CASE WHEN len(pieces) >= 2 AND list_bool_and(list_transform(pieces, lambda x: regexp_matches(x, '^\\s*[+-]?[0-9]+\\s*$')))
              THEN CAST(trim(pieces[2]) AS DOUBLE) END END AS damage_max
FROM (
  SELECT *, list_transform(string_split(dv, ' - '), lambda x: regexp_replace(x, '[$,]', '', 'g')) AS pieces
  FROM (SELECT *, upper(regexp_replace(damage, {EDGE_WS_SQL}, '', 'g')) AS dv FROM crash_reports)
)
"""

DAMAGE_FILL_VALUES_SQL = f"""
SELECT
  (SELECT damage_min FROM ({PARSED_DAMAGE_SQL}) WHERE damage_min IS NOT NULL
   GROUP BY damage_min ORDER BY count(*) DESC, damage_min LIMIT 1) AS mode_min,
  (SELECT median(damage_max) FROM ({PARSED_DAMAGE_SQL})) AS median_max
"""

CLEAN_ROWS_SQL = f"""
WITH parsed AS ({PARSED_DAMAGE_SQL}),
fills AS ({DAMAGE_FILL_VALUES_SQL}),
filled AS (
  SELECT crash_date, traffic_control_device,
    lower(regexp_replace(weather_condition, {EDGE_WS_SQL}, '', 'g')) AS weather_condition,
    lighting_condition, first_crash_type, trafficway_type, alignment, roadway_surface_cond, road_defect,
    crash_type, intersection_related_i, damage, prim_contributory_cause, num_units, most_severe_injury,
    injuries_total, injuries_fatal, injuries_incapacitating, injuries_non_incapacitating,
    injuries_reported_not_evident, injuries_no_indication, crash_hour, crash_day_of_week, crash_month,
    CAST(year(crash_date) AS INTEGER) AS crash_year, CAST(day(crash_date) AS INTEGER) AS crash_day_of_month,
    coalesce(damage_min, (SELECT mode_min FROM fills)) AS damage_min,
    coalesce(damage_max, (SELECT median_max FROM fills)) AS damage_max
  FROM parsed
),
deduped AS (SELECT DISTINCT * FROM filled)
SELECT traffic_control_device, weather_condition, lighting_condition, first_crash_type, trafficway_type,
  alignment, roadway_surface_cond, road_defect, crash_type, intersection_related_i, prim_contributory_cause,
  num_units, most_severe_injury, injuries_total, injuries_fatal, injuries_incapacitating,
  injuries_non_incapacitating, injuries_reported_not_evident, injuries_no_indication, crash_hour,
  crash_day_of_week, crash_month, crash_year, crash_day_of_month, damage_min, damage_max
FROM deduped
"""

CLEAN_ROWS_KEEP_ROWS_SQL = f"""
WITH parsed AS ({PARSED_DAMAGE_SQL}),
fills AS ({DAMAGE_FILL_VALUES_SQL})
SELECT source_file, line_no, traffic_control_device, weather_condition, lighting_condition, first_crash_type,
  trafficway_type, alignment, roadway_surface_cond, road_defect, crash_type, intersection_related_i,
  prim_contributory_cause, num_units, most_severe_injury, injuries_total, injuries_fatal, injuries_incapacitating,
  injuries_non_incapacitating, injuries_reported_not_evident, injuries_no_indication, crash_hour,
  crash_day_of_week, crash_month, CAST(year(crash_date) AS INTEGER) AS crash_year,
  CAST(day(crash_date) AS INTEGER) AS crash_day_of_month,
  coalesce(damage_min, (SELECT mode_min FROM fills)) AS damage_min,
  coalesce(damage_max, (SELECT median_max FROM fills)) AS damage_max
FROM parsed
"""
