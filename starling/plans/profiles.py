"""Profiles of the raw layer, the deliveries and the parsing steps - the
numbers behind the exploratory tables and charts of a crash-records team."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import normalize_text
from starling.operators import profiling as prof
from starling.operators import sketches
from starling.plans import crash_schema as cs
from starling.plans.clean import CLEAN_ROWS_SQL, EDGE_WS_SQL, PARSED_DAMAGE_SQL
from starling.plans.clean import clean_frame, clean_records_keep_rows, damage_bands, damage_fills, parse_damage, parsed_before_imputation
from starling.plans.inputs import csv_lines, previous_dimension, raw_reports
from starling.plans.ingest import N_FIELDS, field
from starling.functions.dates import is_source_format, parse_timestamp_lenient
from starling.functions.numbers import decimal_text_to_double, whole_number_to_long
from starling.sources.csv_lines import parse_lines

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and cells of every input table."""
    tables = {"crash_reports": raw_reports(spark, data_dir), "crash_csv_lines": csv_lines(spark, data_dir)}
    for d in cs.CRASH_STAR.dimensions:
        tables[f"prev_{d.name}"] = previous_dimension(spark, data_dir, d.name)
    return prof.table_shape(tables)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of each raw column."""
    return prof.schema_profile(raw_reports(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) per raw column."""
    return prof.null_counts(raw_reports(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the numeric raw columns."""
    return prof.describe_numeric(raw_reports(spark, data_dir), cs.NUMERIC_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per text and numeric raw column."""
    return prof.distinct_counts(raw_reports(spark, data_dir), cs.PROFILED_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and rank of every value of every text and numeric raw column."""
    return prof.value_counts(raw_reports(spark, data_dir), cs.PROFILED_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric raw columns."""
    return prof.correlation_matrix(raw_reports(spark, data_dir), cs.NUMERIC_COLUMNS)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per numeric raw column."""
    return prof.boxplot_stats(raw_reports(spark, data_dir), cs.NUMERIC_COLUMNS)


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlying values per numeric raw column with their frequencies."""
    return prof.boxplot_outliers(raw_reports(spark, data_dir), cs.NUMERIC_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten raw lines in (source_file, line_no) order, each line once."""
    return prof.preview_distinct(raw_reports(spark, data_dir), ["source_file", "line_no"], 10)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated whole rows and crash records in the raw layer, and identical
    rows left in the clean layer."""
    raw = raw_reports(spark, data_dir)
    return prof.single_row(
        prof.duplicate_rows(raw).withColumnRenamed("repeated", "repeated_rows"),
        prof.duplicate_rows(raw, cs.SOURCE_COLUMNS).withColumnRenamed("repeated", "repeated_records"),
        prof.duplicate_rows(clean_frame(spark, data_dir)).withColumnRenamed("repeated", "repeated_clean_rows"),
    )


def _damage_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_damage(raw_reports(spark, data_dir).select("damage"))


def damage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of the parsed damage bounds before imputation."""
    return prof.histogram_bins(_damage_bounds(spark, data_dir), ["damage_min", "damage_max"], 30)


def damage_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves of the parsed damage bounds before imputation."""
    return prof.kde(_damage_bounds(spark, data_dir), ["damage_min", "damage_max"], 200, 30)


def damage_label_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw damage label with its frequency and parsed bounds."""
    return damage_bands(raw_reports(spark, data_dir))


def weather_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw weather spelling with its normalised form and frequency."""
    raw = raw_reports(spark, data_dir).where(F.col("weather_condition").isNotNull())
    counted = raw.groupBy(F.col("weather_condition").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw", normalize_text("raw").alias("normalized"), "rows")


def damage_imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The damage fill values and how many rows each fills."""
    raw = raw_reports(spark, data_dir).select("damage")
    values = damage_fills(raw)
    filled = parse_damage(raw).agg(F.count_if(F.col("damage_min").isNull()).alias("filled_min"),
                        F.count_if(F.col("damage_max").isNull()).alias("filled_max"))
    return filled.select(F.lit(values["damage_min"]).cast("double").alias("mode_min"),
                         F.lit(values["damage_max"]).cast("double").alias("median_max"),
                         F.col("filled_min").cast("bigint"), F.col("filled_max").cast("bigint"))


def null_counts_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the row-preserving clean table before and after
    the damage imputation."""
    raw = raw_reports(spark, data_dir)
    before = parsed_before_imputation(raw).select(*cs.CLEAN_COLUMNS)
    after = clean_records_keep_rows(raw).select(*cs.CLEAN_COLUMNS)
    b = prof.null_counts(before).withColumnRenamed("nulls", "nulls_before")
    a = prof.null_counts(after).withColumnRenamed("nulls", "nulls_after")
    return b.join(a, "column").select("column", "nulls_before", "nulls_after")


def label_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text values longer than the typed table's declared lengths."""
    raw = raw_reports(spark, data_dir)
    text = [c for c in cs.SOURCE_COLUMNS if c in cs.TEXT_COLUMNS]
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.length(c).alias("len"), F.lit(cs.declared_length(c)).alias("limit"))
        for c in text])).alias("kv")).select("kv.*").where(F.col("len") > F.col("limit"))
    return stacked.groupBy("column").agg(F.count(F.lit(1)).alias("rows"), F.max("len").cast("int").alias("max_length"))


def crash_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last crash time in the raw layer and in the newer deliveries."""
    raw = raw_reports(spark, data_dir).agg(F.min("crash_date").alias("raw_first"), F.max("crash_date").alias("raw_last"))
    parsed = parse_lines(csv_lines(spark, data_dir)).where(F.col("n_fields") == N_FIELDS)
    lenient = parsed.select(parse_timestamp_lenient(field("crash_date")).alias("d"))
    csv = lenient.agg(F.min("d").alias("csv_first"), F.max("d").alias("csv_last"))
    return prof.single_row(raw, csv).select("raw_first", "raw_last", "csv_first", "csv_last")


def parse_crash_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered record line: the date text, its lenient parse and whether
    the strict source format accepts it."""
    parsed = parse_lines(csv_lines(spark, data_dir)).where(F.col("n_fields") == N_FIELDS)
    text = field("crash_date")
    return parsed.select("source_file", "line_no", text.alias("crash_date_text"),
                         parse_timestamp_lenient(text).alias("lenient"), is_source_format(text).alias("strict_ok"))


def coerce_count_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered injury-count fields that are not plain digits, with their
    lenient (double) and strict (whole number) readings."""
    parsed = parse_lines(csv_lines(spark, data_dir)).where(F.col("n_fields") == N_FIELDS)
    stacked = parsed.select("source_file", "line_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), field(c).alias("text")) for c in cs.INJURY_COLUMNS])).alias("kv"))
    odd = stacked.select("source_file", "line_no", "kv.*").where(
        F.col("text").isNotNull() & ~F.col("text").rlike(r"^[0-9]+\z"))
    d = decimal_text_to_double(F.col("text"))
    return odd.select("source_file", "line_no", "column", "text", d.alias("as_double"),
                      whole_number_to_long(d).alias("as_int"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts per text and numeric raw column."""
    return sketches.approx_distinct_counts(raw_reports(spark, data_dir), cs.PROFILED_COLUMNS)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles of the numeric raw columns."""
    return sketches.approx_quantiles(raw_reports(spark, data_dir), cs.NUMERIC_COLUMNS, QUANTILE_PROBS)


def approx_top_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based ten most frequent contributory causes."""
    return sketches.approx_top_values(raw_reports(spark, data_dir), "prim_contributory_cause", 10)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables stating what each profile returns; the
# tests compare the profiles with it. Per-column statements are generated from
# the column lists and joined with UNION ALL.


_RAW_TYPES = {c: ("timestamp_ntz" if c == "crash_date" else "double" if c in cs.INJURY_COLUMNS
                  else "int" if c in cs.INT_COLUMNS else "string") for c in cs.SOURCE_COLUMNS}
_RAW_TYPES.update({"source_file": "string", "line_no": "bigint"})
_SHAPES = {"crash_reports": 26, "crash_csv_lines": 3, "prev_dim_lesion": 2, "prev_dim_causa": 2,
           "prev_dim_trafico": 4, "prev_dim_clima": 4, "prev_dim_tiempo": 5}


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if _RAW_TYPES[c] == "double" else f"{c} IS NULL"


TABLE_SHAPE_SQL = _union(
    f"SELECT '{t}' AS \"table\", count(*) AS rows, CAST({n} AS INTEGER) AS columns, count(*) * {n} AS cells FROM {t}"
    for t, n in _SHAPES.items())

SCHEMA_PROFILE_SQL = _union(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS \"column\", '{_RAW_TYPES[c]}' AS type, "
    f"count({c}) AS non_null FROM crash_reports" for i, c in enumerate(cs.RAW_COLUMNS))

NULL_COUNTS_SQL = _union(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_missing_sql(c)}) AS nulls FROM crash_reports"
    for c in cs.RAW_COLUMNS)

DESCRIBE_NUMERIC_SQL = _union(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM crash_reports"
    for c in cs.NUMERIC_COLUMNS)

DISTINCT_COUNTS_SQL = _union(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS \"distinct\" FROM crash_reports" for c in cs.PROFILED_COLUMNS)

VALUE_COUNTS_SQL = f"""
SELECT "column", value, count, CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS INTEGER) AS rank
FROM ({_union(f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS count FROM crash_reports "
              f"WHERE {c} IS NOT NULL GROUP BY 2" for c in cs.PROFILED_COLUMNS)})"""


def _corr_sql(a: str, b: str) -> str:
    n = f"regr_count({a}, {b})"
    if a == b:
        r = f"CASE WHEN {n} >= 2 AND regr_sxx({a}, {b}) > 0 THEN 1.0 END"
    else:
        r = (f"CASE WHEN {n} >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
             f"THEN greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END")
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, {n} AS n, CAST({r} AS DOUBLE) AS r FROM crash_reports"


CORRELATION_MATRIX_SQL = _union(_corr_sql(a, b) for a in cs.NUMERIC_COLUMNS for b in cs.NUMERIC_COLUMNS)


def _box_sql(c: str) -> str:
    return f"""SELECT '{c}' AS "column", q1, median, q3, iqr, lower_fence, upper_fence, lower_whisker, upper_whisker,
  (SELECT count(*) FROM crash_reports WHERE {c} < lower_whisker OR {c} > upper_whisker) AS outliers
FROM (SELECT *, least(q1, (SELECT min({c}) FROM crash_reports WHERE {c} >= lower_fence)) AS lower_whisker,
             greatest(q3, (SELECT max({c}) FROM crash_reports WHERE {c} <= upper_fence)) AS upper_whisker
      FROM (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
            FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
                         quantile_cont({c}, 0.75) AS q3 FROM crash_reports WHERE {c} IS NOT NULL)
            WHERE q1 IS NOT NULL))"""


BOXPLOT_STATS_SQL = _union(_box_sql(c) for c in cs.NUMERIC_COLUMNS)

BOXPLOT_OUTLIERS_SQL = f"""
WITH box AS ({BOXPLOT_STATS_SQL})
{_union(f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value, count(*) AS rows FROM crash_reports, box "
        f"WHERE box.\"column\" = '{c}' AND ({c} < lower_whisker OR {c} > upper_whisker) GROUP BY 2"
        for c in cs.NUMERIC_COLUMNS)}"""

PREVIEW_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM crash_reports)
WHERE rn = 1 ORDER BY source_file, line_no LIMIT 10"""

DUPLICATE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM crash_reports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_reports)) AS repeated_rows,
       (SELECT count(*) FROM crash_reports) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cs.SOURCE_COLUMNS)}
                                                                     FROM crash_reports)) AS repeated_records,
       (SELECT count(*) FROM ({CLEAN_ROWS_SQL})) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({CLEAN_ROWS_SQL})))
         AS repeated_clean_rows"""

DAMAGE_LABEL_RANGES_SQL = f"""
SELECT damage, count(*) AS rows, any_value(damage_min) AS damage_min, any_value(damage_max) AS damage_max
FROM ({PARSED_DAMAGE_SQL}) GROUP BY damage"""

WEATHER_NORMALIZATION_SQL = f"""
SELECT weather_condition AS raw, lower(regexp_replace(weather_condition, {EDGE_WS_SQL}, '', 'g')) AS normalized,
       count(*) AS rows
FROM crash_reports WHERE weather_condition IS NOT NULL GROUP BY weather_condition"""

DAMAGE_IMPUTATION_VALUES_SQL = f"""
SELECT
  (SELECT damage_min FROM ({PARSED_DAMAGE_SQL}) WHERE damage_min IS NOT NULL
   GROUP BY damage_min ORDER BY count(*) DESC, damage_min LIMIT 1) AS mode_min,
  (SELECT median(damage_max) FROM ({PARSED_DAMAGE_SQL})) AS median_max,
  (SELECT count(*) FILTER (WHERE damage_min IS NULL) FROM ({PARSED_DAMAGE_SQL})) AS filled_min,
  (SELECT count(*) FILTER (WHERE damage_max IS NULL) FROM ({PARSED_DAMAGE_SQL})) AS filled_max"""


def _bins_sql(c: str) -> str:
    return f"""SELECT '{c}' AS "column", CAST(b.k AS INTEGER) AS bin,
  r.lo + (b.k - 1) * r.w AS lower, CASE WHEN b.k = 30 THEN r.hi ELSE r.lo + b.k * r.w END AS upper,
  (SELECT count(*) FROM parsed p WHERE p.{c} IS NOT NULL
     AND p.{c} >= r.lo + (b.k - 1) * r.w
     AND (p.{c} < r.lo + b.k * r.w OR (b.k = 30 AND p.{c} <= r.hi))) AS count
FROM (SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo,
             CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi,
             (CASE WHEN min({c}) = max({c}) THEN 1.0 ELSE max({c}) - min({c}) END) / 30 AS w
      FROM parsed WHERE {c} IS NOT NULL) r, range(1, 31) b(k)
WHERE r.lo IS NOT NULL"""


DAMAGE_HISTOGRAM_SQL = f"""WITH parsed AS ({PARSED_DAMAGE_SQL})
{_union(_bins_sql(c) for c in ("damage_min", "damage_max"))}"""


def _kde_sql(c: str) -> str:
    return f"""SELECT '{c}' AS "column", CAST(g.i + 1 AS INTEGER) AS point, g.x,
  sum(exp(-(((g.x - p.{c}) / s.h) ^ 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density,
  sum(exp(-(((g.x - p.{c}) / s.h) ^ 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) * s.n * (s.hi - s.lo) / 30 AS scaled
FROM (SELECT count({c}) AS n, min({c}) AS lo, max({c}) AS hi,
             stddev_samp({c}) * pow(count({c}), -0.2) AS h FROM parsed) s,
     (SELECT i, CASE WHEN i = 199 THEN (SELECT max({c}) FROM parsed)
                     ELSE (SELECT min({c}) FROM parsed) + i * ((SELECT max({c}) - min({c}) FROM parsed) / 199) END AS x
      FROM range(0, 200) t(i)) g,
     parsed p
WHERE p.{c} IS NOT NULL AND s.n >= 2 AND s.h > 0
GROUP BY g.i, g.x, s.n, s.h, s.hi, s.lo"""


DAMAGE_KDE_SQL = f"""WITH parsed AS ({PARSED_DAMAGE_SQL})
{_union(_kde_sql(c) for c in ("damage_min", "damage_max"))}"""

LABEL_LENGTH_VIOLATIONS_SQL = f"""
SELECT * FROM ({_union(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE length({c}) > {cs.declared_length(c)}) AS rows, "
    f"CAST(max(length({c})) FILTER (WHERE length({c}) > {cs.declared_length(c)}) AS INTEGER) AS max_length "
    f"FROM crash_reports" for c in cs.SOURCE_COLUMNS if c in cs.TEXT_COLUMNS)}) WHERE rows > 0"""

_KEEP_ROWS_PARSED_SQL = f"""
SELECT *, CAST(year(crash_date) AS INTEGER) AS crash_year, CAST(day(crash_date) AS INTEGER) AS crash_day_of_month
FROM ({PARSED_DAMAGE_SQL})"""

NULL_COUNTS_BEFORE_AFTER_SQL = f"""
WITH parsed AS ({_KEEP_ROWS_PARSED_SQL}),
fills AS (SELECT (SELECT damage_min FROM parsed WHERE damage_min IS NOT NULL GROUP BY damage_min
                  ORDER BY count(*) DESC, damage_min LIMIT 1) AS mode_min,
                 (SELECT median(damage_max) FROM parsed) AS median_max)
{_union(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls_before, "
    + (f"count(*) FILTER (WHERE coalesce({c}, (SELECT {'mode_min' if c == 'damage_min' else 'median_max'} FROM fills)) IS NULL)"
       if c in ("damage_min", "damage_max") else f"count(*) FILTER (WHERE {c} IS NULL)")
    + " AS nulls_after FROM parsed" for c in cs.CLEAN_COLUMNS)}"""
