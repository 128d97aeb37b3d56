"""Hand-offs and scheduled runs: JSON export of the clean layer, the clean table
partitioned by year, and the daily chain from CSV guard to star load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.cleaning import dedup_rows
from starling.operators.star import additions, all_members, build_fact, load_star as load_into
from starling.plans import crash_schema as cs
from starling.plans.clean import CLEAN_ROWS_SQL, clean_frame, clean_records
from starling.plans.ingest import load_raw_if_empty, raw_from_lines
from starling.plans.inputs import csv_lines, raw_reports_path
from starling.plans.star_load import LOAD_STAR_INCREMENTAL_SQL, STAR, ensure_star_tables, seed_previous_dimensions
from starling.session import NARROW_ROW_SETTINGS, run_dir, session_conf
from starling.sources.json_records import read_json_records, write_json_records
from starling.sources.stored_tables import StoredTables
from starling.sources.tables import overwrite, overwrite_partitions, table_path


def export_clean_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean rows as JSON records to a folder and read them back typed."""
    path = f"{run_dir(spark, 'export_clean_json')}/clean_accidents.json"
    write_json_records(clean_frame(spark, data_dir), path)
    return read_json_records(spark, path, cs.CLEAN_SCHEMA)


def write_clean_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table partitioned by crash year, replacing only the years
    present in the new rows; returns rows per partition, read back."""
    path = f"{run_dir(spark, 'write_clean_partitioned')}/clean_accidents"
    clean = clean_frame(spark, data_dir)
    # Rows of a year go to few writers; adaptive execution splits a very large year by size.
    overwrite_partitions(clean.hint("rebalance", "crash_year"), path, ["crash_year"])
    written = clean.select("crash_year").distinct()
    back = spark.read.parquet(path).groupBy("crash_year").agg(F.count(F.lit(1)).alias("rows"))
    return back.join(written, back["crash_year"].eqNullSafe(written["crash_year"]), "left_semi").select(
        F.col("crash_year").cast("int"), "rows")


def run_daily_chain(spark: SparkSession, data_dir: str, raw_target: str, base: str) -> list:
    """The daily chain: CSV landing guarded by the raw table, clean table
    overwrite, star tables ensured, incremental star load. Returns
    (table, rows) after the run."""
    action, raw_rows = load_raw_if_empty(spark, raw_target, lambda: raw_from_lines(csv_lines(spark, data_dir)))
    raw = spark.read.parquet(raw_target)
    clean_path = f"{base}/clean/clean_accidents"
    with session_conf(spark, NARROW_ROW_SETTINGS):
        overwrite(_clean_from(raw), clean_path)
    clean = spark.read.parquet(clean_path)
    model = f"{base}/model"
    ensure_star_tables(spark, model)
    counts = load_into(spark, clean, model, STAR).collect()
    return ([("raw", raw_rows), ("clean", clean.count())] + [(r["table"], r["rows"]) for r in counts])


def _clean_from(raw: DataFrame) -> DataFrame:
    return clean_records(raw.drop(*cs.LANDING_COLUMNS)).select(*cs.CLEAN_COLUMNS)


def run_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily run against the given raw table and the earlier load's dimensions."""
    base = run_dir(spark, "run_daily")
    seed_previous_dimensions(spark, data_dir, f"{base}/model")
    rows = run_daily_chain(spark, data_dir, raw_reports_path(data_dir), base)
    return spark.createDataFrame(rows, "table string, rows bigint")


def refresh_tables(tables: StoredTables, lines: DataFrame) -> list:
    """Bring delivered CSV lines through the stored raw, clean and star tables in one commit.

    ``tables`` holds ``raw``, ``clean`` and the star. Lines that raw already has change nothing, dimension members keep
    their ids, and a run that fails leaves all tables as they were. Returns (table, rows before, rows after)."""
    with session_conf(tables.spark, NARROW_ROW_SETTINGS):
        return _refreshed(tables, lines)


def _refreshed(tables: StoredTables, lines: DataFrame) -> list:
    names = ["raw", "clean", *STAR.tables]
    before = {name: tables.read(name).count() for name in names}
    raw = tables.read("raw")
    after = {"raw": tables.stage("raw", dedup_rows(raw.unionByName(raw_from_lines(lines)), cs.LANDING_COLUMNS, like=raw))}
    after["clean"] = clean = tables.stage("clean", _clean_from(after["raw"]))
    members = all_members(clean, STAR)
    for d in STAR.dimensions:
        current = tables.read(d.name)
        after[d.name] = tables.stage(d.name, current.unionByName(additions(members[d.name], current, d)))
    after[STAR.fact] = tables.stage(STAR.fact, build_fact(clean, after, STAR))
    rows = [(name, before[name], after[name].count()) for name in names]
    tables.commit()
    return rows


def stored_history(spark: SparkSession, data_dir: str, root: str) -> StoredTables:
    """The tables as the last load left them: the landed raw table, its clean form and the star of an earlier load.
    Tables that exist are taken where they lie."""
    tables = StoredTables(spark, root)
    tables.adopt("raw", raw_reports_path(data_dir))
    with session_conf(spark, NARROW_ROW_SETTINGS):
        tables.stage("clean", clean_frame(spark, data_dir))
    for name in STAR.tables:
        tables.adopt(name, table_path(data_dir, f"prev_{name}"))
    tables.commit()
    return tables


def refresh_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the newly delivered lines through raw, clean and star, and report each table's size before and after."""
    tables = stored_history(spark, data_dir, run_dir(spark, "refresh_from_deliveries"))
    return spark.createDataFrame(refresh_tables(tables, csv_lines(spark, data_dir)), "table string, rows_before bigint, rows_after bigint")


# ---------------------------------------------------------------- reference SQL


EXPORTED_CLEAN_ROWS_SQL = CLEAN_ROWS_SQL

CLEAN_ROWS_PER_YEAR_SQL = f"""
SELECT crash_year, count(*) AS rows FROM ({CLEAN_ROWS_SQL}) GROUP BY crash_year"""

DAILY_RUN_COUNTS_SQL = f"""
SELECT 'raw' AS "table", count(*) AS rows FROM crash_reports
UNION ALL SELECT 'clean', count(*) FROM ({CLEAN_ROWS_SQL})
UNION ALL SELECT "table", rows FROM ({LOAD_STAR_INCREMENTAL_SQL})"""
