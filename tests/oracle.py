"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("crash_reports", "crash_csv_lines", "prev_dim_lesion", "prev_dim_causa", "prev_dim_trafico",
          "prev_dim_clima", "prev_dim_tiempo", "prev_hechos_accidentes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, limit: int = 10):
    a, b = Counter(spark_rows), Counter(sql_rows)
    if a != b:
        only_a = list((a - b).items())[:limit]
        only_b = list((b - a).items())[:limit]
        raise AssertionError(f"rows differ: spark {len(spark_rows)} vs sql {len(sql_rows)}\n"
                             f"only in spark: {only_a}\nonly in sql: {only_b}")
