"""Cleaning operators: projections by name or type, guards, imputation and
de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.operators.packing import Packing
from starling.operators.quantiles import exact_quantiles, modes_from_histogram, shared_histogram


class EmptyInputError(ValueError):
    """Raised when a step that must not run on an empty table receives one."""


def drop_if_present(df: DataFrame, columns) -> DataFrame:
    """Drop the listed columns, ignoring those the table lacks."""
    return df.drop(*[c for c in columns if c in df.columns])


def select_by_type(df: DataFrame, kinds=("numeric",), exclude=()) -> DataFrame:
    """Keep columns whose type is one of ``kinds`` ("numeric", "text")."""
    def wanted(dt: T.DataType) -> bool:
        return (("numeric" in kinds and isinstance(dt, T.NumericType))
                or ("text" in kinds and isinstance(dt, T.StringType)))
    return df.select(*[f.name for f in df.schema.fields if wanted(f.dataType) and f.name not in exclude])


def require_non_empty(df: DataFrame, what: str = "input") -> DataFrame:
    """Raise before any write when ``df`` has no rows; reads at most one row."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df


def fill_values(df: DataFrame, strategies: dict, hist: DataFrame | None = None) -> dict:
    """Compute imputation values: ``{"col": "mode" | "median"}`` -> ``{"col": value}``.

    Statistics ignore nulls and NaN and count every row, repeats included. The
    mode is the most frequent value, the lowest among ties; the median is the
    mean of the two middle values for an even count. A column with no values
    gives None. Only the scalar results reach the driver. ``hist`` may pass the
    columns' histogram (column, value, count)."""
    if not strategies:
        return {}
    hist = hist if hist is not None else shared_histogram(df, list(strategies))
    chosen = {kind: [c for c, s in strategies.items() if s == kind] for kind in ("mode", "median")}
    found = modes_from_histogram(hist.where(F.col("column").isin(chosen["mode"]))).select("column", "value")
    if chosen["median"]:
        found = found.unionByName(exact_quantiles(df, chosen["median"], [0.5], hist=hist).select("column", "value"))
    return dict.fromkeys(strategies) | {r["column"]: r["value"] for r in found.collect()}


def impute(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls (and NaN) in each listed column by its value; a None value
    leaves the column unchanged. Values keep the column's own type."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        v = values.get(f.name) if f.name in values else None
        if f.name in values and v is not None:
            missing = c.isNull()
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                missing = missing | F.isnan(c)
            c = F.when(missing, F.lit(v).cast(f.dataType)).otherwise(c)
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def impute_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in ``column`` with its most frequent value (lowest on ties)."""
    return impute(df, fill_values(df, {column: "mode"}))


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in ``column`` with its exact, interpolated median."""
    return impute(df, fill_values(df, {column: "median"}))


def one_per_key(df: DataFrame, keys) -> DataFrame:
    """Keep one row of each group of rows equal in ``keys`` (null equals null). Rows are dealt out by key first and
    sorted only then: few are copies, so sorting each part of the input before would just spill."""
    return df.repartition(*keys).dropDuplicates(list(keys))


def dedup_rows(df: DataFrame, keys=(), like: DataFrame | None = None) -> DataFrame:
    """Keep one row of each group of rows equal in every column, or in ``keys`` if given (null equals null). Rows are packed
    while they are compared, so wide tables move few bytes. This reads ``df`` twice, or once if ``like``
    is a table that mostly has the same frequent values."""
    packing = Packing(df if like is None else like, plain=keys)
    packed = packing.pack(df)
    return packing.unpack(one_per_key(packed, keys) if keys else packed.dropDuplicates())
