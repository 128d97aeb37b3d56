"""Exact order statistics from distributed histograms.

A column's values are reduced to a histogram (value, count) with a map-side
combine, so repeated values - however hot - cost one record each. For exact
quantiles the range of values that holds a rank is narrowed until it is small
enough to sort in one task. Nothing table-sized reaches the driver or a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import ensure_checkpoint_dir

# No task sorts more different values than this for an exact quantile.
MOST_SORTED = 200_000
# Parts that a larger range of values is cut into.
CUTS = 64


def long_format(df: DataFrame, columns, value_type: str = "double") -> DataFrame:
    """(column, value) rows for the listed columns, nulls and NaN removed."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in columns
    ])).alias("__kv")).select("__kv.column", "__kv.value")
    keep = F.col("value").isNotNull()
    if value_type in ("double", "float"):
        keep = keep & ~F.isnan("value")
    return stacked.where(keep)


def histogram(df: DataFrame, columns, value_type: str = "double") -> DataFrame:
    """(column, value, count) for every distinct non-null value."""
    return long_format(df, columns, value_type).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def shared_histogram(df: DataFrame, columns, value_type: str = "double") -> DataFrame:
    """``histogram`` written once to the shared checkpoint folder, for profiles
    that read it several times; its size is the number of distinct values."""
    ensure_checkpoint_dir(df.sparkSession)
    return histogram(df, columns, value_type).checkpoint(eager=True)


def exact_quantiles(df: DataFrame, columns, probs, value_type: str = "double", hist: DataFrame | None = None,
                    most_sorted: int = MOST_SORTED) -> DataFrame:
    """Quantiles by linear interpolation: for n sorted non-null values the
    p-quantile sits at position (n-1)p, between the values at the two
    neighbouring ranks. Returns (column, p, value); no rows for a column
    without values. ``hist`` may pass a ``shared_histogram`` of ``df`` already built."""
    columns = list(columns)
    hist = hist if hist is not None else shared_histogram(df, columns, value_type)
    totals = {r["column"]: r["n"] for r in hist.groupBy("column").agg(F.sum("count").alias("n")).collect()}
    positions = {(c, float(p)): (totals[c] - 1) * p for c in columns if c in totals for p in probs}
    found = values_at(hist, {(c, rank) for (c, _), x in positions.items() for rank in (math.floor(x), math.ceil(x))}, most_sorted)
    rows = []
    for (c, p), x in positions.items():
        low, high = found[c, math.floor(x)], found[c, math.ceil(x)]
        rows.append((c, p, float(low if low == high else low + (x - math.floor(x)) * (high - low))))
    return df.sparkSession.createDataFrame(rows, "column string, p double, value double")


def values_at(hist: DataFrame, ranks: set, most_sorted: int = MOST_SORTED) -> dict:
    """``{(column, rank): value}``: the values at the given ranks, from 0, of the sorted values that
    ``hist`` (column, value, count) stands for.

    Each rank starts with the range of all values of its column. While that range holds more than
    ``most_sorted`` different values, sketch quantiles cut it into ``CUTS`` parts, exact counts
    tell which part holds the rank, and the search goes on there. Then the range is small enough for
    one task to sort. Only borders and counts of the wanted ranges reach the driver."""
    spark = hist.sparkSession
    open_ranges = {(column, rank): (-math.inf, math.inf, rank) for column, rank in ranks}
    found = {}
    while open_ranges:
        wanted = sorted({(column, low, high) for (column, _), (low, high, _) in open_ranges.items()})
        ranges = F.broadcast(spark.createDataFrame(wanted, "column string, low double, high double"))
        # The lowest range takes in its lower end, so that an infinite value is found too.
        inside = hist.join(ranges, "column").where(((F.col("value") > F.col("low")) | (F.col("low") == -math.inf)) & (F.col("value") <= F.col("high")))
        sizes = {tuple(r)[:3]: r for r in inside.groupBy("column", "low", "high").agg(
            F.count(F.lit(1)).alias("values"), F.percentile_approx("value", [i / CUTS for i in range(1, CUTS)], 10 * CUTS).alias("borders")).collect()}
        small = [w for w in wanted if sizes[w]["values"] <= most_sorted]
        targets = [(c, low, high, rank, inner) for (c, rank), (low, high, inner) in open_ranges.items() if (c, low, high) in small]
        if targets:
            upto = F.sum("count").over(Window.partitionBy("column", "low", "high").orderBy("value"))
            chosen = inside.join(F.broadcast(spark.createDataFrame(small, "column string, low double, high double")), ["column", "low", "high"], "left_semi").withColumn("upto", upto)
            at = F.broadcast(spark.createDataFrame(targets, "column string, low double, high double, rank bigint, inner bigint"))
            for r in chosen.join(at, ["column", "low", "high"]).where("inner < upto and inner >= upto - count").collect():
                found[r["column"], r["rank"]] = r["value"]
                del open_ranges[r["column"], r["rank"]]
        if not open_ranges:
            break
        cuts = [(*w, sorted(set(sizes[w]["borders"]) | {w[2]})) for w in wanted if w not in small]
        parts = inside.join(F.broadcast(spark.createDataFrame(cuts, "column string, low double, high double, borders array<double>")), ["column", "low", "high"])
        part = F.size(F.filter("borders", lambda border: border < F.col("value")))
        counts = {(r["column"], r["low"], r["high"], r["part"]): r["n"] for r in parts.groupBy("column", "low", "high", part.alias("part")).agg(F.sum("count").alias("n")).collect()}
        borders = {tuple(c[:3]): c[3] for c in cuts}
        for key, (low, high, inner) in open_ranges.items():
            edges = borders[key[0], low, high]
            for i, border in enumerate(edges):
                n = counts.get((key[0], low, high, i), 0)
                if inner < n:
                    open_ranges[key] = (edges[i - 1] if i else low, border, inner)
                    break
                inner -= n
    return found


def modes(df: DataFrame, columns, value_type: str = "double") -> DataFrame:
    """(column, value, count): each column's most frequent non-null value,
    the lowest value among ties."""
    return modes_from_histogram(histogram(df, columns, value_type))


def modes_from_histogram(hist: DataFrame) -> DataFrame:
    """``modes`` over a histogram (column, value, count)."""
    return hist.groupBy("column").agg(
        F.min_by(F.struct("count", "value"), F.struct(-F.col("count"), F.col("value"))).alias("m")
    ).select("column", F.col("m.value").alias("value"), F.col("m.count").alias("count"))
