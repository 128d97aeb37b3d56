"""Whole-table profiles: shape, schema, missing values, summary statistics,
frequencies, correlations, box plots, histograms and density curves.

Every profile covers all requested columns in one or two scans: wide
aggregates are computed in a single ``agg`` and reshaped with ``explode``;
order statistics and frequencies come from a per-column histogram built with a
map-side combine. Only per-column results - never table-sized data - reach a
single task or the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.numbers import nan_to_null
from starling.operators.quantiles import exact_quantiles, histogram, shared_histogram
from starling.operators.ranking import rank_by_count


def single_row(*dfs: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct column names into one row."""
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return u.agg(*[F.first(c, ignorenulls=True).alias(c) for c in u.columns])


def unpivot_row(df: DataFrame, names, key: str = "column", value: str = "value") -> DataFrame:
    """Turn a one-row frame with one column per name into (key, value) rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(key), F.col(n).alias(value)) for n in names])).alias("__r")).select("__r.*")


def table_shape(tables: dict) -> DataFrame:
    """(table, rows, columns, cells) for each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns"),
        (F.col("rows") * len(df.columns)).alias("cells")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def missing(c: str, dt: T.DataType) -> Column:
    """Null, or NaN for floating-point columns."""
    m = F.col(c).isNull()
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        m = m | F.isnan(c)
    return m


def schema_profile(df: DataFrame) -> DataFrame:
    """(position, column, type, non_null) for every column, in table order."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"__{i}") for i, f in enumerate(fields)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.col(f"__{i}").alias("non_null"))
        for i, f in enumerate(fields)])).alias("r")).select("r.*")


def null_counts(df: DataFrame, columns=None) -> DataFrame:
    """(column, nulls): rows where the column is null (or NaN), zero included."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    columns = list(columns or df.columns)
    agg = df.agg(*[F.count_if(missing(c, dtypes[c])).alias(f"__{i}") for i, c in enumerate(columns)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"__{i}").cast("bigint").alias("nulls"))
        for i, c in enumerate(columns)])).alias("r")).select("r.*")


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """(column, count, mean, std, min, q25, q50, q75, max) over non-null values (NaN counts as null);
    std is the sample deviation; quartiles interpolate linearly."""
    columns = list(columns)
    numbers = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    moments = df.agg(*[e for i, x in enumerate(numbers.values()) for e in (
        F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
        F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"))])
    long = moments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(columns)])).alias("r")).select("r.*")
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75], hist=shared_histogram(df, columns))
    qw = q.groupBy("column").agg(*[F.first(F.when(F.col("p") == p, F.col("value")), ignorenulls=True).alias(n)
                                   for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return long.join(qw, "column", "left").select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def value_text(c: str, dt: T.DataType) -> Column:
    """A value as text: text unchanged, integers in decimal, doubles in decimal with a
    fraction digit and without an exponent; negative zero is zero."""
    if not isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.col(c).cast("string")
    number = F.col(c).cast("double") + F.lit(0.0)
    plain = number.cast("string")
    # Doubles of up to 18 whole digits; sixteen fraction digits hold all of the larger ones.
    decimal = F.regexp_replace(number.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+\z", "$1")
    return F.when(plain.contains("E"), F.coalesce(decimal, plain)).otherwise(plain)


def value_histogram(df: DataFrame, columns) -> DataFrame:
    """(column, value, count) per distinct non-null value, value as text."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), value_text(c, dtypes[c]).alias("value")) for c in columns
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def value_counts(df: DataFrame, columns) -> DataFrame:
    """(column, value, count, rank): rank 1 is the most frequent value; ties in
    value-text order."""
    return rank_by_count(value_histogram(df, columns), "count", [F.col("value").asc()], partition_cols=["column"])


def distinct_counts(df: DataFrame, columns) -> DataFrame:
    """(column, distinct): exact distinct non-null values per column (text exact,
    numbers by value)."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 ((F.col(c).cast("double") + F.lit(0.0)).cast("string") if isinstance(dtypes[c], T.NumericType)
                  else F.col(c)).alias("value")) for c in columns
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counted = stacked.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(counted, "column", "left").select("column", F.coalesce("distinct", F.lit(0)).alias("distinct"))


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """(col_a, col_b, n, r) for every ordered pair, each column with itself too:
    n rows where both are present, Pearson r over them; r is null when n < 2 or
    either column is constant there. Each row is stacked into one record per
    unordered pair and the co-moments are aggregated per pair (a handful of
    aggregates over a few dozen groups, combined map-side); the triangle is
    then mirrored."""
    columns = list(columns)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    x = [F.col(c).cast("double") for c in columns]
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), x[i].alias("a"), x[j].alias("b")) for i, j in pairs
    ])).alias("p")).select("p.*")
    moments = stacked.groupBy("i", "j").agg(
        F.regr_count("a", "b").alias("n"), F.regr_sxy("a", "b").alias("sxy"),
        F.regr_syy("a", "b").alias("saa"), F.regr_sxx("a", "b").alias("sbb"))
    ok = (F.col("n") >= 2) & (F.col("saa") > 0) & (F.col("sbb") > 0)
    r = F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("saa") * F.col("sbb"))))))
    names = F.array(*[F.lit(c) for c in columns])
    forward = F.struct(F.col("i").alias("x"), F.col("j").alias("y"))
    backward = F.struct(F.col("j").alias("x"), F.col("i").alias("y"))
    # The diagonal appears once; off-diagonal pairs in both orders.
    orders = F.when(F.col("i") == F.col("j"), F.array(forward)).otherwise(F.array(forward, backward))
    both = moments.select(F.col("n").cast("bigint").alias("n"), r.cast("double").alias("r"), F.explode(orders).alias("o"))
    return both.select(F.element_at(names, F.col("o.x") + 1).alias("col_a"),
                       F.element_at(names, F.col("o.y") + 1).alias("col_b"), "n", "r")


def _box(df: DataFrame, columns) -> tuple:
    hist = shared_histogram(df, columns)
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75], hist=hist)
    qs = q.groupBy("column").agg(*[F.first(F.when(F.col("p") == p, F.col("value")), ignorenulls=True).alias(n)
                                   for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    qs = (qs.withColumn("iqr", F.col("q3") - F.col("q1"))
          .withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr"))
          .withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr")))
    # One row per column: broadcast back to the histogram.
    h = hist.join(F.broadcast(qs), "column")
    whiskers = h.groupBy("column").agg(
        F.min(F.when(F.col("value") >= F.col("lower_fence"), F.col("value"))).alias("lw"),
        F.max(F.when(F.col("value") <= F.col("upper_fence"), F.col("value"))).alias("uw"))
    stats = (qs.join(whiskers, "column")
             .withColumn("lower_whisker", F.least(F.col("lw"), F.col("q1")))
             .withColumn("upper_whisker", F.greatest(F.col("uw"), F.col("q3"))))
    return hist, stats


def boxplot_stats(df: DataFrame, columns) -> DataFrame:
    """(column, q1, median, q3, iqr, lower_fence, upper_fence, lower_whisker,
    upper_whisker, outliers). Whiskers are the most extreme values inside the
    fences, never inside the box; outliers lie beyond the whiskers."""
    hist, stats = _box(df, columns)
    h = hist.join(F.broadcast(stats.select("column", "lower_whisker", "upper_whisker")), "column")
    out = h.groupBy("column").agg(F.sum(F.when((F.col("value") < F.col("lower_whisker"))
                                               | (F.col("value") > F.col("upper_whisker")), F.col("count"))
                                        .otherwise(0)).alias("outliers"))
    return stats.join(out, "column").select(
        "column", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint"))


def boxplot_outliers(df: DataFrame, columns) -> DataFrame:
    """(column, value, rows) for each distinct value beyond a whisker."""
    hist, stats = _box(df, columns)
    h = hist.join(F.broadcast(stats.select("column", "lower_whisker", "upper_whisker")), "column")
    return h.where((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker"))).select(
        "column", "value", F.col("count").alias("rows"))


def histogram_bins(df: DataFrame, columns, bins: int = 30) -> DataFrame:
    """(column, bin, lower, upper, count): ``bins`` equal-width bins from the
    minimum to the maximum of the non-null values; bin k covers [lower, upper),
    the last also includes the maximum; a constant column spans value +- 0.5;
    empty bins are kept; no rows for a column without values."""
    hist = histogram(df, columns)
    rng = hist.groupBy("column").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    rng = (rng.withColumn("lo", F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin")))
           .withColumn("hi", F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax")))
           .withColumn("width", (F.col("hi") - F.col("lo")) / bins))

    def edge(k: Column) -> Column:
        return F.when(k == bins, F.col("hi")).otherwise(F.col("lo") + k * F.col("width"))

    h = hist.join(F.broadcast(rng), "column")
    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("width")), F.lit(0)), F.lit(bins - 1))
    # Settle values that rounding puts on the wrong side of a computed edge.
    k0 = guess.cast("int")
    k1 = F.when((k0 > 0) & (F.col("value") < edge(k0)), k0 - 1).otherwise(k0)
    k2 = F.when((k1 < bins - 1) & (F.col("value") >= edge(k1 + 1)), k1 + 1).otherwise(k1)
    counts = h.withColumn("bin", k2 + 1).groupBy("column", "bin").agg(F.sum("count").alias("count"))
    grid = rng.select("column", "lo", "hi", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select("column", "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", F.col("bin").cast("int"), "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


# Beyond this many bandwidths a Gaussian kernel term is exactly 0.0 in double
# precision (exp(-800) underflows), so skipping those terms changes nothing.
_KERNEL_REACH = 40.0


def kde(df: DataFrame, columns, points: int = 200, bins: int = 30) -> DataFrame:
    """(column, point, x, density, scaled): Gaussian kernel density with Scott's
    bandwidth (sample deviation x n^(-1/5)) at ``points`` evenly spaced points
    from the minimum to the maximum; scaled = density x n x (max - min) / bins.
    Each distinct value only visits the grid points its kernel reaches. No rows
    for a column with fewer than two values or zero deviation."""
    hist = histogram(df, columns)
    st = (hist.groupBy("column").agg(
        F.sum("count").alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax"),
        F.sum(F.col("count") * F.col("value")).alias("s1"))
        .withColumn("mean", F.col("s1") / F.col("n")))
    var = (hist.join(F.broadcast(st.select("column", "mean", "n")), "column")
           .groupBy("column").agg((F.sum(F.col("count") * F.pow(F.col("value") - F.col("mean"), 2))).alias("ss")))
    st = (st.join(var, "column")
          .withColumn("sd", F.sqrt(F.col("ss") / (F.col("n") - 1)))
          .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
          .withColumn("step", (F.col("vmax") - F.col("vmin")) / (points - 1))
          .where((F.col("n") >= 2) & (F.col("sd") > 0)))
    h = hist.join(F.broadcast(st.select("column", "n", "vmin", "vmax", "h", "step")), "column")
    first = F.greatest(F.lit(0), F.ceil((F.col("value") - _KERNEL_REACH * F.col("h") - F.col("vmin")) / F.col("step")))
    last = F.least(F.lit(points - 1), F.floor((F.col("value") + _KERNEL_REACH * F.col("h") - F.col("vmin")) / F.col("step")))
    reach = h.where(first <= last).withColumn("i", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    x = F.when(F.col("i") == points - 1, F.col("vmax")).otherwise(F.col("vmin") + F.col("i") * F.col("step"))
    terms = reach.withColumn("x", x).withColumn(
        "t", F.col("count") * F.exp(-F.pow((F.col("x") - F.col("value")) / F.col("h"), 2) / 2))
    sums = terms.groupBy("column", "i").agg(F.sum("t").alias("s"))
    grid = st.select("column", "n", "vmin", "vmax", "h", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    out = grid.join(sums, ["column", "i"], "left").withColumn("x", x)
    dens = F.coalesce(F.col("s"), F.lit(0.0)) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return out.select("column", (F.col("i") + 1).cast("int").alias("point"), "x", dens.alias("density"),
                      (dens * F.col("n") * (F.col("vmax") - F.col("vmin")) / bins).alias("scaled"))


def row_digest(df: DataFrame, columns) -> list[Column]:
    """Grouping columns that are equal where all ``columns`` are (null equals null): 16 bytes of a SHA-256 digest, named
    ``__digest``, for all plain values, then any columns of other types as they are. So wide rows needn't be moved to be compared."""
    types = {c: df.schema[c].dataType for c in columns}
    plain = [c for c in columns if types[c] in (T.StringType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()) or isinstance(types[c], T.NumericType)]

    def marked(c: str) -> Column:
        """The value as text that shows where it ends."""
        if types[c] == T.StringType():
            return F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
        text = F.col(c).cast("string")
        # 0.0 equals -0.0.
        return F.concat(F.coalesce(F.when(F.col(c) == 0, F.lit("0")).otherwise(text) if isinstance(types[c], T.FractionalType) else text, F.lit("-")), F.lit(";"))

    digest = F.substring(F.unhex(F.sha2(F.concat(F.lit(""), *map(marked, plain)), 256)), 1, 16).alias("__digest")
    return [digest, *[F.col(c) for c in columns if c not in plain]]


def duplicate_rows(df: DataFrame, columns=None) -> DataFrame:
    """One row: rows that repeat an earlier row (rows minus distinct rows, null
    equal to null) over ``columns``; 0 for an empty table."""
    rows = df.select(*row_digest(df, list(columns or df.columns)))
    g = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__c"))
    return g.agg(F.coalesce(F.sum(F.col("__c") - 1), F.lit(0)).cast("bigint").alias("repeated"))


def preview(df: DataFrame, order_cols, n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order (nulls first), repeatably."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]).limit(n)


def preview_distinct(df: DataFrame, key_cols, n: int = 10) -> DataFrame:
    """``preview`` with one row for each key. Only the rows shown are shuffled: the last key among them is looked for
    first, over the key columns alone, ``n`` rows at a time. Each look goes on after the keys found before it, so there are at most ``n``."""
    key = F.struct(*key_cols)
    types = dict(df.dtypes)
    found, after = 0, None
    while found < n:
        rest = df.select(*key_cols) if after is None else df.where(key > after).select(*key_cols)
        keys = list(dict.fromkeys(map(tuple, preview(rest, key_cols, n).collect())))[:n - found]
        if not keys:
            break
        found += len(keys)
        after = F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(key_cols, keys[-1], strict=True)])
    shown = df.limit(0) if after is None else df.where(key <= after)
    return preview(shown.dropDuplicates(list(key_cols)), key_cols, n)
