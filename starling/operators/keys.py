"""Dense, repeatable surrogate keys without a single-partition window.

``number_rows`` gives every row of a table a distinct id in 1..n:

1. identical rows are pre-aggregated into (row, multiplicity) with a map-side
   combine, so a row repeated a billion times is one record from then on;
2. each distinct row falls into one of ``buckets`` hash buckets and is ordered
   within its bucket by its own values, so the running count inside a bucket
   is repeatable and no task sees more than one bucket;
3. bucket offsets come from a table of ``buckets`` rows (a size known in
   advance), broadcast back to the rows;
4. a row with multiplicity m expands to m consecutive ids; very large
   multiplicities are first split into chunks that are spread over tasks.

``number_once_shuffled`` does the same for wide tables with few repeated rows, such as
facts: rows are numbered where the pre-aggregation's shuffle has put them, so only
further copies of repeated rows move again.

``number_in_order`` numbers rows that are unique on (prefix..., seq) in that
exact order, in blocks of ``block_size`` consecutive seq values, so a single
prefix value holding most rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import run_dir

DEFAULT_BUCKETS = 256
ROWS_PER_BUCKET = 1_000_000
EXPAND_CHUNK = 1 << 16
#: ``monotonically_increasing_id`` holds the task above this many bits, and the row's place in the task below.
TASK_SHIFT = 33


def _asc(cols) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def buckets_for(rows: int) -> int:
    """Buckets for a table of ``rows`` rows: a power of two, so that no bucket sorts
    much more than ``ROWS_PER_BUCKET`` rows, however large the table."""
    return max(DEFAULT_BUCKETS, 1 << max(0, -(-rows // ROWS_PER_BUCKET) - 1).bit_length())


def number_rows(df: DataFrame, id_col: str = "id", order_cols=None, buckets: int | None = None,
                first_id: int | Column = 1, distinct: bool = False) -> DataFrame:
    """Add ``id_col`` numbering the rows ``first_id``, ``first_id + 1``, ...

    The numbering depends only on the multiset of rows (and ``buckets``), not on
    how the input is partitioned, so a rerun over the same rows gives the same ids.
    Identical rows are interchangeable, so which copy gets which id is immaterial.
    ``distinct=True`` declares the rows already distinct on ``order_cols`` (such
    as dimension members), which skips the pre-aggregation and the expansion.
    Large tables need more than the default buckets: see ``buckets_for``.
    """
    cols = df.columns
    order_cols = list(order_cols or cols)
    nb = int(buckets or DEFAULT_BUCKETS)
    if distinct:
        base = df.withColumn("__n", F.lit(1).cast("bigint"))
    else:
        base = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    ranged = _ranged(base, order_cols, nb, first_id)
    if distinct:
        return ranged.withColumn(id_col, F.col("__first")).select(id_col, *cols)
    return _expanded(ranged, id_col, cols)


def number_once_shuffled(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` numbering the rows 1, 2, ... after a single shuffle of ``df``.

    Equal rows meet in one record, which keeps its place within its task; a table with one
    row per task gives the offsets. Further copies are numbered after all different rows. The same rows
    get the same ids for the same ``spark.sql.shuffle.partitions``. The records are written to the work
    root first, so ids hold when executors are lost.
    """
    spark, cols = df.sparkSession, df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    # In order of the shuffle's own partitions, so that tasks that read several of them change nothing.
    partition = F.pmod(F.hash(*cols), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    placed = counted.sortWithinPartitions(partition, *_asc(cols)).withColumn("__at", F.monotonically_increasing_id())
    path = run_dir(spark, "numbered_rows")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path).withColumn("__task", F.shiftright("__at", TASK_SHIFT))
    sizes = placed.groupBy("__task").agg(F.count(F.lit(1)).alias("__rows"), F.count_if(F.col("__n") > 1).alias("__repeated"))
    different, repeated = sizes.agg(F.coalesce(F.sum("__rows"), F.lit(0)), F.coalesce(F.sum("__repeated"), F.lit(0))).first()
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__task", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__off"))
    place = F.col("__at").bitwiseAND(F.lit((1 << TASK_SHIFT) - 1))
    first = placed.join(F.broadcast(offsets), "__task").select((F.col("__off") + place + 1).alias(id_col), *cols)
    copies = placed.where(F.col("__n") > 1).select(*cols, (F.col("__n") - 1).alias("__n"))
    return first.unionByName(_expanded(_ranged(copies, cols, buckets_for(repeated), different + 1), id_col, cols))


def _ranged(base: DataFrame, order_cols: list, nb: int, first_id: int | Column) -> DataFrame:
    """Different rows that stand for ``__n`` copies each, with the range of ids ``__first`` to ``__last`` of these."""
    distinct_rows = base.withColumn("__b", F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(nb)))
    sizes = distinct_rows.groupBy("__b").agg(F.sum("__n").alias("__size"))
    # At most `buckets` rows: the running total over buckets is a tiny table.
    offsets = sizes.select(
        "__b",
        (F.coalesce(F.sum("__size").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0))).alias("__off"))
    within = Window.partitionBy("__b").orderBy(*_asc(order_cols)).rowsBetween(Window.unboundedPreceding, 0)
    return (distinct_rows.withColumn("__end", F.sum("__n").over(within))
            .join(F.broadcast(offsets), "__b")
            .withColumn("__last", F.col("__off") + F.col("__end") + F.lit(first_id) - 1)
            .withColumn("__first", F.col("__last") - F.col("__n") + 1))


def _expanded(ranged: DataFrame, id_col: str, cols: list) -> DataFrame:
    """One row for each id of the ranges."""
    out_cols = [id_col] + cols
    single = ranged.where(F.col("__n") == 1).withColumn(id_col, F.col("__first"))
    # Multiplicities above one: expand by chunks first, so a hot row is spread over tasks.
    multi = (ranged.where(F.col("__n") > 1)
             .withColumn("__c", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                     F.floor((F.col("__n") - 1) / EXPAND_CHUNK))))
             .repartition("__c", "__first")
             .withColumn(id_col, F.explode(F.sequence(
                 F.col("__first") + F.col("__c") * EXPAND_CHUNK,
                 F.least(F.col("__last"), F.col("__first") + (F.col("__c") + 1) * EXPAND_CHUNK - 1)))))
    return single.select(*out_cols).unionByName(multi.select(*out_cols))


def number_in_order(df: DataFrame, prefix_cols, seq_col: str, id_col: str = "id",
                    block_size: int = 1 << 20) -> DataFrame:
    """Add ``id_col`` = 1..n in (prefix_cols, seq_col) order; rows must be unique
    on those columns and ``seq_col`` integral."""
    prefix_cols = list(prefix_cols)
    blk = F.floor(F.col(seq_col) / F.lit(block_size)).alias("__blk")
    keyed = df.withColumn("__blk", blk)
    block_counts = keyed.groupBy(*prefix_cols, "__blk").agg(F.count(F.lit(1)).alias("__cnt"))
    # Running totals: blocks within a prefix, then prefixes (one row each).
    prefix_totals = block_counts.groupBy(*prefix_cols).agg(F.sum("__cnt").alias("__pcnt"))
    prefix_off = prefix_totals.select(
        *prefix_cols,
        F.coalesce(F.sum("__pcnt").over(Window.orderBy(*_asc(prefix_cols))
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__poff"))
    block_off = block_counts.select(
        *prefix_cols, "__blk",
        F.coalesce(F.sum("__cnt").over(Window.partitionBy(*prefix_cols).orderBy("__blk")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__boff"))
    offsets = _join_null_safe(block_off, prefix_off, prefix_cols)
    offsets = offsets.select(*prefix_cols, "__blk", (F.col("__poff") + F.col("__boff")).alias("__off"))
    w = Window.partitionBy(*prefix_cols, "__blk").orderBy(F.col(seq_col).asc())
    numbered = keyed.withColumn("__rn", F.row_number().over(w))
    out = _join_null_safe(numbered, offsets, prefix_cols + ["__blk"])
    return out.select((F.col("__off") + F.col("__rn")).cast("bigint").alias(id_col), *df.columns)


def _join_null_safe(left: DataFrame, right: DataFrame, cols) -> DataFrame:
    """Inner join on ``cols`` where null matches null; the key columns appear once."""
    l, r = left.alias("__l"), right.alias("__r")
    cond = [F.col(f"__l.{c}").eqNullSafe(F.col(f"__r.{c}")) for c in cols]
    rest = [F.col(f"__r.{c}") for c in right.columns if c not in cols]
    return l.join(r, cond, "inner").select(*[F.col(f"__l.{c}") for c in left.columns], *rest)
