"""Ranking grouped results without moving them into one partition.

Rows are split into ranges of the wanted order, each numbered on its own, and the
sizes of the ranges before it are added. Ties are part of that order, so even a tie
group that holds most rows spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import ensure_checkpoint_dir


def rank_by_count(df: DataFrame, count_col: str, tie_order: list, partition_cols=(), rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1..n within each ``partition_cols`` group, in order of
    ``count_col`` descending, then ``tie_order`` (a list of Column orderings).
    No two rows of a group share a rank."""
    parts = list(partition_cols)
    order = [F.col(count_col).desc(), *tie_order]
    ensure_checkpoint_dir(df.sparkSession)
    # The checkpoint fixes the ranges, which are chosen from a sample.
    ranged = (df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in parts], *order)
              .withColumn("__range", F.spark_partition_id()).checkpoint(eager=True))
    sizes = ranged.groupBy(*parts, "__range").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*parts).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # A row per group and range it lies in.
    offsets = sizes.select(*parts, "__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    numbered = ranged.withColumn("__at", F.row_number().over(Window.partitionBy("__range", *parts).orderBy(*order)))
    same = [numbered[c].eqNullSafe(offsets[c]) for c in [*parts, "__range"]]
    return numbered.join(offsets, same, "inner").select(
        *[numbered[c] for c in df.columns], (F.col("__before") + F.col("__at")).cast("int").alias(rank_col))


def code_point_order(c: str, nulls_last: bool = True) -> Column:
    """Ascending text order by code point (Spark compares UTF-8 bytes, which
    orders by code point)."""
    return F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first()
