"""Relational databases over JDBC: batched, all-or-error writes and
partitioned reads. Connection settings come from the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INSERT_BATCH_ROWS = 1000


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "overwrite",
                batch_rows: int = INSERT_BATCH_ROWS) -> None:
    """Replace (or append to) a database table, inserting ``batch_rows`` rows per
    batch. Any failure raises; nothing is swallowed."""
    (df.write.mode(mode).option("batchsize", str(batch_rows)).option("truncate", "false")
     .jdbc(url, table, properties=properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a database table, split into ``partitions`` range reads on a numeric
    column when one is given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def multiset_mismatches(source: DataFrame, copy: DataFrame) -> int:
    """Rows of ``source`` not matched, as a multiset, by rows of ``copy`` (null equals null)."""
    cols = source.columns
    tagged = source.select(*cols, F.lit(1).alias("__s")).unionByName(copy.select(*cols, F.lit(-1).alias("__s")))
    d = tagged.groupBy(*cols).agg(F.sum("__s").alias("__d"))
    return d.agg(F.coalesce(F.sum(F.when(F.col("__d") > 0, F.col("__d"))), F.lit(0))).first()[0]
