"""Small helpers the training-data operators share."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.session import run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work root and read it back:
    cuts lineage, survives lost executors and is compressed, unlike a checkpoint."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replacing(schema: T.StructType, added: list[T.StructField]) -> T.StructType:
    """``schema`` with ``added`` at its end; a field whose name (in any case) is added again is replaced."""
    names = {f.name.lower() for f in added}
    return T.StructType([f for f in schema.fields if f.name.lower() not in names] + added)


def partitions_for(rows: float, rows_per_task: float, spark: SparkSession) -> int:
    """Enough partitions to give each task about ``rows_per_task`` rows, and no fewer than the session shuffles into."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / rows_per_task))


def null_safe_text(name: str = "text") -> F.Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))
