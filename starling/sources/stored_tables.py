"""Stored tables that change together.

Every commit adds one file to the log of its root folder, holding where each of its tables lies. Readers take
the newest commit, so new versions of several tables appear at once, and only when all of
them are complete. New versions are written beside the old ones: a run that fails before its commit changes
nothing and can simply be repeated, and whoever still reads the old version can finish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.sources.tables import append, overwrite, table_exists

LOG_SCHEMA = "version bigint, tables map<string, string>"


class StoredTables:
    """The tables under ``root``: read them by name, stage new versions, then commit these together.
    Any number may read at a time, but only one may write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.staged: dict[str, str] = {}

    def current(self) -> tuple[int, dict[str, str]]:
        """The newest version and the path of each of its tables; version 0 has none."""
        log = f"{self.root}/_log"
        newest = self.spark.read.schema(LOG_SCHEMA).parquet(log).orderBy(F.desc("version")).first() if table_exists(self.spark, log) else None
        return (newest.version, newest.tables) if newest else (0, {})

    def read(self, name: str) -> DataFrame:
        """The committed table ``name``; raises ``KeyError`` if there is none."""
        return self.spark.read.parquet(self.current()[1][name])

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next version of ``name`` and return it read back. Readers don't see it before ``commit``."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        overwrite(df, path)
        self.staged[name] = path
        return self.spark.read.parquet(path)

    def adopt(self, name: str, path: str) -> None:
        """Take a table that already lies at ``path`` as the next version of ``name``, without copying it."""
        self.staged[name] = path

    def commit(self) -> int:
        """Make all staged versions current at once; other tables stay as they are. Returns the new version."""
        version, tables = self.current()
        version += 1
        # One row in one file: it is there as a whole or not at all.
        append(self.spark.createDataFrame([(version, tables | self.staged)], LOG_SCHEMA).coalesce(1), f"{self.root}/_log")
        self.staged = {}
        return version
