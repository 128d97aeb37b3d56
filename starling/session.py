"""Session settings and the shared work folder.

Jobs that write tables (the raw, clean and model layers, quarantine lists,
checkpoints) place them under one shared root:

1. the session setting ``starling.work.dir`` when it is set;
2. otherwise ``<checkpoint dir>/starling``, the shared folder the cluster names
   in ``spark.checkpoint.dir``;
3. otherwise ``<spark.sql.warehouse.dir>/_starling``, and the checkpoint
   directory is set to a folder beside it (only because none was set).

Each job run takes a fresh sub-folder, so concurrent or repeated runs never
overwrite each other's intermediate output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "starling.work.dir"


def build_session(master: str = "local[*]", app_name: str = "starling", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings this library expects: UTC session zone,
    adaptive execution with skew-join handling, and no web UI."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "4g")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared root folder for tables this library writes."""
    root = spark.conf.get(WORK_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/starling"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    ensure_checkpoint_dir(spark)
    return warehouse + "/_starling"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; set beside the warehouse only when unset."""
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(ckpt)
        ckpt = spark.sparkContext.getCheckpointDir()
    return ckpt


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; timestamp_ntz values are zone-free anyway,
    but date parts of zoned timestamps then agree everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


class session_conf:
    """Temporarily set session settings for the plans run inside the block,
    restoring the previous values afterwards."""

    def __init__(self, spark: SparkSession, settings: dict):
        self.spark, self.settings, self.saved = spark, settings, {}

    def __enter__(self):
        for k, v in self.settings.items():
            self.saved[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, v)
        return self.spark

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
        return False


# Inferring filters from constraints is exponential in the number of aliased
# expressions; wide star plans (five null-safe joins feeding a numbering)
# spend seconds in it for no useful filter.
WIDE_PLAN_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}

# Stored and packed crash rows take some 10 to 25 bytes each, but hundreds in the memory of a task that groups or
# sorts them. Parts of the usual size would hold many millions of rows and spill. The JVM doesn't compile methods above
# 8000 bytes, such as whole stages that pack or unpack rows, so these run expression by expression.
NARROW_ROW_SETTINGS = WIDE_PLAN_SETTINGS | {"spark.sql.codegen.hugeMethodLimit": "8000", "spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
