"""Conditions that occur together: frequent combinations of road, light, weather, cause and outcome."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans.clean import clean_frame
from starling.session import ensure_checkpoint_dir, run_dir
from starling.sources.tables import overwrite

PATTERN_COLUMNS = ("traffic_control_device", "weather_condition", "lighting_condition", "first_crash_type",
                   "trafficway_type", "roadway_surface_cond", "crash_type", "prim_contributory_cause")
# A pattern holds on at least one row in so many.
RARITY = 100


def frequent_patterns(rows: DataFrame, columns, rarity: int = RARITY) -> DataFrame:
    """(pattern, crashes, support, lift) for each set of two or more values of different ``columns`` that at least one in
    ``rarity`` of ``rows`` holds together. Values are written ``column=value``, in the order of ``columns``;
    ``lift`` is how much more often they meet than if they were independent. ``rows`` are read several times.

    Rare values are dropped first, and rows that are equal without them are counted together. Patterns then grow by one value
    at a time, only from frequent ones. For each set of columns, at most ``rarity`` patterns
    are so frequent, so the result is small however large the table."""
    spark, columns = rows.sparkSession, list(columns)
    ensure_checkpoint_dir(spark)
    base = run_dir(spark, "frequent_patterns")
    total = rows.count()
    often = F.col("crashes") * rarity >= total
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])).alias("v")
    # At most ``rarity`` items for each column. Their numbers follow the order of ``columns``.
    items = (rows.select(values).where("v.value is not null").groupBy("v.place", "v.value").agg(F.count(F.lit(1)).alias("crashes"))
             .where(often).orderBy("place", "value").collect())
    numbers = []
    for i, c in enumerate(columns):
        own = [n for n, item in enumerate(items) if item.place == i]
        if own:
            at = F.array_position(F.lit([items[n].value for n in own]), F.col(c).cast("string"))
            numbers.append(F.when(at > 0, at.cast("int") + own[0]))
    held = F.array_compact(F.array(*numbers)).cast("array<int>").alias("items")
    alike = rows.select(held).groupBy("items").agg(F.count(F.lit(1)).alias("crashes")).checkpoint(eager=True)

    found = [spark.createDataFrame([], "pattern array<int>, crashes bigint")]
    grown = alike.select(F.lit([]).cast("array<int>").alias("pattern"), F.col("items").alias("rest"), "crashes")
    for size in range(1, len(columns) + 1):
        longer = grown.select("pattern", "rest", "crashes", F.posexplode("rest").alias("at", "item")).select(
            F.array_append("pattern", F.col("item")).alias("pattern"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "crashes")
        if size > 1:
            found.append(longer.groupBy("pattern").agg(F.sum("crashes").alias("crashes")).where(often).checkpoint(eager=True))
            longer = longer.join(F.broadcast(found[-1].select("pattern")), "pattern", "left_semi")
        # What can still follow a pattern is often the same, so there are fewer rows from size to size.
        if size < len(columns):
            overwrite(longer.where(F.size("rest") > 0).groupBy("pattern", "rest").agg(F.sum("crashes").alias("crashes")), f"{base}/{size}")
            grown = spark.read.parquet(f"{base}/{size}")

    label = F.lit([f"{columns[item.place]}={item.value}" for item in items]).cast("array<string>")
    share = F.lit([item.crashes / total for item in items]).cast("array<double>")
    chance = F.aggregate("pattern", F.lit(1.0), lambda product, item: product * F.element_at(share, item))
    support = F.col("crashes") / F.lit(max(total, 1))
    return reduce(DataFrame.unionByName, found).select(
        F.transform("pattern", lambda item: F.element_at(label, item)).alias("pattern"), "crashes", support.alias("support"), (support / chance).alias("lift"))


def condition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combinations of conditions that at least one crash in a hundred shows, and how much more often than by chance."""
    path = f"{run_dir(spark, 'condition_patterns')}/conditions"
    overwrite(clean_frame(spark, data_dir).select(*PATTERN_COLUMNS), path)
    return frequent_patterns(spark.read.parquet(path), PATTERN_COLUMNS)
