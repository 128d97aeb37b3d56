"""Star-schema jobs over the clean layer.

The clean table is written first (it is the star's only input, and the write
cuts the lineage), then the five dimensions are merged and the fact rewritten.
Dimensions are small - distinct attribute tuples - and are broadcast into the
fact join only after a row count proves them small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.numbers import whole_number_to_long
from starling.operators.profiling import row_digest, single_row
from starling.operators.star import (Dimension, build_dimension, denormalize, load_star as load_into,
                                     null_safe_on, number_members, resolution_table, sized_broadcast)
from starling.plans import crash_schema as cs
from starling.plans.clean import CLEAN_ROWS_SQL, clean_frame, write_clean
from starling.plans.inputs import previous_dimension
from starling.session import NARROW_ROW_SETTINGS, ensure_checkpoint_dir, run_dir, session_conf
from starling.sources.tables import overwrite, table_exists

STAR = cs.CRASH_STAR
_SQL_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType()}
# Clean columns the star carries (everything but alignment and road_defect).
STAR_CLEAN_COLUMNS = tuple(c for c in cs.CLEAN_COLUMNS if c not in ("alignment", "road_defect"))


def seed_previous_dimensions(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Copy the dimensions of an earlier load into ``model_dir``."""
    for d in STAR.dimensions:
        overwrite(previous_dimension(spark, data_dir, d.name), f"{model_dir}/{d.name}")


def ensure_star_tables(spark: SparkSession, model_dir: str) -> list:
    """Create the star tables that do not exist yet, empty and with their
    schemas; existing tables are left alone. Returns the names created."""
    created = []
    for d in STAR.dimensions:
        path = f"{model_dir}/{d.name}"
        if not table_exists(spark, path):
            fields = [T.StructField(d.key, T.LongType())] + [
                T.StructField(a, cs.CLEAN_SCHEMA[a].dataType) for a in d.attributes]
            overwrite(spark.createDataFrame([], T.StructType(fields)), path)
            created.append(d.name)
    path = f"{model_dir}/{STAR.fact}"
    if not table_exists(spark, path):
        schema = T.StructType([T.StructField(STAR.fact_id, T.LongType())] + [
            T.StructField(n, _SQL_TYPES[t]) for n, t in STAR.fact_columns])
        overwrite(spark.createDataFrame([], schema), path)
        created.append(STAR.fact)
    return created


def read_star(spark: SparkSession, model_dir: str) -> tuple:
    dims = {d.name: spark.read.parquet(f"{model_dir}/{d.name}") for d in STAR.dimensions}
    return spark.read.parquet(f"{model_dir}/{STAR.fact}"), dims


def attributes_as_text(dim: Dimension) -> F.Column:
    """The member's attributes in listed order as ``array<string>`` (nulls kept)."""
    return F.array(*[F.col(a).cast("string") for a in dim.attributes])


def _build(spark: SparkSession, data_dir: str, incremental: bool) -> tuple:
    base = run_dir(spark, "star")
    clean = write_clean(spark, data_dir, base)
    model = f"{base}/model"
    if incremental:
        seed_previous_dimensions(spark, data_dir, model)
    counts = load_into(spark, clean, model, STAR)
    return clean, model, counts


# ---------------------------------------------------------------- jobs


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the clean layer as a fresh star; (table, rows) per table."""
    _, _, counts = _build(spark, data_dir, incremental=False)
    return counts.select("table", "rows")


def load_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star against the dimensions of an earlier load: existing ids
    kept, new members appended, fact rewritten; (table, rows, new_members)."""
    _, _, counts = _build(spark, data_dir, incremental=True)
    return counts


def star_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the five dimensions: (dimension, member_id, attributes)."""
    _, model, _ = _build(spark, data_dir, incremental=False)
    _, dims = read_star(spark, model)
    return reduce(DataFrame.unionByName, [
        dims[d.name].select(F.lit(d.name).alias("dimension"), F.col(d.key).alias("member_id"),
                            attributes_as_text(d).alias("attributes"))
        for d in STAR.dimensions])


def star_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows: one per clean row, five keys and the measures."""
    _, model, _ = _build(spark, data_dir, incremental=False)
    fact, _ = read_star(spark, model)
    return fact


def star_denormalized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its members' attributes instead of keys."""
    _, model, _ = _build(spark, data_dir, incremental=False)
    fact, dims = read_star(spark, model)
    flat = denormalize(fact, dims, STAR)
    return flat.select("id", *STAR_CLEAN_COLUMNS)


def crashes_by_year_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, injuries and mean minimum damage per (year, weather), read
    through the star: the time and weather dimensions are numbered, every clean
    row carries their keys as a fact row does, and the aggregate reads the year
    and weather back from the members."""
    ensure_checkpoint_dir(spark)
    tiempo_dim, clima_dim = STAR.dimension("dim_tiempo"), STAR.dimension("dim_clima")
    needed = list(tiempo_dim.attributes) + list(clima_dim.attributes) + ["injuries_total", "damage_min"]
    clean = clean_frame(spark, data_dir).select(*needed).checkpoint(eager=True)
    dims = {d.name: number_members(build_dimension(clean, d), d).checkpoint(eager=True)
            for d in (tiempo_dim, clima_dim)}
    keyed = clean
    for d in (tiempo_dim, clima_dim):
        res = sized_broadcast(resolution_table(dims[d.name], d))
        keyed = keyed.join(res, null_safe_on(keyed, res, d.attributes), "inner").select(
            *[keyed[c] for c in keyed.columns], res[d.key])
    fact = keyed.select("id_tiempo", "id_clima", "injuries_total", "damage_min")
    tiempo = sized_broadcast(dims["dim_tiempo"].select("id_tiempo", "crash_year"))
    clima = sized_broadcast(dims["dim_clima"].select("id_clima", "weather_condition"))
    joined = fact.join(tiempo, "id_tiempo").join(clima, "id_clima")
    return (joined.groupBy("crash_year", "weather_condition")
            .agg(F.count(F.lit(1)).alias("crashes"),
                 F.sum(F.col("injuries_total").cast("double")).alias("injuries"),
                 F.avg("damage_min").alias("avg_damage_min")))


def new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean attribute tuples the earlier load's dimensions lack, with the
    number of clean rows holding each."""
    # Written, as each dimension reads them.
    clean = write_clean(spark, data_dir, run_dir(spark, "new_dimension_members"), dict.fromkeys(a for d in STAR.dimensions for a in d.attributes))
    parts = []
    for d in STAR.dimensions:
        prev = sized_broadcast(previous_dimension(spark, data_dir, d.name).select(*d.attributes).distinct())
        counted = clean.groupBy(*d.attributes).agg(F.count(F.lit(1)).alias("clean_rows"))
        missing = counted.join(prev, null_safe_on(counted, prev, d.attributes), "left_anti")
        parts.append(missing.select(F.lit(d.name).alias("dimension"), attributes_as_text(d).alias("attributes"),
                                    "clean_rows"))
    return reduce(DataFrame.unionByName, parts)


def prev_dim_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids and members of the earlier dimensions, and the clean rows
    they cannot resolve (no member) or resolve ambiguously (two or more)."""
    clean = clean_frame(spark, data_dir)
    parts = []
    for d in STAR.dimensions:
        prev = previous_dimension(spark, data_dir, d.name)
        shape = prev.agg(F.count(F.lit(1)).alias("members"),
                         F.count_distinct(d.key).alias("ids"))
        distinct_members = prev.select(*d.attributes).distinct().agg(F.count(F.lit(1)).alias("tuples"))
        matches = prev.groupBy(*d.attributes).agg(F.count(F.lit(1)).alias("__m"))
        counted = clean.groupBy(*d.attributes).agg(F.count(F.lit(1)).alias("__rows"))
        m = sized_broadcast(matches)
        joined = counted.join(m, null_safe_on(counted, m, d.attributes), "left").select(
            "__rows", F.coalesce(F.col("__m"), F.lit(0)).alias("__m"))
        res = joined.agg(
            F.coalesce(F.sum(F.when(F.col("__m") == 0, F.col("__rows"))), F.lit(0)).alias("unresolved_rows"),
            F.coalesce(F.sum(F.when(F.col("__m") >= 2, F.col("__rows"))), F.lit(0)).alias("ambiguous_rows"))
        one = single_row(shape, distinct_members, res)
        parts.append(one.select(
            F.lit(d.name).alias("dimension"), F.col("members"),
            (F.col("members") - F.col("ids")).alias("repeated_ids"),
            (F.col("members") - F.col("tuples")).alias("repeated_members"),
            F.col("unresolved_rows").cast("bigint"), F.col("ambiguous_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose attribute tuple for a dimension holds a null - rows a
    plain equality join would lose - per dimension and for any dimension."""
    clean = clean_frame(spark, data_dir)
    flags = {d.name: reduce(lambda a, b: a | b, [F.col(x).isNull() for x in d.attributes]) for d in STAR.dimensions}
    any_flag = reduce(lambda a, b: a | b, flags.values())
    agg = clean.agg(*[F.count_if(f).alias(n) for n, f in flags.items()], F.count_if(any_flag).alias("any"))
    names = [d.name for d in STAR.dimensions] + ["any"]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("dimension"), F.col(n).cast("bigint").alias("rows")) for n in names]))).select("col.*")


def star_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify a fresh star: row counts, repeated ids, orphan keys, and clean rows
    the denormalised fact does not reproduce (multiset difference)."""
    clean, model, _ = _build(spark, data_dir, incremental=False)
    fact, dims = read_star(spark, model)
    repeated = [t.groupBy(k).count().where("count > 1").agg(F.count(F.lit(1)).alias("v"))
                for t, k in [(dims[d.name], d.key) for d in STAR.dimensions] + [(fact, STAR.fact_id)]]
    repeated_ids = reduce(lambda a, b: a.unionByName(b), repeated).agg(F.sum("v").alias("repeated_ids"))
    orphan_parts = []
    for d in STAR.dimensions:
        keys = dims[d.name].select(F.col(d.key).alias("__k")).distinct()
        used = fact.select(d.key).distinct()
        orphan_parts.append(used.join(keys, used[d.key] == F.col("__k"), "left_anti")
                            .agg(F.count(F.lit(1)).alias("v")))
    orphan_keys = reduce(lambda a, b: a.unionByName(b), orphan_parts).agg(F.sum("v").alias("orphan_keys"))
    compare = [c for c in STAR_CLEAN_COLUMNS]

    def as_compared(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*[F.col(c).cast("double").alias(c) if c in cs.INJURY_COLUMNS else F.col(c) for c in compare],
                         F.lit(sign).alias("__s"))

    flat = denormalize(fact, dims, STAR)
    both = as_compared(clean, 1).unionByName(as_compared(flat, -1))
    # Digests stand for the rows, which are wide and mostly differ from each other.
    digests = row_digest(both, compare)
    diff = (both.select(*digests, "__s").groupBy("__digest").agg(F.sum("__s").alias("__d"))
            .agg(F.coalesce(F.sum(F.when(F.col("__d") > 0, F.col("__d"))), F.lit(0)).alias("mismatched_rows")))
    one = single_row(clean.agg(F.count(F.lit(1)).alias("clean_rows")),
                     fact.agg(F.count(F.lit(1)).alias("fact_rows")), repeated_ids, orphan_keys, diff)
    found = one.select(
        "clean_rows", "fact_rows", F.col("repeated_ids").cast("bigint"), F.col("orphan_keys").cast("bigint"),
        F.col("mismatched_rows").cast("bigint"))
    with session_conf(spark, NARROW_ROW_SETTINGS):
        return spark.createDataFrame(found.collect(), found.schema)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the star jobs return wherever the result does not
# depend on which surrogate number a member or row receives.


_CLEAN = f"WITH clean AS ({CLEAN_ROWS_SQL})"


def _cols(d: Dimension) -> str:
    return ", ".join(d.attributes)


def _text_list(d: Dimension, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return "[" + ", ".join(f"CAST({p}{a} AS VARCHAR)" for a in d.attributes) + "]"


def _null_safe(d: Dimension, a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in d.attributes)


LOAD_STAR_SQL = f"""{_CLEAN}
""" + "\nUNION ALL\n".join(
    [f"SELECT '{d.name}' AS \"table\", count(*) AS rows FROM (SELECT DISTINCT {_cols(d)} FROM clean)"
     for d in STAR.dimensions] + [f"SELECT '{STAR.fact}', count(*) FROM clean"])

_NEW_MEMBERS = {d.name: f"""(SELECT * FROM (SELECT {_cols(d)}, count(*) AS clean_rows FROM clean GROUP BY {_cols(d)}) c
  WHERE NOT EXISTS (SELECT 1 FROM prev_{d.name} p WHERE {_null_safe(d, 'p', 'c')}))""" for d in STAR.dimensions}

LOAD_STAR_INCREMENTAL_SQL = f"""{_CLEAN}
""" + "\nUNION ALL\n".join(
    [f"SELECT '{d.name}' AS \"table\", (SELECT count(*) FROM prev_{d.name}) + (SELECT count(*) FROM {_NEW_MEMBERS[d.name]}) "
     f"AS rows, (SELECT count(*) FROM {_NEW_MEMBERS[d.name]}) AS new_members" for d in STAR.dimensions]
    + [f"SELECT '{STAR.fact}', count(*), 0 FROM clean"])

NEW_DIMENSION_MEMBERS_SQL = f"""{_CLEAN}
""" + "\nUNION ALL\n".join(
    f"SELECT '{d.name}' AS dimension, {_text_list(d, 'm')} AS attributes, m.clean_rows FROM {_NEW_MEMBERS[d.name]} m"
    for d in STAR.dimensions)

PREV_DIM_KEY_CHECK_SQL = f"""{_CLEAN}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{d.name}' AS dimension, (SELECT count(*) FROM prev_{d.name}) AS members,
  (SELECT count(*) - count(DISTINCT {d.key}) FROM prev_{d.name}) AS repeated_ids,
  (SELECT count(*) FROM prev_{d.name}) - (SELECT count(*) FROM (SELECT DISTINCT {_cols(d)} FROM prev_{d.name})) AS repeated_members,
  (SELECT count(*) FROM clean c WHERE NOT EXISTS (SELECT 1 FROM prev_{d.name} p WHERE {_null_safe(d, 'p', 'c')})) AS unresolved_rows,
  (SELECT count(*) FROM clean c WHERE (SELECT count(*) FROM prev_{d.name} p WHERE {_null_safe(d, 'p', 'c')}) >= 2) AS ambiguous_rows"""
    for d in STAR.dimensions)

NULL_KEY_ROWS_SQL = f"""{_CLEAN}
""" + "\nUNION ALL\n".join(
    [f"SELECT '{d.name}' AS dimension, count(*) FILTER (WHERE {' OR '.join(a + ' IS NULL' for a in d.attributes)}) AS rows FROM clean"
     for d in STAR.dimensions]
    + ["SELECT 'any', count(*) FILTER (WHERE " + " OR ".join(
        a + " IS NULL" for d in STAR.dimensions for a in d.attributes) + ") FROM clean"])

STAR_ROUNDTRIP_CHECK_SQL = f"""{_CLEAN}
SELECT count(*) AS clean_rows, count(*) AS fact_rows, 0 AS repeated_ids, 0 AS orphan_keys, 0 AS mismatched_rows FROM clean"""

CRASHES_BY_YEAR_WEATHER_SQL = f"""{_CLEAN}
SELECT crash_year, weather_condition, count(*) AS crashes, sum(injuries_total) AS injuries,
       avg(damage_min) AS avg_damage_min
FROM clean GROUP BY crash_year, weather_condition"""
