"""An earlier star beside today's: facts under the earlier keys, member by member
comparison, and repair of dimensions that hold members twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.numbers import whole_number_to_int
from starling.operators.star import project_fact, resolve_keys, sized_broadcast
from starling.plans import crash_schema as cs
from starling.plans.clean import CLEAN_ROWS_SQL, clean_frame
from starling.plans.inputs import previous_star
from starling.plans.star_load import attributes_as_text
from starling.session import run_dir
from starling.sources.stored_tables import StoredTables
from starling.sources.tables import table_path

STAR = cs.CRASH_STAR


def star_fact_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's clean rows as fact rows under the member ids of an earlier star; a key is null
    where that star has no such member."""
    _, dims = previous_star(spark, data_dir, STAR)
    return project_fact(resolve_keys(clean_frame(spark, data_dir), dims, STAR, how="left"), STAR)


def _loads(earlier: Column, current: Column, injured: Column) -> list[Column]:
    zero = F.lit(0)
    rows = {"earlier": earlier, "current": current}
    return ([F.coalesce(n, zero).cast("bigint").alias(f"{load}_rows") for load, n in rows.items()]
            + [F.when(n > 0, F.coalesce(injured, zero)).otherwise(zero).cast("bigint").alias(f"{load}_injured") for load, n in rows.items()])


def compare_star_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every member of an earlier star and of today's clean rows: fact rows and injured persons
    then and now. Earlier facts whose key has no member stand in a row of their own, without attributes.

    Facts are added up by key, and clean rows by their attributes, before members are looked up."""
    fact, dims = previous_star(spark, data_dir, STAR)
    zero, one = F.lit(0), F.lit(1)
    names = ["dimension", "attributes"]
    tuples = F.explode(F.array(*[F.struct(F.lit(d.name).alias("dimension"), attributes_as_text(d).alias("attributes")) for d in STAR.dimensions])).alias("t")
    parts = [clean_frame(spark, data_dir).select(tuples, *_loads(zero, one, whole_number_to_int("injuries_total"))).select("t.*", "earlier_rows", "current_rows", "earlier_injured", "current_injured")]
    for d in STAR.dimensions:
        used = fact.groupBy(d.key).agg(F.count(one).alias("n"), F.sum("injuries_total").alias("injured"))
        members = dims[d.name].select(F.col(d.key).alias("__id"), attributes_as_text(d).alias("attributes"))
        parts.append(used.join(members, used[d.key] == members["__id"], "left").select(F.lit(d.name).alias("dimension"), "attributes", *_loads(F.col("n"), zero, F.col("injured"))))
        parts.append(members.select(F.lit(d.name).alias("dimension"), "attributes", *_loads(zero, zero, zero)))
    counts = ["earlier_rows", "current_rows", "earlier_injured", "current_injured"]
    return reduce(DataFrame.unionByName, parts).groupBy(*names).agg(*[F.sum(c).alias(c) for c in counts])


def repair_tables(tables: StoredTables) -> DataFrame:
    """Keep one id, the smallest, for each member of the stored dimensions, and move the stored facts onto it.
    All tables change in one commit; ``orphan_keys`` (dimension, id, key) lists facts whose key had no member. Returns the fact."""
    fact = tables.read(STAR.fact)
    columns, orphans = fact.columns, []
    for d in STAR.dimensions:
        dim = tables.read(d.name).withColumn("__kept", F.min(d.key).over(Window.partitionBy(*d.attributes)))
        tables.stage(d.name, dim.where(F.col(d.key) == F.col("__kept")).drop("__kept"))
        moves = sized_broadcast(dim.select(F.col(d.key).alias("__old"), "__kept"))
        moved = fact.join(moves, fact[d.key] == moves["__old"], "left")
        orphans.append(tables.read(STAR.fact).join(moves, F.col(d.key) == moves["__old"], "left_anti").where(F.col(d.key).isNotNull())
                       .select(F.lit(d.name).alias("dimension"), STAR.fact_id, F.col(d.key).alias("key")))
        fact = moved.select(*[F.col("__kept").alias(c) if c == d.key else fact[c] for c in columns])
    # Keys found missing by an earlier repair are null in the fact by now, so their list goes on.
    found = reduce(DataFrame.unionByName, orphans)
    tables.stage("orphan_keys", tables.read("orphan_keys").unionByName(found) if "orphan_keys" in tables.current()[1] else found)
    repaired = tables.stage(STAR.fact, fact)
    tables.commit()
    return repaired


def repair_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact of an earlier star after its dimensions were freed from repeated members."""
    tables = StoredTables(spark, run_dir(spark, "repair_star"))
    for name in STAR.tables:
        tables.adopt(name, table_path(data_dir, f"prev_{name}"))
    tables.commit()
    return repair_tables(tables)


# ---------------------------------------------------------------- reference SQL


def _same(d, a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in d.attributes)


def _as_int(c: str) -> str:
    return f"CASE WHEN {c} = floor({c}) AND abs({c}) < 2147483648 THEN CAST({c} AS INTEGER) END"


_FACT_SQL = {d.key: f"(SELECT min({d.key}) FROM prev_{d.name} p WHERE {_same(d, 'p', 'c')})" for d in STAR.dimensions} | {
    c: _as_int(c) for c in cs.INJURY_COLUMNS}

STAR_FACT_BY_KEYS_SQL = f"""WITH clean AS ({CLEAN_ROWS_SQL})
SELECT {", ".join(f"{_FACT_SQL.get(c, c)} AS {c}" for c, _ in STAR.fact_columns)} FROM clean c"""


def _texts(d) -> str:
    return "[" + ", ".join(f"CAST({a} AS VARCHAR)" for a in d.attributes) + "]"


COMPARE_STAR_LOADS_SQL = f"""WITH clean AS ({CLEAN_ROWS_SQL}), rows AS (""" + " UNION ALL ".join(f"""
SELECT '{d.name}' AS dimension, {_texts(d)} AS attributes, 0 AS e, 1 AS c, 0 AS ei, coalesce({_as_int('injuries_total')}, 0) AS ci FROM clean
UNION ALL SELECT '{d.name}', {_texts(d)}, 0, 0, 0, 0 FROM prev_{d.name}
UNION ALL SELECT '{d.name}', CASE WHEN p.{d.key} IS NOT NULL THEN {_texts(d)} END, 1, 0, coalesce(injuries_total, 0), 0
  FROM prev_{STAR.fact} f LEFT JOIN prev_{d.name} p ON f.{d.key} = p.{d.key}""" for d in STAR.dimensions) + """)
SELECT dimension, attributes, sum(e) AS earlier_rows, sum(c) AS current_rows, sum(ei) AS earlier_injured, sum(ci) AS current_injured
FROM rows GROUP BY ALL"""

REPAIR_STAR_SQL = "SELECT id, " + ", ".join(
    next((f"(SELECT min(k.{c}) FROM prev_{d.name} p JOIN prev_{d.name} k ON {_same(d, 'p', 'k')} WHERE p.{c} = f.{c}) AS {c}" for d in STAR.dimensions if d.key == c), c)
    for c, _ in STAR.fact_columns) + f" FROM prev_{STAR.fact} f"
