"""Star-schema modelling: dimensions, surrogate keys, null-safe key
resolution, fact projection and key checks.

A star is described as data (``StarSpec``), so one builder serves any table.
Dimensions are the distinct attribute tuples of the source, nulls included;
their keys are dense from 1 and repeatable. Loading is a merge: members a
dimension already holds keep their ids, new tuples are appended above the
current largest id, and the fact is rewritten - so a failed run can simply be
repeated and a second run changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.numbers import whole_number_to_long
from starling.operators.cleaning import require_non_empty
from starling.operators.keys import number_once_shuffled, number_rows
from starling.session import NARROW_ROW_SETTINGS, ensure_checkpoint_dir, session_conf
from starling.sources.tables import append, overwrite, table_exists

# Tables of at most this many bytes are broadcast into a join; for larger ones
# the planner chooses.
BROADCAST_MAX_BYTES = 64 << 20


@dataclass(frozen=True)
class Dimension:
    name: str
    key: str
    attributes: tuple


@dataclass(frozen=True)
class StarSpec:
    dimensions: tuple
    fact: str
    fact_id: str
    fact_columns: tuple  # ((name, sql type), ...) after the id

    @property
    def tables(self) -> tuple:
        return tuple(d.name for d in self.dimensions) + (self.fact,)

    def dimension(self, name: str) -> Dimension:
        return next(d for d in self.dimensions if d.name == name)


def null_safe_on(left: DataFrame, right: DataFrame, columns) -> list:
    """Join condition matching each column null-with-null."""
    return [left[c].eqNullSafe(right[c]) for c in columns]


def data_bytes(df: DataFrame) -> int:
    """The size of all values of ``df``: text by its length, plus 16 bytes a value."""
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    row = reduce(lambda a, b: a + b, text, F.lit(16 * len(df.columns)).cast("bigint"))
    return df.agg(F.sum(row)).first()[0] or 0


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, source: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only when its measured size proves it small; otherwise leave
    the join strategy to the planner (sort-merge, or a runtime switch by adaptive
    execution). ``source`` is a table no smaller than ``df`` that is cheaper to measure."""
    return F.broadcast(df) if data_bytes(df if source is None else source) <= max_bytes else df


def build_dimension(df: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct attribute tuples, nulls included (null equals null)."""
    return df.select(*dim.attributes).distinct()


def all_members(df: DataFrame, spec: StarSpec) -> dict:
    """``build_dimension`` for every dimension from a single pass over ``df``: each row gives one
    tuple per dimension, as text, and equal tuples meet in one shuffle. The result is checkpointed."""
    ensure_checkpoint_dir(df.sparkSession)
    types = dict(df.dtypes)
    tuples = F.explode(F.array(*[F.struct(F.lit(i).alias("dimension"), F.array(*[F.col(a).cast("string") for a in d.attributes]).alias("attributes"))
                                 for i, d in enumerate(spec.dimensions)])).alias("t")
    members = df.select(tuples).select("t.*").distinct().checkpoint(eager=True)
    return {d.name: members.where(F.col("dimension") == i).select(*[F.get("attributes", at).cast(types[a]).alias(a) for at, a in enumerate(d.attributes)])
            for i, d in enumerate(spec.dimensions)}


def number_members(members: DataFrame, dim: Dimension, first_id: int = 1) -> DataFrame:
    """Give members - distinct attribute tuples - dense ids from ``first_id``,
    ordered by their attributes (nulls first) within hash buckets."""
    return number_rows(members, dim.key, list(dim.attributes), first_id=first_id, distinct=True).select(
        dim.key, *dim.attributes)


def resolution_table(dim_table: DataFrame, dim: Dimension) -> DataFrame:
    """One id per attribute tuple; a tuple held twice resolves to its smaller id."""
    return dim_table.groupBy(*dim.attributes).agg(F.min(dim.key).alias(dim.key))


def new_members(df: DataFrame, dim_table: DataFrame, dim: Dimension) -> DataFrame:
    """Attribute tuples of ``df`` that ``dim_table`` lacks (null-safe, text exact)."""
    return missing_members(build_dimension(df, dim), dim_table, dim)


def missing_members(members: DataFrame, dim_table: DataFrame, dim: Dimension) -> DataFrame:
    """Those of ``members``, distinct attribute tuples, that ``dim_table`` lacks."""
    existing = sized_broadcast(dim_table.select(*dim.attributes).distinct(), source=dim_table)
    return members.join(existing, null_safe_on(members, existing, dim.attributes), "left_anti")


def resolve_keys(df: DataFrame, dim_tables: dict, spec: StarSpec, how: str = "inner") -> DataFrame:
    """Add each dimension's key to every row by a null-safe equi-join on
    its attributes. Every row finds exactly one member when the dimensions were
    built from ``df``, so no row is lost or repeated. With ``how="left"`` the dimensions may be
    others; rows without a member keep a null key."""
    out = df
    for dim in spec.dimensions:
        res = resolution_table(dim_tables[dim.name], dim)
        renamed = res.select(F.col(dim.key), *[F.col(a).alias(f"__d_{a}") for a in dim.attributes])
        right = sized_broadcast(renamed, source=dim_tables[dim.name])
        cond = [out[a].eqNullSafe(right[f"__d_{a}"]) for a in dim.attributes]
        out = out.join(right, cond, how).drop(*[f"__d_{a}" for a in dim.attributes])
    return out


def project_fact(df: DataFrame, spec: StarSpec) -> DataFrame:
    """Keep the fact columns with their declared types; integer measures held as
    doubles become null unless whole."""
    exprs = []
    for name, sql_type in spec.fact_columns:
        c = F.col(name)
        if sql_type in ("int", "bigint") and dict(df.dtypes).get(name) in ("double", "float"):
            c = whole_number_to_long(c)
        exprs.append(c.try_cast(sql_type).alias(name))
    return df.select(*exprs)


def additions(members: DataFrame, current: DataFrame, dim: Dimension) -> DataFrame:
    """The rows to append to the dimension ``current`` so that it holds all ``members``: ids go on above its largest."""
    largest = current.agg(F.max(dim.key)).first()[0] or 0
    return number_members(missing_members(members, current, dim), dim, first_id=largest + 1)


def merge_dimension(spark: SparkSession, members: DataFrame, dim: Dimension, path: str) -> tuple:
    """Append the distinct attribute tuples ``members`` that the dimension at ``path`` lacks, with ids
    above its largest id; create it (ids from 1) when absent. Returns (members
    appended, members after)."""
    if table_exists(spark, path):
        current = spark.read.parquet(path)
        before = current.count()
        append(additions(members, current, dim), path)
        after = spark.read.parquet(path).count()
        return after - before, after
    overwrite(number_members(members, dim), path)
    after = spark.read.parquet(path).count()
    return after, after


def load_star(spark: SparkSession, clean: DataFrame, model_dir: str, spec: StarSpec) -> DataFrame:
    """Load ``clean`` into the star under ``model_dir``: merge the dimensions,
    then rewrite the fact. Raises before any write when ``clean`` is empty.
    Returns (table, rows, new_members) for the dimensions and the fact."""
    require_non_empty(clean, "clean table")
    appended, sizes = {}, {}
    members = all_members(clean, spec)
    for dim in spec.dimensions:
        appended[dim.name], sizes[dim.name] = merge_dimension(spark, members[dim.name], dim, f"{model_dir}/{dim.name}")
    dims = {d.name: spark.read.parquet(f"{model_dir}/{d.name}") for d in spec.dimensions}
    fact = build_fact(clean, dims, spec)
    with session_conf(spark, NARROW_ROW_SETTINGS):
        overwrite(fact, f"{model_dir}/{spec.fact}")
    rows = [(d.name, sizes[d.name], appended[d.name]) for d in spec.dimensions]
    rows.append((spec.fact, spark.read.parquet(f"{model_dir}/{spec.fact}").count(), 0))
    return spark.createDataFrame(rows, "table string, rows bigint, new_members bigint")


def build_fact(clean: DataFrame, dim_tables: dict, spec: StarSpec) -> DataFrame:
    """Fact rows: one per clean row, keys resolved, columns projected, ids 1..n."""
    projected = project_fact(resolve_keys(clean, dim_tables, spec), spec)
    with session_conf(clean.sparkSession, NARROW_ROW_SETTINGS):
        numbered = number_once_shuffled(projected, spec.fact_id)
    return numbered.select(spec.fact_id, *[n for n, _ in spec.fact_columns])


def check_keys(fact: DataFrame, dim_tables: dict, spec: StarSpec) -> DataFrame:
    """Key violations: repeated primary keys per table and fact keys without a
    member. Returns (table, check, violations)."""
    rows = []
    for name, table, key in ([(d.name, dim_tables[d.name], d.key) for d in spec.dimensions]
                             + [(spec.fact, fact, spec.fact_id)]):
        rep = (table.groupBy(key).count().where("count > 1")
               .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v")))
        rows.append(rep.select(F.lit(name).alias("table"), F.lit("repeated_key").alias("check"), F.col("v").alias("violations")))
    for d in spec.dimensions:
        keys = dim_tables[d.name].select(d.key).distinct()
        orphans = fact.where(F.col(d.key).isNotNull()).join(keys, d.key, "left_anti")
        missing = fact.where(F.col(d.key).isNull())
        rows.append(orphans.unionByName(missing).agg(F.count(F.lit(1)).alias("v")).select(
            F.lit(spec.fact).alias("table"), F.lit(f"orphan_{d.key}").alias("check"), F.col("v").alias("violations")))
    return reduce(DataFrame.unionByName, rows)


def denormalize(fact: DataFrame, dim_tables: dict, spec: StarSpec) -> DataFrame:
    """Replace every fact key by its member's attributes (left joins: a key
    without a member keeps its row, with null attributes)."""
    out = fact
    for d in spec.dimensions:
        dim = dim_tables[d.name]
        right = sized_broadcast(dim.select(F.col(d.key).alias(f"__k_{d.key}"), *d.attributes))
        out = out.join(right, out[d.key] == right[f"__k_{d.key}"], "left").drop(f"__k_{d.key}")
    return out
