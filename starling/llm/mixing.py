"""Mix sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent: at 1 the mix is as found,
at 0 all sources weigh the same. The exponent is found by bisection, as the
flattest mix in which no source repeats more than ``most_repeats`` times as often as
another, or as the mix whose entropy is a target share of the highest. Weights
become documents in this way: every source is read in whole passes, then a part of one more until
its budget is met, each pass in a new order by hash. Each pass is cut into blocks of
about ``BLOCK_TOKENS``, and all sources' blocks are spread evenly over the output,
so every stretch of it holds the target mix.

The budget is the least with which the most plentiful source is read once in full: no
document is left out. A document's tokens are its words; one without words counts as one token. Documents with a
null source form a source of their own. Repeated ids are separate documents. An empty table gives an
empty mix.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.tables import saved

MOST_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
#: The exponent is found to this precision; each round of the search tries this many values at once.
PRECISION, TRIES = 1e-6, 16


def words(text: str = "text") -> Column:
    return F.greatest(F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S++")), F.lit(0)).cast("long"), F.lit(1))


def _measures(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent: the mix's entropy as a share of the highest, and how often the most repeated source
    is read for one reading of the least repeated."""
    columns = []
    for i, e in enumerate(exponents):
        powered = F.pow("share", F.lit(e))
        columns += [F.sum(powered).alias(f"s{i}"), F.sum(powered * F.lit(e) * F.log("share")).alias(f"l{i}")]
    r = shares.agg(F.count("*").alias("n"), F.min("share").alias("low"), F.max("share").alias("high"), F.log(F.count("*")).alias("top"), *columns).first()
    entropy = lambda i: (log(r[f"s{i}"]) - r[f"l{i}"] / r[f"s{i}"]) / r["top"] if r["n"] > 1 else 1.0
    return [(entropy(i), (r["high"] / r["low"]) ** (1 - e)) for i, e in enumerate(exponents)]




def find_exponent(shares: DataFrame, most_repeats: float | None = MOST_REPEATS, entropy: float | None = None) -> float:
    """The smallest exponent from 0 to 1 that keeps to ``most_repeats``, or the largest whose mix reaches ``entropy``."""
    low, high = 0.0, 1.0
    fits = (lambda e, r: e < entropy) if entropy is not None else (lambda e, r: r <= most_repeats)
    if fits(*_measures(shares, [0.0])[0]):
        return 0.0
    while high - low > PRECISION:
        tried = [low + (high - low) * (i + 1) / TRIES for i in range(TRIES)]
        first = next((i for i, m in enumerate(_measures(shares, tried)) if fits(*m)), TRIES - 1)
        low, high = tried[first] - (high - low) / TRIES, tried[first]
    return high


def mix(df: DataFrame, key: str = "doc_id", source: str = "source", tokens: Column | None = None, most_repeats: float | None = MOST_REPEATS,
        entropy: float | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """(key, source, tokens, pass, place, weight): each document as often as the mix has it. Reading by ``place``, from 0 to 1,
    gives the training order."""
    docs = saved(df.select(key, F.col(source).alias("source"), (words() if tokens is None else tokens).alias("tokens")), "token_counts")
    totals = docs.groupBy("source").agg(F.sum("tokens").alias("total"))
    grand = docs.agg(F.sum("tokens")).first()[0]
    shares = saved(totals.withColumn("share", F.col("total") / F.lit(grand or 1)), "shares")
    exponent = find_exponent(shares, most_repeats, entropy) if grand else 1.0
    scale = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max(F.pow("share", F.lit(1 - exponent)))).first()
    # passes of a source: its weight over its share, so that the largest source has exactly one
    plan = shares.select(F.col("source").alias("s"), "total", (F.pow("share", F.lit(exponent)) / F.lit(scale[0] or 1.0)).alias("weight"),
                         F.round(F.pow("share", F.lit(exponent - 1)) * F.lit(scale[1] or 1.0), 9).alias("passes"))
    blocks = F.greatest(F.ceil(F.col("total") / block_tokens), F.lit(1))
    drawn = (docs.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
             .withColumn("draw", F.xxhash64(key, "tokens", "pass", F.lit(seed)))
             .withColumn("block", F.pmod("draw", blocks)))
    # where each block begins: one row for each million tokens
    sizes = drawn.groupBy("source", "pass", "block").agg(F.sum("tokens").alias("size"), F.first("passes").alias("passes"), F.first("total").alias("total"))
    before = F.sum("size").over(Window.partitionBy("source", "pass").orderBy("block")) - F.col("size")
    begins = sizes.select(F.col("source").alias("s"), F.col("pass").alias("p"), F.col("block").alias("b"), before.alias("before"), (before + F.col("size")).alias("after"))
    placed = drawn.join(begins, F.col("source").eqNullSafe(F.col("s")) & (F.col("pass") == F.col("p")) & (F.col("block") == F.col("b"))).drop("s", "p", "b")
    # a last pass ends inside one block; only that block's documents are added up one by one
    budget = F.when(F.col("pass") + 1 > F.col("passes"), (F.col("passes") - F.col("pass")) * F.col("total")).otherwise(F.col("total"))
    placed = placed.withColumn("budget", budget).filter("before < budget")
    within = F.sum("tokens").over(Window.partitionBy("source", "pass", "block").orderBy("draw", key)) - F.col("tokens")
    cut = placed.filter("after > budget").withColumn("within", within).filter("before + within < budget").drop("within")
    rows = placed.filter("after <= budget").unionByName(cut)
    spread = (F.col("pass") + (F.col("before") + (F.xxhash64("draw") / F.lit(2.0**64) + 0.5) * (F.col("after") - F.col("before"))) / F.col("total")) / F.col("passes")
    return rows.select(key, "source", "tokens", "pass", F.least(spread, F.lit(1.0)).alias("place"), "weight")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """The documents in a mix that evens out the sources, reading none more than twice as often as another."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
