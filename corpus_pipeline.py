"""From raw documents to token ids: drop toxic documents and near copies, replace
personal data, mix the sources, and encode. Each stage takes (spark, docs, data folder)
and works on all documents that the one before it kept. Ids may be null or repeated: rows are told
apart by ``_row_key``, which the first stage gives them and which holds once its result is written. Names
that start with ``_`` are the pipeline's own; documents may have columns of any other name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm import bpe, mixing, near_duplicates, pseudonyms, toxicity
from starling.llm.tables import saved


#: Columns that the stages add: what tells rows apart, and the training order.
ROW, PLACE = "_row_key", "_place"


def with_row_keys(docs: DataFrame) -> DataFrame:
    return docs if ROW in docs.columns else docs.withColumn(ROW, F.monotonically_increasing_id())


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with row keys that stay the same however often it is read."""
    return docs if ROW in docs.columns else saved(with_row_keys(docs), "row_keys")


def drop_toxic(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the pattern grammar scores under one half."""
    grammar = toxicity.train_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    others = F.struct([c for c in docs.columns if c != "text"]).alias("_others")
    kept = toxicity.match_clauses(docs.select("text", others), grammar).filter("score < 0.5").select("text", "_others.*")
    return with_row_keys(kept.select(docs.columns))


def drop_near_copies(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the first row."""
    docs = keyed(docs)
    groups = near_duplicates.near_duplicates(docs.select(ROW, "text"), ROW).filter(F.col("component_id") == F.col(ROW)).select(ROW)
    return docs.join(groups, ROW, "left_semi")


def replace_personal_data(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    changed = pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark), found="_found")
    return changed.withColumn("n_chars", F.when(F.col("_found") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_sources(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once; small sources' documents up to twice, to even out the mix.
    In training order, which ``_place`` keeps."""
    docs = keyed(docs)
    return docs.join(mixing.mix(docs, ROW).select(ROW, F.col("place").alias(PLACE)), ROW).orderBy(PLACE)


def encode(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with its place in the training order if it has one."""
    place = [F.col(PLACE).alias("place")] if PLACE in docs.columns else []
    return bpe.encode_texts(docs.select("doc_id", "source", *place, "text")).drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
