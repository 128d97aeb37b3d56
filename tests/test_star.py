"""Star invariants: one fact row per clean row, no orphans, null keys kept,
repeatable keys, incremental loads that keep ids and add only new members."""

import pytest
from pyspark.sql import functions as F

from starling.operators.cleaning import EmptyInputError
from starling.operators.star import check_keys, denormalize, load_star
from starling.plans import crash_schema as cs
from starling.plans.clean import clean_frame
from starling.plans.star_load import STAR, STAR_CLEAN_COLUMNS, read_star
from starling.session import run_dir
from tests.oracle import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    path = f"{run_dir(spark, 'test_star')}/clean"
    clean_frame(spark, small_dir).write.parquet(path)
    return spark.read.parquet(path)


def test_star_round_trip(spark, clean):
    model = f"{run_dir(spark, 'test_star')}/model"
    counts = {r["table"]: r for r in load_star(spark, clean, model, STAR).collect()}
    assert counts[STAR.fact]["rows"] == clean.count()
    fact, dims = read_star(spark, model)
    for d in STAR.dimensions:
        ids = [r[0] for r in dims[d.name].select(d.key).collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1))
        assert dims[d.name].select(*d.attributes).distinct().count() == len(ids)
    assert sorted(r.id for r in fact.select("id").collect()) == list(range(1, clean.count() + 1))
    assert {r["check"]: r["violations"] for r in check_keys(fact, dims, STAR).collect()}.keys()
    assert all(r["violations"] == 0 for r in check_keys(fact, dims, STAR).collect())
    flat = denormalize(fact, dims, STAR)

    def shaped(df):
        return df.select(*[F.col(c).cast("double").alias(c) if c in cs.INJURY_COLUMNS else F.col(c)
                           for c in STAR_CLEAN_COLUMNS])
    assert_same_rows(rows_of_spark(shaped(flat)), rows_of_spark(shaped(clean)))
    # A rerun into the same folder keeps every key and adds nothing.
    before = sorted(rows_of_spark(dims["dim_tiempo"]))
    again = {r["table"]: r for r in load_star(spark, clean, model, STAR).collect()}
    assert all(again[t]["new_members"] == 0 for t in again)
    assert sorted(rows_of_spark(spark.read.parquet(f"{model}/dim_tiempo"))) == before
    # A fresh load numbers the same way (repeatable).
    model2 = f"{run_dir(spark, 'test_star')}/model"
    load_star(spark, clean, model2, STAR)
    assert sorted(rows_of_spark(spark.read.parquet(f"{model2}/dim_tiempo"))) == before


def test_new_cause_gets_one_new_key(spark, clean):
    model = f"{run_dir(spark, 'test_star')}/model"
    load_star(spark, clean, model, STAR)
    causa_before = rows_of_spark(spark.read.parquet(f"{model}/dim_causa"))
    # A made-up cause that no crash in the data carries.
    extra = clean.limit(1).withColumn("prim_contributory_cause", F.lit("NEW CAUSE FOR TEST"))
    counts = {r["table"]: r for r in load_star(spark, clean.unionByName(extra), model, STAR).collect()}
    assert counts["dim_causa"]["new_members"] == 1
    causa_after = rows_of_spark(spark.read.parquet(f"{model}/dim_causa"))
    assert set(causa_before) <= set(causa_after)
    new = [r for r in causa_after if r not in causa_before]
    assert new[0][0] == max(r[0] for r in causa_before) + 1


def test_null_attributes_resolve(spark, clean):
    nulls = clean.where(F.col("weather_condition").isNull())
    assert nulls.count() > 0
    model = f"{run_dir(spark, 'test_star')}/model"
    load_star(spark, clean, model, STAR)
    fact, dims = read_star(spark, model)
    assert fact.where(F.col("id_clima").isNull()).count() == 0


def test_empty_clean_raises_before_writing(spark, clean):
    model = f"{run_dir(spark, 'test_star')}/model"
    with pytest.raises(EmptyInputError):
        load_star(spark, clean.limit(0), model, STAR)
    from starling.sources.tables import table_exists
    assert not table_exists(spark, f"{model}/dim_lesion")


def test_daily_chain_second_run_changes_nothing(spark, small_dir):
    from starling.plans.inputs import raw_reports_path
    from starling.plans.jobs import run_daily_chain
    from starling.plans.star_load import seed_previous_dimensions
    base = run_dir(spark, "test_daily")
    seed_previous_dimensions(spark, small_dir, f"{base}/model")
    first = run_daily_chain(spark, small_dir, raw_reports_path(small_dir), base)
    dims_before = {d.name: sorted(rows_of_spark(spark.read.parquet(f"{base}/model/{d.name}"))) for d in STAR.dimensions}
    second = run_daily_chain(spark, small_dir, raw_reports_path(small_dir), base)
    assert first == second
    for d in STAR.dimensions:
        assert sorted(rows_of_spark(spark.read.parquet(f"{base}/model/{d.name}"))) == dims_before[d.name]
    counts = dict(first)
    assert counts["hechos_accidentes"] == counts["clean"]
