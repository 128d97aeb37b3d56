"""Generic operators on small hand-made tables with hand-worked answers."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starling.operators import profiling as prof
from starling.operators.cleaning import EmptyInputError, dedup_rows, fill_values, impute, require_non_empty
from starling.operators.keys import buckets_for, number_in_order, number_once_shuffled, number_rows
from starling.operators.quantiles import exact_quantiles
from starling.operators.ranking import code_point_order, rank_by_count
from starling.operators.star import data_bytes, sized_broadcast


def nums(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def by_col(df, key="column"):
    return {r[key]: r for r in df.collect()}


def test_mode_lowest_tie_and_median(spark):
    df = nums(spark, [9.0, 9.0, 2.0, 2.0, None])
    assert fill_values(df, {"x": "mode"}) == {"x": 2.0}
    assert fill_values(df, {"x": "median"}) == {"x": 5.5}
    assert fill_values(nums(spark, [None, None]), {"x": "median"}) == {"x": None}
    filled = impute(df, {"x": 2.0}).collect()
    assert sorted(r.x for r in filled) == [2.0, 2.0, 2.0, 9.0, 9.0]


def test_cleaning_order_example(spark):
    # Mode and median must be taken before de-duplication.
    df = spark.createDataFrame([(501.0, 1500.0), (501.0, 1500.0), (501.0, 1500.0), (1500.0, None),
                                (1500.0, None), (1501.0, 3000.0), (None, None)], "a double, b double")
    assert fill_values(df, {"a": "mode", "b": "median"}) == {"a": 501.0, "b": 1500.0}


def test_dedup_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    assert dedup_rows(df).count() == 2
    assert prof.duplicate_rows(df).first()[0] == 1
    assert prof.duplicate_rows(df.limit(0)).first()[0] == 0


def test_preview_shuffles_only_what_it_shows(spark):
    """More copies of the first keys than rows are shown; nulls come first."""
    keys = [(None, 3), ("a", None), ("a", 2)] * 7 + [("b", i) for i in range(50)]
    df = spark.createDataFrame([(*k, f"{k}") for k in keys], "f string, n long, v string").repartition(4)
    order = lambda k: [(x is not None, x or 0) for x in k]
    for n in (1, 2, 5, 100):
        out = prof.preview_distinct(df, ["f", "n"], n)
        assert [tuple(r) for r in out.collect()] == [(*k, f"{k}") for k in sorted(set(keys), key=order)[:n]]
    assert prof.preview_distinct(df.limit(0), ["f", "n"]).columns == df.columns and prof.preview_distinct(df.limit(0), ["f", "n"]).isEmpty()
    assert "<=" in prof.preview_distinct(df, ["f", "n"])._jdf.queryExecution().optimizedPlan().toString()


def test_require_non_empty(spark):
    with pytest.raises(EmptyInputError):
        require_non_empty(nums(spark, []), "clean")


def test_describe_numeric_quartiles(spark):
    r = by_col(prof.describe_numeric(nums(spark, [1.0, 2.0, 3.0, 10.0, None]), ["x"]))["x"]
    assert (r["count"], r["mean"], r["min"], r["max"]) == (4, 4.0, 1.0, 10.0)
    assert r["std"] == pytest.approx(4.0825, abs=1e-4)
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)
    empty = by_col(prof.describe_numeric(nums(spark, [None]), ["x"]))["x"]
    assert empty["count"] == 0 and empty["q50"] is None and empty["mean"] is None


def test_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0, 3.0), (2.0, 7.0, 3.0), (3.0, 6.0, 3.0), (40.0, None, 3.0)],
                               "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x for x in prof.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")]["r"] == pytest.approx(0.5) and r[("b", "a")]["r"] == pytest.approx(0.5)
    assert r[("a", "b")]["n"] == 3 and r[("a", "a")]["n"] == 4
    assert r[("a", "a")]["r"] == 1.0 and r[("a", "c")]["r"] is None and r[("c", "c")]["r"] is None
    assert len(r) == 9


def test_boxplot(spark):
    df = nums(spark, [1.0, 2.0, 3.0, 10.0])
    s = by_col(prof.boxplot_stats(df, ["x"]))["x"]
    assert (s["lower_fence"], s["upper_fence"]) == (-2.75, 9.25)
    assert (s["lower_whisker"], s["upper_whisker"], s["outliers"]) == (1.0, 4.75, 1)
    out = prof.boxplot_outliers(df, ["x"]).collect()
    assert [(o["value"], o["rows"]) for o in out] == [(10.0, 1)]


def test_histogram_bins(spark):
    rows = prof.histogram_bins(nums(spark, [1.0, 2.0, 3.0, 10.0]), ["x"], 3).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in rows] == [(1.0, 4.0, 3), (4.0, 7.0, 0), (7.0, 10.0, 1)]
    const = prof.histogram_bins(nums(spark, [5.0, 5.0]), ["x"], 30).orderBy("bin").collect()
    assert const[0]["lower"] == 4.5 and const[-1]["upper"] == 5.5 and sum(r["count"] for r in const) == 2
    assert prof.histogram_bins(nums(spark, [None]), ["x"], 30).count() == 0


def test_kde_matches_direct_sum(spark):
    vals = [1.0, 2.0, 3.0, 10.0]
    rows = prof.kde(nums(spark, vals), ["x"], 200, 30).orderBy("point").collect()
    n = len(vals)
    mean = sum(vals) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = sd * n ** -0.2
    assert h == pytest.approx(3.0939, abs=1e-4)
    assert len(rows) == 200 and rows[0]["x"] == 1.0 and rows[-1]["x"] == 10.0
    for r in rows[::37]:
        d = sum(math.exp(-(((r["x"] - v) / h) ** 2) / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(d, rel=1e-12)
        assert r["scaled"] == pytest.approx(d * n * 9.0 / 30, rel=1e-12)
    assert prof.kde(nums(spark, [4.0, 4.0]), ["x"]).count() == 0


@pytest.mark.parametrize("most_sorted", [1, 16, 10_000])
def test_exact_quantiles_many_values(spark, most_sorted):
    vals = [float(v) for v in range(1, 1002)] + [7.0] * 500 + [None, -math.inf, -1e300, 1e300]
    got = {r["p"]: r["value"] for r in exact_quantiles(nums(spark, vals), ["x"], [0.0, 0.1, 0.33, 0.5, 0.9, 1.0],
                                                       most_sorted=most_sorted).collect()}
    s = sorted(v for v in vals if v is not None)
    assert got.pop(0.0) == -math.inf
    for p, v in got.items():
        pos = (len(s) - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        assert v == pytest.approx(s[lo] + (pos - lo) * (s[hi] - s[lo]), abs=1e-9)
    assert len(got) == 5


def test_number_rows_dense_repeatable_and_skewed(spark):
    # One row repeated far beyond the expansion chunk, plus odd rows with nulls.
    rows = [(i % 7, None if i % 3 == 0 else "a") for i in range(50)] + [(99, "hot")] * 70_000
    df = spark.createDataFrame(rows, "x int, y string")
    a = number_rows(df, "id")
    stats = a.agg(F.count("*"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(stats) == (70_050, 70_050, 1, 70_050)
    b = number_rows(df.repartition(5), "id")
    key = lambda r: (r["id"], r["x"], r["y"])
    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))
    c = number_rows(spark.createDataFrame([(1,), (2,)], "x int"), "id", first_id=11)
    assert sorted(r["id"] for r in c.collect()) == [11, 12]


def test_buckets_grow_with_the_table(spark):
    assert [buckets_for(n) for n in (0, 10**6, 256 * 10**6, 256 * 10**6 + 1, 10**12)] == [256, 256, 256, 512, 1 << 20]
    df = spark.range(1000).withColumn("x", F.col("id") % 300).drop("id")
    for buckets in (4, 512):
        ids = [[tuple(r) for r in number_rows(part, "id", buckets=buckets).orderBy("id").collect()] for part in (df, df.repartition(3))]
        assert ids[0] == ids[1] and [r[0] for r in ids[0]] == list(range(1, 1001))


def test_broadcast_is_decided_by_bytes(spark):
    df = spark.createDataFrame([("a" * 1000,), (None,)], "x string")
    assert data_bytes(df) == 1032
    assert "ResolvedHint" in sized_broadcast(df, 1032)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in sized_broadcast(df, 1031)._jdf.queryExecution().analyzed().toString()


def test_number_once_shuffled(spark):
    rows = [(i % 700, None if i % 5 else f"t{i % 3}", float(i % 2)) for i in range(2000)] + [(7, "hot", 0.5)] * 3000
    df = spark.createDataFrame(rows, "a int, b string, c double")
    first, again = ([tuple(r) for r in number_once_shuffled(part, "id").orderBy("id").collect()] for part in (df, df.repartition(5)))
    assert first == again and [r[0] for r in first] == list(range(1, 5001))
    assert Counter(r[1:] for r in first) == Counter(rows)
    assert number_once_shuffled(df.limit(0), "id").collect() == []


def test_number_in_order(spark):
    rows = [("b", 5), ("a", 3), ("a", 1), ("b", 2), (None, 4)]
    df = spark.createDataFrame(rows, "f string, n long")
    out = number_in_order(df, ["f"], "n", "id", block_size=2).orderBy("id").collect()
    assert [(r["f"], r["n"]) for r in out] == [(None, 4), ("a", 1), ("a", 3), ("b", 2), ("b", 5)]
    assert [r["id"] for r in out] == [1, 2, 3, 4, 5]


def test_rank_by_count(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", 9), ("d", 1)], "k string, n long")
    out = {r["k"]: r["rank"] for r in rank_by_count(df, "n", [code_point_order("k")]).collect()}
    assert out == {"c": 1, "a": 2, "b": 3, None: 4, "d": 5}


def test_value_counts_and_distinct(spark):
    df = spark.createDataFrame([("x", 2.0, 1), ("x", 2.0, 1), ("y", None, 2), (None, 1.5, 2)],
                               "t string, d double, i int")
    vc = {(r["column"], r["value"]): (r["count"], r["rank"]) for r in prof.value_counts(df, ["t", "d", "i"]).collect()}
    assert vc[("d", "2.0")] == (2, 1) and vc[("d", "1.5")] == (1, 2)
    assert vc[("i", "1")] == (2, 1) and vc[("i", "2")] == (2, 2)
    assert ("t", None) not in vc
    dc = {r["column"]: r["distinct"] for r in prof.distinct_counts(df, ["t", "d", "i"]).collect()}
    assert dc == {"t": 2, "d": 2, "i": 2}


def test_null_counts_include_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.0, "a")], "d double, s string")
    assert {r["column"]: r["nulls"] for r in prof.null_counts(df).collect()} == {"d": 1, "s": 1}


def test_ranks_split_a_tie_group(spark):
    """Nearly all values are equally frequent; their ranks still follow the text, over several ranges."""
    rows = [("x", f"v{i:05}", 1) for i in range(3000)] + [("x", "top", 9), ("y", None, 1), ("y", "a", 1)]
    df = spark.createDataFrame(rows, "g string, v string, n long").repartition(3)
    ranked = rank_by_count(df, "n", [F.col("v").asc_nulls_last()], ["g"])
    got = {(r.g, r.v): r["rank"] for r in ranked.collect()}
    assert got == {("x", "top"): 1, ("y", "a"): 1, ("y", None): 2} | {("x", f"v{i:05}"): i + 2 for i in range(3000)}


def test_numbers_as_text(spark):
    df = spark.createDataFrame([(10000000.0,), (-0.0,), (0.0,), (1.5,), (None,), (123456789012.25,), (0.0001,)], "x double")
    got = {r.value: r["count"] for r in prof.value_counts(df, ["x"]).collect()}
    assert got == {"10000000.0": 1, "0.0": 2, "1.5": 1, "123456789012.25": 1, "0.0001": 1}
    assert prof.distinct_counts(df, ["x"]).first()["distinct"] == 5
    nan = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "x double")
    assert tuple(prof.describe_numeric(nan, ["x"]).first())[1:3] == (2, 2.0)


def test_repeated_rows_are_found_without_moving_them(spark):
    rows = [("a", "b:", 0.0), ("a", "b:", -0.0), ("ab:", "", 0.0), (None, "-", 1.5), ("-", None, 1.5), (None, "-", 1.5), (None, None, float("nan")), (None, None, float("nan"))]
    repeated = prof.duplicate_rows(spark.createDataFrame(rows, "p string, q string, n double"))
    assert repeated.first()[0] == 3
    assert "hashpartitioning(__digest" in repeated._jdf.queryExecution().executedPlan().toString()
