"""Repeated reports and frequent patterns against plain counting."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starling.plans import audits, patterns
from starling.plans import crash_schema as cs
from starling.plans.clean import clean_frame
from tests.oracle import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_probable_repeats(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = {(r.source_file, r.line_no): r for r in spark.read.parquet(os.path.join(data_dir, "crash_reports.parquet")).collect() if r.crash_date}
    loose = {"crash_date", "damage", "crash_hour", "crash_day_of_week", "crash_month", "weather_condition"}
    alike = defaultdict(list)
    for r in lines.values():
        weather = None if r.weather_condition is None else r.weather_condition.strip().lower()
        alike[r.source_file, weather, *(r[c] for c in cs.SOURCE_COLUMNS if c not in loose)].append(r)
    want = []
    for group in alike.values():
        crash = {r.line_no: r.line_no for r in group}
        for a, b in combinations(group, 2):
            if abs((a.crash_date - b.crash_date).total_seconds()) <= 600:
                old, new = crash[a.line_no], crash[b.line_no]
                crash = {line: new if c == old else c for line, c in crash.items()}
        for c in set(crash.values()):
            first, *rest = sorted((r for r in group if crash[r.line_no] == c), key=lambda r: (r.crash_date, r.line_no))
            want += [(r.source_file, r.line_no, first.line_no, round((r.crash_date - first.crash_date).total_seconds() / 60, 6), r.damage == first.damage) for r in rest]
    assert want
    assert_same_rows(rows_of_spark(audits.probable_repeat_reports(spark, data_dir)), want)


def counted(rows: list, columns, rarity: int) -> list:
    sets = Counter(s for r in rows for n in range(1, len(columns) + 1) for s in combinations([f"{c}={r[c]}" for c in columns if r[c] is not None], n))
    out = []
    for s, n in sets.items():
        if len(s) > 1 and n * rarity >= len(rows):
            chance = 1.0
            for item in s:
                chance *= sets[item,] / len(rows)
            out.append((s, n, round(n / len(rows), 6), round(n / len(rows) / chance, 6)))
    return out


def test_condition_patterns(spark, odd_dir):
    columns = patterns.PATTERN_COLUMNS[1:6]
    clean = clean_frame(spark, odd_dir).select(*columns)
    want = counted(clean.collect(), columns, 100)
    assert max(len(s) for s, *_ in want) > 2
    assert_same_rows(rows_of_spark(patterns.frequent_patterns(clean, columns)), want)


def test_patterns_at_the_limit(spark):
    rows = [("a=b", "x", None)] * 7 + [("c", "y", "z")] * 6 + [(None, None, None)] * 687
    df = spark.createDataFrame(rows, "p string, q string, r string")
    assert rows_of_spark(patterns.frequent_patterns(df, ["p", "q", "r"])) == [(("p=a=b", "q=x"), 7, 0.01, 100.0)]
    assert patterns.frequent_patterns(df.limit(0), ["p", "q", "r"]).count() == 0


@pytest.mark.parametrize("query", [audits.duplicate_groups, audits.probable_repeat_reports])
def test_lines_are_compared_without_their_texts(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange" in line or "Join" in line]
    assert moved and not any("prim_contributory_cause" in line for line in moved)
