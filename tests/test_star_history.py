"""Repair of a stored star, and drift of deliveries, against plain counting."""

import os
from collections import Counter

from starling.plans import audits, star_history
from starling.plans import crash_schema as cs
from starling.plans.ingest import raw_from_lines
from starling.plans.inputs import csv_lines
from starling.sources.stored_tables import StoredTables
from tests.oracle import assert_same_rows, rows_of_spark

STAR = cs.CRASH_STAR


def test_repair_keeps_members_and_lists_lost_keys(spark, small_dir, tmp_path):
    tables = StoredTables(spark, str(tmp_path))
    for d in STAR.dimensions:
        tables.adopt(d.name, os.path.join(small_dir, f"prev_{d.name}.parquet"))
    fact = spark.read.parquet(os.path.join(small_dir, "prev_hechos_accidentes.parquet"))
    odd = fact.limit(2).selectExpr("* except (id, id_causa, id_clima)", "-id - 1 id", "999999L id_causa", "cast(null as long) id_clima")
    tables.stage(STAR.fact, fact.unionByName(odd))
    tables.commit()
    repaired = {tuple(r) for r in star_history.repair_tables(tables).collect()}
    causes = [r.prim_contributory_cause for r in tables.read("dim_causa").collect()]
    assert len(causes) == len(set(causes)) < spark.read.parquet(os.path.join(small_dir, "prev_dim_causa.parquet")).count()
    assert sorted(tuple(r) for r in tables.read("orphan_keys").where("key = 999999").collect()) == sorted(("dim_causa", r.id, 999999) for r in odd.collect())
    lost = tables.read("orphan_keys").count()
    assert {tuple(r) for r in star_history.repair_tables(tables).collect()} == repaired and tables.read("orphan_keys").count() == lost


def test_drift_of_deliveries(spark, odd_dir):
    history = {(r.source_file, r.line_no): r for r in spark.read.parquet(os.path.join(odd_dir, "crash_reports.parquet")).collect()}.values()
    delivery = raw_from_lines(csv_lines(spark, odd_dir)).collect()
    value = lambda x: None if x != x else x
    want = []
    for c in cs.PROFILED_COLUMNS:
        h, d = Counter(value(r[c]) for r in history), Counter(value(r[c]) for r in delivery)
        new = [v for v in d if v is not None and v not in h]
        apart = sum(abs(h[v] / len(history) - d[v] / len(delivery)) for v in h.keys() | d.keys()) / 2
        want.append((c, len(new), sum(d[v] for v in new), round(h[None] / len(history), 6), round(d[None] / len(delivery), 6), round(apart, 6)))
    assert_same_rows(rows_of_spark(audits.delivery_drift_check(spark, odd_dir)), want)
