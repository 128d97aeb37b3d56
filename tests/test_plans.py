"""Plan shapes: no Python evaluation, broadcast dimension joins, pruned scans."""

import pytest

from starling.operators.star import build_dimension, number_members, resolve_keys
from starling.plans import audits, profiles
from starling.plans.clean import clean_frame
from starling.plans.inputs import csv_lines
from starling.plans.star_load import STAR
from starling.sources.csv_lines import parse_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [ profiles.value_counts,
                                 profiles.correlation_matrix, profiles.null_counts])
def test_no_python_in_plans(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(n in plan for n in PYTHON_NODES)


def test_dimension_joins_are_broadcast(spark, small_dir):
    clean = clean_frame(spark, small_dir)
    dims = {d.name: number_members(build_dimension(clean, d), d) for d in STAR.dimensions}
    plan = plan_of(resolve_keys(clean, dims, STAR))
    assert plan.count("BroadcastHashJoin") >= len(STAR.dimensions)
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(profiles.damage_label_ranges(spark, small_dir))
    assert "ReadSchema: struct<damage:string>" in plan
    plan = plan_of(profiles.table_shape(spark, small_dir))
    assert "ReadSchema: struct<>" in plan


def test_lines_are_sorted_only_after_they_met(spark, small_dir):
    for lines in (audits.distinct_lines(spark, small_dir), parse_lines(csv_lines(spark, small_dir))):
        assert "Sort" not in plan_of(lines).split("Exchange hashpartitioning(source_file")[1]
