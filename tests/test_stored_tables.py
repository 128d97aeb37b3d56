"""Stored tables: several appear at once, and a run that fails changes nothing."""

import pytest

from starling.sources.stored_tables import StoredTables


def values(table):
    return sorted(r.id for r in table.collect())


def test_versions_appear_together(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path))
    with pytest.raises(KeyError):
        tables.read("a")
    tables.stage("a", spark.range(2))
    assert values(tables.stage("b", spark.range(3))) == [0, 1, 2] and tables.current() == (0, {})
    assert tables.commit() == 1
    old = tables.read("a")
    tables.stage("a", tables.read("a").union(spark.range(5, 6)))
    assert values(tables.read("a")) == [0, 1]
    assert tables.commit() == 2
    assert values(StoredTables(spark, str(tmp_path)).read("a")) == [0, 1, 5] and values(tables.read("b")) == [0, 1, 2]
    assert values(old) == [0, 1]


def test_failed_run_changes_nothing(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path))
    tables.stage("a", spark.range(2))
    tables.commit()
    broken = StoredTables(spark, str(tmp_path))
    broken.stage("a", spark.range(9))
    with pytest.raises(Exception, match="broken row"):
        broken.stage("b", spark.sql("select raise_error('broken row') id"))
    assert values(tables.read("a")) == [0, 1] and tables.current()[0] == 1
