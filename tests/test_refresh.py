"""The refresh of all stored tables from new deliveries."""

import os

import pytest

from starling.plans import crash_schema as cs
from starling.plans import ingest, jobs
from starling.plans.inputs import csv_lines, previous_dimension

STAR = cs.CRASH_STAR


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_refresh_then_again(spark, folder, tmp_path, monkeypatch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tables = jobs.stored_history(spark, data_dir, str(tmp_path / "tables"))
    lines = csv_lines(spark, data_dir)

    def fail(*_):
        raise RuntimeError("stopped")

    # A run that stops at its last step leaves every table as it was.
    state = tables.current()
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "build_fact", fail)
        with pytest.raises(RuntimeError):
            jobs.refresh_tables(tables, lines)
    assert tables.current() == state

    first = {name: (before, after) for name, before, after in jobs.refresh_tables(tables, lines)}
    raw = spark.read.parquet(os.path.join(data_dir, "crash_reports.parquet"))
    keys = raw.select("source_file", "line_no").distinct().count()
    assert first["raw"] == (raw.count(), keys + ingest.raw_from_lines(lines).count())
    assert first["hechos_accidentes"][1] == first["clean"][1] == tables.read("clean").count() > first["clean"][0]
    for d in STAR.dimensions:
        old, new = (sorted(map(tuple, t.select(d.key, *d.attributes).collect()), key=str) for t in (previous_dimension(spark, data_dir, d.name), tables.read(d.name)))
        assert first[d.name] == (len(old), len(new)) and set(old) <= set(new)
        members = tables.read("clean").select(*d.attributes).distinct()
        assert members.exceptAll(tables.read(d.name).select(*d.attributes).distinct()).isEmpty()

    assert jobs.refresh_tables(tables, lines) == [(name, after, after) for name, (_, after) in first.items()]
