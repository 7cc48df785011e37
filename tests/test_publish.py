"""The publishing job writes what the single jobs return, and cleaning reads each export once."""

from __future__ import annotations

import re

import pytest

from blendscope.plans import accuracy, cleaning, publish, quality, reports, statistics

from conftest import rows_of

JOBS = {name: getattr(module, name) for module in (cleaning, accuracy, quality, reports, statistics) for name in publish.TABLES if hasattr(module, name)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_equal_those_of_the_single_jobs(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    published = dict(map(tuple, publish.publish_reports(spark, data_dir, str(tmp_path)).collect()))
    assert list(published) == list(publish.TABLES) and len(published) == 15 and set(JOBS) == set(published)
    for name, rows in published.items():
        want = JOBS[name](spark, data_dir)
        got = spark.read.schema(want.schema).parquet(f"{tmp_path}/{name}").select(*want.columns)
        assert got.count() == rows
        assert rows_of(got) == rows_of(want), name


def test_a_rerun_replaces_every_table(spark, data_root, tmp_path):
    first = publish.publish_reports(spark, f"{data_root}/odd", str(tmp_path / "out")).collect()
    empty = str(tmp_path / "exports")
    for name in ("p1_log", "p2_additions", "p2_orders"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    none = dict(map(tuple, publish.publish_reports(spark, empty, str(tmp_path / "out")).collect()))
    assert none.pop("cleaning_retention") == 2 and not any(none.values())
    assert publish.publish_reports(spark, f"{data_root}/odd", str(tmp_path / "out")).collect() == first


@pytest.mark.parametrize("job,exports", [(cleaning.clean_p1, 1), (cleaning.clean_p2, 2)])
def test_cleaning_reads_and_shuffles_each_export_once(spark, data_root, job, exports):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet", plan)) == exports
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= exports
