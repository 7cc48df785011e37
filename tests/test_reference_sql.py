"""Every job with reference SQL returns exactly what the SQL states.

The SQL reads the raw exports row by row with window functions; the jobs use
pre-aggregating Spark plans. Floats are compared at six decimal places.
"""

from __future__ import annotations

import pytest

from blendscope import sinks
from blendscope.streaming import silences
from blendscope.plans import accuracy, cleaning, codes, matched, quality, repairs, reports, rework, running, sensitivity, statistics
from blendscope.plans.reference_sql import reference_jobs

from conftest import reference_rows, rows_of

MODULES = [cleaning, accuracy, quality, reports, statistics, sinks, codes, running, repairs, sensitivity, rework, matched, silences]


def job_function(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", reference_jobs())
def test_job_matches_reference_sql(spark, data_root, folder, job):
    data_dir = f"{data_root}/{folder}"
    df = job_function(job)(spark, data_dir)
    got = rows_of(df)
    want = reference_rows(data_dir, job, df.columns)
    assert len(got) == len(want)
    assert got == want


def test_core_jobs_at_larger_scale(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    for job in ["clean_p1", "clean_p2", "blend_accuracy_p1", "blend_accuracy_p2", "error_log", "plant_comparison"]:
        df = job_function(job)(spark, data_dir)
        assert rows_of(df) == reference_rows(data_dir, job, df.columns), job
