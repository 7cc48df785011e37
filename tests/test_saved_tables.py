"""Jobs that write their table: the rows are those of the plain jobs, and a rerun replaces them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blendscope.plans import accuracy, cleaning, quality, reports, saved

from conftest import rows_of

PLAIN = {
    "clean_p2": cleaning, "canonical_additions": cleaning, "blend_accuracy_p1": accuracy, "blend_accuracy_p2": accuracy,
    "plant_comparison": accuracy, "error_log": quality, "quarantine_p2_rows": quality,
}


@pytest.mark.parametrize("job", PLAIN)
def test_table_is_written_and_replaced(spark, data_root, tmp_path, job):
    data, path = f"{data_root}/sf0.001", str(tmp_path / job)
    want = rows_of(getattr(PLAIN[job], job)(spark, data))
    for _ in range(2):
        assert rows_of(getattr(saved, job)(spark, data, path)) == want
    assert spark.read.parquet(path).count() == len(want)


def test_size_band_tolerances(spark, data_root):
    """Every deviation beyond its band's tolerance is flagged, by its excess."""
    found = reports.size_band_tolerance_check(spark, f"{data_root}/sf0.001", {"Small": 0.0, "Med": 0.2, "Large": 1e9})
    rows = found.withColumn("deviation", F.abs("OrderDiff_inPerc")).collect()
    assert {r["Size"] for r in rows} == {"Small", "Med", "Large"}
    for r in rows:
        limit = {"Small": 0.0, "Med": 0.2, "Large": 1e9}[r["Size"]]
        assert r["outside"] == (r["deviation"] > limit) and r["excess"] == pytest.approx(max(r["deviation"] - limit, 0.0))
