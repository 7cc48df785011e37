"""Jobs deal large exports to tasks by their number of rows."""

from __future__ import annotations

import pytest

from blendscope.operators import lots as L
from blendscope.plans import cleaning, matched, quality, repairs, reports, rework, running, sensitivity, shifts

JOBS = [
    rework.lot_rework_report,
    reports.abs_error_by_material,
    quality.lots_without_first_batch,
    sensitivity.cleaning_rule_sensitivity,
    matched.error_by_previous_ingredient,
    cleaning.clean_p1,
    reports.batch_accuracy_trend,
    reports.material_consumption_monthly,
    reports.addition_deviation_by_material,
    running.running_order_accuracy,
    repairs.missing_additions_located,
    cleaning.clean_p2,
    shifts.dosing_shift_periods,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tasks_follow_rows(spark, data_root, monkeypatch, capsys, job):
    monkeypatch.setattr(L, "ROWS_PER_TASK", 100)
    job(spark, f"{data_root}/sf0.001").explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_repeated_cleaning_keeps_its_tasks(spark, data_root, monkeypatch):
    monkeypatch.setattr(L, "ROWS_PER_TASK", 20)
    assert cleaning.clean_p2_to_fixpoint(spark, f"{data_root}/sf0.001").rdd.getNumPartitions() > 8
