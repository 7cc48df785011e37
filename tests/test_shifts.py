"""Shift points against a plain version of the rank test, in one task and split by Spark."""

from __future__ import annotations

import math
import random

import pytest

from blendscope.operators import shifts
from blendscope.plans.shifts import dosing_shift_periods
from blendscope.plans.reports import clean_by_site

from conftest import rows_of

DAYS = 86_400_000_000


def plain_periods(values: list[int]) -> list[list[int]]:
    n = len(values)
    ranks = [sum(v < x for v in values) + (values.count(x) + 1) / 2 for x in values]
    distances = [abs(2 * sum(ranks[:t]) - t * (n + 1)) for t in range(1, n)]
    k = max(distances, default=0)
    if n > 1 and 2 * math.exp(-6 * k**2 / (n**3 + n**2)) < 0.05:
        t = distances.index(k) + 1
        return plain_periods(values[:t]) + plain_periods(values[t:])
    return [values]


def series(rng: random.Random) -> list[int]:
    """Made-up dosing errors whose level changes now and then."""
    return [rng.randint(0, 6) + level for level in rng.choices(range(-8, 8, 4), k=rng.randint(1, 5)) for _ in range(rng.randint(1, 30))]


def test_split_points():
    rng = random.Random(1)
    for _ in range(300):
        values = series(rng)
        starts = shifts.split_points(shifts.np.array(values))
        assert [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])] == plain_periods(values)


@pytest.mark.parametrize("in_task", [1_000_000, 20])
def test_periods_are_the_same_wherever_they_are_split(spark, in_task):
    rng, rows, want = random.Random(2), [], []
    for key in range(6):
        values = series(rng)
        times = sorted(rng.choices(range(0, 9 * DAYS, DAYS // 4), k=len(values)))
        rows += [(key, t, i, v) for i, (t, v) in enumerate(zip(times, values))]
        at = 0
        for part in plain_periods(values):
            want.append((key, times[at], times[at + len(part) - 1], at, len(part), sum(part)))
            at += len(part)
    rng.shuffle(rows)
    found = shifts.shift_periods(spark.createDataFrame(rows, "key long, time long, id long, value long"), ["key"], in_task=in_task)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_common_values_are_ranked_where_they_are(spark, monkeypatch):
    """Tasks stay small although most values are equal, and the periods are the same."""
    monkeypatch.setattr(shifts.lots, "ROWS_PER_TASK", 4)
    test_periods_are_the_same_wherever_they_are_split(spark, 20)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_addition_is_in_one_period(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    periods = dosing_shift_periods(spark, data_dir)
    per_material = periods.groupBy("Site", "MaterialID").agg({"additions": "sum"})
    assert rows_of(per_material) == rows_of(clean_by_site(spark, data_dir).groupBy("Site", "MaterialID").count())
