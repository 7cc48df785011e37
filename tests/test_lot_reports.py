"""Reports on single lots, worked by hand. All lots are made up for these tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blendscope.operators.plants import P1, P2
from blendscope.plans import accuracy, codes, matched, repairs, reports, rework, running, sensitivity
from blendscope.plans.stages import stages_from_canonical

from conftest import rows_of

A, B, C = 115102, 112221, 118805


@pytest.fixture
def stages(spark):
    def build(plant, rows):
        """Rows of (record, lot, batch, ingredient, target, actual), logged one minute apart."""
        timed = [(*r, datetime(2019, 3, 1, 10 + i // 60, i % 60)) for i, r in enumerate(rows)]
        raw = spark.createDataFrame(timed, "record_id long, LOT_NUM long, BATCH_NUM int, MaterialID long, TARGET double, ACTUAL double, END_TIME timestamp_ntz")
        complete = F.forall(F.array(*(F.col(c).isNotNull() for c in raw.columns)), lambda x: x)
        return stages_from_canonical(raw.withColumns({"TRGT_WGHT": F.lit(200.0), "complete": complete}), plant)

    return build


def test_interchangeable_codes(spark):
    """2 and 3 are each found beside {1} and beside {1, 9}; 3 and 9 beside {1, 2} never."""
    contents = [([1, 2], 4), ([1, 3], 1), ([1, 2, 9], 2), ([1, 3, 9], 5), ([2, 3], 1), ([7], 3), ([8], 3)]
    found = {(r["code_a"], r["code_b"]): tuple(r)[2:] for r in codes.interchangeable_codes(spark.createDataFrame(contents, "codes array<long>, batches long")).collect()}
    assert found[2, 3] == (2, 6, 6, 1)
    assert found[1, 2] == (1, 1, 1, 6)  # beside {3}
    assert (7, 8) not in found  # nothing else is in their batches
    assert set(found) == {(2, 3), (1, 2), (1, 3)}


def test_running_accuracy_fills_batches_that_lack_an_ingredient(stages):
    rows = [(1, 5, 1, A, 90.0, 91.0), (2, 5, 1, B, 10.0, 9.0), (3, 5, 2, A, 90.0, 100.0), (4, 5, 2, C, 10.0, 0.0), (5, 5, 4, A, 90.0, 109.0), (6, 5, 4, B, 10.0, 91.0)]
    got = {(r["BATCH_NUM"], r["MaterialID"]): (r["IngredWeight"], r["ActTotalOrderWt"], r["OrderDiff_inPerc"]) for r in running.running_accuracy(stages(P1, rows).clean, P1).collect()}
    assert got == {
        (1, A): (91.0, 100.0, 1.0), (1, B): (9.0, 100.0, -1.0),
        (2, A): (191.0, 200.0, 5.5), (2, B): (9.0, 200.0, -5.5), (2, C): (0.0, 200.0, -10.0),
        (4, A): (300.0, 400.0, -15.0), (4, B): (100.0, 400.0, 15.0), (4, C): (0.0, 400.0, -10.0),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_running_accuracy_ends_with_the_accuracy_job(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    running_rows = running.running_order_accuracy(spark, data_dir)
    last = running_rows.groupBy("Site", "LOT_NUM").agg(F.max("BATCH_NUM").alias("BATCH_NUM"))
    columns = ["Site", "LOT_NUM", "MaterialID", "IngredWeight", "ActTotalOrderWt", "OrderDiff_inPerc"]
    assert rows_of(running_rows.join(last, last.columns).select(columns)) == rows_of(accuracy.accuracy_by_site(spark, data_dir).select(columns))


def test_missing_runs(stages):
    """B lacks batches 1, 3 and 4, and 6; nothing at all was logged for batch 4. In batch 3 its weight went to A."""
    rows = [(1, 5, 1, A, 90.0, 90.0), (2, 5, 2, A, 90.0, 90.0), (3, 5, 2, B, 10.0, 9.0), (4, 5, 3, A, 90.0, 100.0), (5, 5, 5, A, 90.0, 90.0),
            (6, 5, 5, B, 10.0, 9.0), (7, 5, 6, A, 90.0, None), (8, 5, 6, 0, 1.0, 1.0), (9, 6, 1, A, 1.0, 1.0), (9, 6, 1, A, 1.0, 1.0)]
    assert rows_of(repairs.missing_runs(stages(P2, rows).groups)) == sorted(
        [(5, B, 1, 1, 10.0, 0.0), (5, B, 3, 4, 10.0, 10.0), (5, B, 6, 6, 10.0, 0.0), (5, A, 4, 4, 90.0, None)], key=lambda r: tuple((x is None, str(x)) for x in r)
    )


def test_salvaged_lot(stages):
    """Batch 1 lacks B and batch 3 weighs far too much, so batch 2 is the recipe."""
    rows = [(1, 5, 1, A, 90.0, 90.0), (2, 5, 2, A, 80.0, 70.0), (3, 5, 2, B, 20.0, 30.0), (4, 5, 3, A, 80.0, 5000.0), (5, 5, 3, B, 20.0, 20.0), (6, 6, 1, 0, 1.0, 1.0)]
    assert rows_of(repairs.salvaged_accuracy(stages(P2, rows))) == [(5, B, 1, 2, 30.0, 100.0, 10.0), (5, A, 1, 2, 70.0, 100.0, -10.0)]


def test_rule_sensitivity_agrees_with_the_reports(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    found = {(r["Site"], r["scenario"]): r for r in sensitivity.cleaning_rule_sensitivity(spark, data_dir).collect()}
    assert len(found) == 14
    for r in reports.abs_error_by_site(spark, data_dir).collect():
        own = found[r["Site"], "own"]
        assert own["n"] == r["n"] and own["mean_abs"] == pytest.approx(r["mean_abs"], abs=1e-9)
    assert tuple(found["P2", "own"])[2:] == tuple(found["P2", "all"])[2:]
    for (site, _), r in found.items():
        assert found[site, "all"]["lots"] <= r["lots"] <= found[site, "none"]["lots"]


def test_rework_is_told_from_faults(spark):
    time = datetime(2019, 3, 1, 10)
    rows = [
        (1, 1, 1, A, 5.0), (2, 1, 1, A, 7.0), (3, 1, 1, A, None), (4, 1, 1, A, 6.5),  # weighed again, twice
        (5, 2, 1, A, 5.0), (6, 2, 1, A, 5.0),  # logged twice
        (7, 3, 1, A, 5.0), (7, 3, 1, A, 5.0),  # sent twice
        (8, 4, 1, 112086, 5.0), (9, 4, 1, A, 5.5),  # two codes of one ingredient
        (10, 5, None, A, 5.0), (11, 5, None, A, 6.0), (12, 5, 1, None, 5.0), (13, 5, 1, None, 5.0),  # match nothing
    ]
    records = spark.createDataFrame([("P1", *r, time) for r in rows], "Site string, record_id long, LOT_NUM long, BATCH_NUM int, MaterialID long, weight double, END_TIME timestamp_ntz")
    found = {r["LOT_NUM"]: (r["reweighs"], r["changed"], r["fault"]) for r in rework.rework_by_lot(records).collect()}
    assert found == {1: (1, 1_500_000, False), 2: (0, 0, True), 3: (0, 0, True), 4: (0, 0, True), 5: (0, 0, False)}


def test_previous_ingredient(stages):
    """Each addition follows the one logged a minute before; the first follows nothing."""
    rows = [(1, 5, 1, A, 90.0, 91.0), (2, 5, 1, B, 10.0, 9.0), (3, 5, 2, A, 90.0, 93.0), (4, 5, 2, B, 10.0, None), (5, 5, 3, A, 90.0, 90.5), (6, 5, 3, B, 10.0, 9.5), (7, 5, 3, B, 10.0, 9.0), (8, 6, 1, C, 1.0, 1.0)]
    got = {(r["MaterialID"], r["previous_material"]): (r["additions"], r["sum"]) for r in matched.errors_after(stages(P1, rows)).collect()}
    assert got == {(B, A): (2, -1_500_000), (A, B): (2, 3_500_000)}


def test_closest_lots(spark):
    schema = "LOT_NUM long, recipe string, size long, mean_abs double"
    older = spark.createDataFrame([(9, "1-2", 100, 0.1), (4, "1-2", 120, 0.2), (3, "1-2", 120, 0.3), (8, "1", 111, 0.4)], schema)
    newer = spark.createDataFrame([(1, "1-2", 110, 1.0), (2, "1-2", 109, 1.0), (3, "1-2", 900, 1.0), (4, "1-2", 120, 1.0), (5, "1", 1, 1.0), (6, "7", 1, 1.0)], schema)
    found = {r["LOT_NUM"]: r["match"] and r["match"]["lot"] for r in matched.closest_lots(newer, older).collect()}
    assert found == {1: 3, 2: 9, 3: 3, 4: 3, 5: 8, 6: None}


def test_lookup_of_a_lot_that_exists(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = accuracy.blend_accuracy_p2(spark, data_dir)
    lot = rows.agg(F.min("LOT_NUM")).first()[0]
    found = rows_of(accuracy.lookup_lot(spark, data_dir, lot))
    assert found and found == rows_of(rows.where(F.col("LOT_NUM") == lot))


def test_panel_of_all_ingredients(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    single = reports.error_by_material_panel(spark, data_dir, out_path=str(tmp_path / "single"))
    both = reports.error_by_material_panel(spark, data_dir, with_all=True, out_path=str(tmp_path / "both"))
    every = both.where(F.col("panel") == reports.ALL_PANEL)
    assert rows_of(every.drop("panel")) == rows_of(single.drop("panel"))
    assert rows_of(both.where(F.col("panel") != reports.ALL_PANEL)) == rows_of(single)
