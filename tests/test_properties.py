"""Properties of the jobs that have no fixed SQL statement of their result:
sketch error bounds, sampling determinism, brute-force statistics, the
cleaning fixpoint, round trips and plan shape."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendscope import sinks
from blendscope.operators.plants import P1, p1_canonical
from blendscope.operators.stats import kernel_density
from blendscope.plans import accuracy, cleaning, quality, statistics
from blendscope.plans.stages import stages_from_canonical
from blendscope.sources import MissingColumnError, read_export, read_p1_log, schemas

from conftest import rows_of


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def mid(data_root):
    return f"{data_root}/sf0.01"


def test_delivered_shares_sum_to_100(spark, mid):
    bal = accuracy.lot_share_balance(spark, mid).collect()
    assert bal
    for r in bal:
        if r["act_sum"] is not None:
            assert r["act_sum"] == pytest.approx(100.0, abs=1e-6)


def test_repartitioning_changes_nothing(spark, small):
    raw = p1_canonical(read_p1_log(spark, small))
    a = stages_from_canonical(raw, P1).accuracy
    b = stages_from_canonical(raw.repartition(7, "record_id"), P1).accuracy
    assert rows_of(a, 12) == rows_of(b, 12)


def test_exact_duplicate_changes_only_retention(spark, small):
    raw = p1_canonical(read_p1_log(spark, small))
    doubled = raw.unionByName(raw.limit(50))
    a = stages_from_canonical(raw, P1).accuracy
    b = stages_from_canonical(doubled, P1).accuracy
    assert rows_of(a, 12) == rows_of(b, 12)


def test_density_on_three_points(spark):
    values = spark.createDataFrame([("S", -0.03), ("S", 0.0), ("S", 0.03)], "g string, v double")
    rows = {r["point"]: r for r in kernel_density(values, "g", "v", 0.03, 3).collect()}
    assert rows[2]["x"] == 0.0
    assert rows[2]["density"] == pytest.approx(9.809819, abs=1e-6)
    assert rows[1]["density"] == pytest.approx(7.721155, abs=1e-6)
    assert rows[1]["scaled"] == pytest.approx(0.787084, abs=1e-6)
    assert rows[2]["scaled"] == 1.0


def test_density_drops_groups_below_two_values(spark):
    values = spark.createDataFrame([("S", 0.1), ("S", 0.2), ("T", 0.0)], "g string, v double")
    out = kernel_density(values, "g", "v", 0.03, 16).collect()
    assert {r["g"] for r in out} == {"S"} and len(out) == 16


def test_density_equals_brute_force(spark, small):
    got = {(r["Site"], r["point"]): r for r in statistics.error_density(spark, small).collect()}
    comp = accuracy.plant_comparison(spark, small).select("Site", "OrderDiff_inPerc").collect()
    xs = np.array([r[1] for r in comp])
    lo, hi = xs.min(), xs.max()
    grid = np.array([lo + i * ((hi - lo) / 511) for i in range(511)] + [hi])
    for site in ("P1", "P2"):
        v = np.array([r[1] for r in comp if r[0] == site])
        dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / 0.03) ** 2).sum(axis=1) / (len(v) * 0.03 * math.sqrt(2 * math.pi))
        for i in (0, 100, 255, 400, 511):
            assert got[(site, i + 1)]["density"] == pytest.approx(dens[i], rel=1e-9, abs=1e-12)
        assert max(got[(site, p)]["scaled"] for p in range(1, 513)) == 1.0


def test_quantile_ranks_within_bound(spark, mid):
    comp = accuracy.plant_comparison(spark, mid).select("Site", "OrderDiff_inPerc").collect()
    for r in statistics.kpi_quantiles_by_site(spark, mid).collect():
        v = np.sort(np.array([c[1] for c in comp if c[0] == r["Site"]]))
        n = len(v)
        assert r["n"] == n
        target = math.ceil(r["q"] * n)
        ranks = np.nonzero(v == r["value"])[0] + 1
        assert ranks.size and np.min(np.abs(ranks - target)) <= 0.001 * n + 1e-9


def test_approx_distinct_within_tolerance(spark, mid):
    est = {(r["Site"], r["day"]): r for r in statistics.approx_distinct_lots_by_day(spark, mid).collect()}
    raw = cleaning.canonical_additions(spark, mid).where(F.col("END_TIME").isNotNull())
    exact = raw.groupBy("Site", F.to_date("END_TIME").alias("day")).agg(
        F.countDistinct("LOT_NUM").alias("lots"), F.count(F.lit(1)).alias("rows")
    ).collect()
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r["Site"], r["day"])]
        assert e["rows"] == r["rows"]
        tol = 1 if r["lots"] < 20 else 0.05 * r["lots"]
        assert abs(e["lots_est"] - r["lots"]) <= tol


def test_sample_is_deterministic_and_sized(spark, mid):
    a = statistics.stratified_accuracy_sample(spark, mid, fraction=0.1, seed=7)
    b = statistics.stratified_accuracy_sample(spark, mid, fraction=0.1, seed=7)
    assert rows_of(a) == rows_of(b)
    comp = accuracy.plant_comparison(spark, mid)
    counts = {r["Site"]: r["count"] for r in comp.groupBy("Site").count().collect()}
    got = {r["Site"]: r["count"] for r in a.groupBy("Site").count().collect()}
    for site, n in counts.items():
        f = 0.1
        assert abs(got.get(site, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    key = ["Site", "LOT_NUM", "MaterialID"]
    assert a.join(comp, key, "left_anti").count() == 0


def brute_force_limits(values, sigmas=3.0):
    cur = list(values)
    rounds = 0
    while True:
        rounds += 1
        m = float(np.mean(cur))
        s = float(np.std(cur, ddof=1)) if len(cur) > 1 else None
        if s is None:
            return m, None, None, len(cur), rounds
        nxt = [v for v in cur if m - sigmas * s <= v <= m + sigmas * s]
        if len(nxt) == len(cur) or len(nxt) < 2:
            return m, m - sigmas * s, m + sigmas * s, len(nxt), rounds
        cur = nxt


def test_control_limits_match_brute_force(spark, small):
    comp = accuracy.plant_comparison(spark, small).select("Site", "MaterialID", "OrderDiff_inPerc").collect()
    groups: dict = {}
    for site, mat, v in comp:
        groups.setdefault((site, mat), []).append(v)
    out = {(r["Site"], r["MaterialID"]): r for r in statistics.control_limits_by_material(spark, small).collect()}
    assert set(out) == set(groups)
    for key, vals in groups.items():
        m, lo, hi, kept, rounds = brute_force_limits(vals)
        r = out[key]
        assert r["n_total"] == len(vals) and r["n_kept"] == kept and r["rounds"] == rounds
        assert r["center"] == pytest.approx(m, rel=1e-9, abs=1e-12)
        if lo is None:
            assert r["lower"] is None and r["upper"] is None
        else:
            assert r["lower"] == pytest.approx(lo, rel=1e-9, abs=1e-9)


def test_cleaning_fixpoint_is_stable(spark, small):
    fixed = cleaning.clean_p2_to_fixpoint(spark, small)
    rounds = fixed.select(F.max("rounds")).first()[0]
    assert rounds >= 2
    once = cleaning.clean_p2(spark, small)
    assert fixed.drop("rounds").join(once, "ADD_ID", "left_anti").count() == 0


def test_export_profile_counts(spark, small):
    prof = {(r["table_name"], r["column_name"]): r for r in quality.export_profile(spark, small).collect()}
    assert len(prof) == len(schemas.P1_LOG.fields) + len(schemas.P2_ADDITIONS.fields) + len(schemas.P2_ORDERS.fields)
    log = read_p1_log(spark, small)
    r = prof[("p1_log", "Batch")]
    assert r["rows"] == log.count()
    assert r["nulls"] == log.where(F.col("Batch").isNull()).count()
    assert r["distinct_values"] == log.select("Batch").where(F.col("Batch").isNotNull()).distinct().count()
    assert prof[("p2_additions", "END_TIME")]["min_value"].count(":") == 2


def test_export_profile_copies_no_rows(spark, small, capsys):
    """Counting distinct values of many columns at once would expand each row to one copy per column."""
    quality.export_profile(spark, small).explain()
    assert "Expand" not in capsys.readouterr().out


def test_export_profile_of_an_empty_export(spark):
    (row,) = quality.profile_export(spark.createDataFrame([], "a long"), "none", T.StructType([T.StructField("a", T.LongType())])).collect()
    assert tuple(row) == ("none", "a", 0, 0, 0, None, None)


def test_missing_column_fails_ingest(spark, small, tmp_path):
    path = str(tmp_path / "p2_orders.parquet")
    spark.read.parquet(f"{small}/p2_orders.parquet").select("LOT_NUM").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_export(spark, path, schemas.P2_ORDERS)


def test_report_sink_replaces_on_rerun(spark, small, tmp_path):
    path = str(tmp_path / "report")
    first = sinks.sink_report_table(spark, small, out_path=path)
    n = first.count()
    again = sinks.sink_report_table(spark, small, out_path=path)
    assert again.count() == n
    want = accuracy.plant_comparison(spark, small).schema
    assert [(f.name, f.dataType) for f in first.schema] == [(f.name, f.dataType) for f in want]


def test_accuracy_plan_has_no_python_or_cartesian(spark, small):
    plan = accuracy.blend_accuracy_p2(spark, small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "BatchEvalPython"):
        assert bad not in plan
    # each export is scanned once: no stage of the chain is computed twice
    assert plan.count("p2_additions.parquet") == 1
    assert "windowspecdefinition(LOT_NUM" in plan


def test_top_k_uses_group_limit(spark, small):
    from blendscope.plans.reports import worst_lots_top_k

    df = worst_lots_top_k(spark, small, k=3)
    assert df.groupBy("Site").count().where("count > 3").count() == 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan


def test_retention_reads_each_export_once(spark, small):
    plan = cleaning.cleaning_retention(spark, small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    # the raw counts read no column or only the lot number; the kept counts
    # come from the lot chain, which reads every column once
    assert len([s for s in scans if "p1_log.parquet" in s and "RecordID" in s]) == 1
    assert len([s for s in scans if "p2_additions.parquet" in s and "ADD_ID" in s]) == 1
