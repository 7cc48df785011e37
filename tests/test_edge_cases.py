"""One small lot worked by hand, in 18 variants, under both plants' rules.

The base lot orders 200 lb: batch 1 and batch 2 each weigh ingredient A
(115102) with target 90 and ingredient B (112221) with target 10. A weighs
184 of 200 lb, 92% against a recipe share of 90%, so its deviation is 2 and
B's is -2. Each variant changes the lot and states the deviations of A and B
and the newer plant's error log entry.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blendscope.operators import lots as L
from blendscope.operators.plants import P1, P2, p1_canonical, p2_canonical
from blendscope.plans.quality import error_log_from
from blendscope.plans.stages import stages_from_canonical
from blendscope.sources import schemas

LOT = 41459448
A, B = 115102, 112221


def t(minute: int) -> datetime:
    return datetime(2019, 3, 1, 10, minute, 0)


BASE = [
    # seq, batch, material, target, actual, end
    (1, 1, A, 90.0, 91.0, t(1)),
    (2, 1, B, 10.0, 9.0, t(2)),
    (3, 2, A, 90.0, 93.0, t(3)),
    (4, 2, B, 10.0, 7.0, t(4)),
]


def change(rows, at, **kw):
    out = []
    for r in rows:
        if r[0] == at:
            d = dict(zip(["seq", "batch", "mat", "target", "actual", "end"], r))
            d.update(kw)
            r = (d["seq"], d["batch"], d["mat"], d["target"], d["actual"], d["end"])
        out.append(r)
    return out


def drop(rows, *seqs):
    return [r for r in rows if r[0] not in seqs]


def append(rows, seq_from, new_seq, **kw):
    src = [r for r in rows if r[0] == seq_from][0]
    return rows + change([src], seq_from, seq=new_seq, **kw)


CASE3 = change(BASE, 3, actual=1092.0)
NONE = None
# case: (rows, order weight, P1 deviations (A, B) or None for no rows,
#        P2 deviations, P2 error log (type, end) or None)
CASES = {
    0: (BASE, 200.0, (2, -2), (2, -2), None),
    1: (append(BASE, 1, 5, actual=50.0), 200.0, (2, -2), (2, -2), None),
    2: (drop(BASE, 4), 200.0, None, None, ("Missing", t(3))),
    3: (CASE3, 200.0, (8.665555, -8.665555), None, ("Value Error", t(3))),
    4: (change(BASE, 3, actual=1091.0), 200.0, (8.664441, -8.664441), (8.664441, -8.664441), None),
    5: (change(change(BASE, 2, mat=0), 4, mat=0), 200.0, "B0", None, None),
    6: (drop(BASE, 3, 4), 200.0, (1, -1), None, ("One Batch", t(2))),
    7: (drop(BASE, 1, 2), 200.0, (NONE, NONE), (NONE, NONE), None),
    8: (change(BASE, 2, actual=None), 200.0, (-3.664921, -7.446190), (-3.664921, NONE), None),
    9: (change(BASE, 4, end=datetime(2019, 1, 1, 0, 0, 0)), 200.0, (2, -2), (5.336788, -5.336788), None),
    10: (drop(CASE3, 4), 200.0, None, None, ("Missing", t(3))),
    11: (drop(CASE3, 2), 200.0, None, None, ("Value Error", t(3))),
    12: (append(CASE3, 1, 5, actual=None), 200.0, (8.665555, -8.665555), (8.665555, -8.665555), None),
    13: ([(r[0], r[1], r[2], r[3], 0.0, r[5]) for r in BASE], 200.0, (NONE, NONE), (NONE, NONE), None),
    14: (append(BASE, 1, 5, mat=112086, actual=5.0), 200.0, (2, -2), None, ("Missing", t(4))),
    15: (change(BASE, 4, mat=None), 200.0, (5.336788, -5.336788), (5.336788, -5.336788), None),
    16: (BASE, None, None, None, None),
    17: (change(BASE, 3, target=1091.0), 200.0, (2, -2), None, ("Value Error", t(3))),
}


def p1_frame(spark, rows, order_weight):
    data = []
    for seq, batch, mat, target, actual, end in rows:
        parts = [end.year, end.month, end.day, end.hour, end.minute, end.second] if end else [None] * 6
        data.append([seq, LOT, batch, mat, target, actual, order_weight, 2019, 3, 1, 9, 0, 0] + parts)
    return spark.createDataFrame(data, schemas.P1_LOG)


def p2_frames(spark, rows, order_weight):
    adds = spark.createDataFrame([[seq, LOT, b, m, tg, ac, e] for seq, b, m, tg, ac, e in rows], schemas.P2_ADDITIONS)
    order_rows = [] if order_weight is None else [[LOT, order_weight]]
    orders = spark.createDataFrame(order_rows, schemas.P2_ORDERS).select(
        "*", F.lit("orders").alias("_file"), F.lit(0).cast("long").alias("_row")
    )
    return adds, orders


def deviations(acc):
    got = {r["MaterialID"]: r["OrderDiff_inPerc"] for r in acc.collect()}
    return got


def check(got, want):
    if want is None:
        assert got == {}
        return
    a, b = want
    for mat, expected in ((A, a), (B, b)):
        assert mat in got, got
        if expected is None:
            assert got[mat] is None
        else:
            assert got[mat] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("case", sorted(CASES))
def test_older_plant_rules(spark, case):
    rows, order_weight, p1_want, _, _ = CASES[case]
    # in case 5 the older plant keeps ingredient 0 as an ordinary code
    stages = stages_from_canonical(p1_canonical(p1_frame(spark, rows, order_weight)), P1)
    got = deviations(stages.accuracy)
    if p1_want == "B0":
        assert got[A] == pytest.approx(2.0, abs=1e-6) and got[0] == pytest.approx(-2.0, abs=1e-6)
    else:
        check(got, p1_want)


@pytest.mark.parametrize("case", sorted(CASES))
def test_newer_plant_rules(spark, case):
    rows, order_weight, _, p2_want, log_want = CASES[case]
    adds, orders = p2_frames(spark, rows, order_weight)
    stages = stages_from_canonical(p2_canonical(adds), P2, orders=orders)
    check(deviations(stages.accuracy), p2_want)
    log = error_log_from(stages).collect()
    if log_want is None:
        assert log == []
    else:
        assert [(r["LOT_NUM"], r["ErrorType"], r["EndTime"]) for r in log] == [(LOT, log_want[0], log_want[1])]


def test_clean_rows_keep_first_record(spark):
    rows = append(BASE, 1, 5, actual=50.0)
    stages = stages_from_canonical(p1_canonical(p1_frame(spark, rows, 200.0)), P1)
    kept = {r["record_id"]: r["ACTUAL"] for r in stages.clean.collect()}
    assert kept == {1: 91.0, 2: 9.0, 3: 93.0, 4: 7.0}


def test_merging_partial_groups_is_idempotent(spark):
    raw = p1_canonical(p1_frame(spark, append(BASE, 1, 5, actual=50.0), 200.0))
    whole = L.addition_groups(raw)
    halves = L.addition_groups(raw.where("record_id % 2 = 0")).unionByName(L.addition_groups(raw.where("record_id % 2 = 1")))
    twice = halves.unionByName(halves)
    merged = L.merge_addition_groups(twice)
    cols = L.GROUP_COLUMNS
    assert sorted(map(tuple, merged.select(cols).collect())) == sorted(map(tuple, whole.select(cols).collect()))


def test_lot_without_first_batch_is_reported(spark):
    from blendscope.plans.quality import lots_without_first_batch_from

    rows, order_weight = CASES[7][0], CASES[7][1]
    p1 = stages_from_canonical(p1_canonical(p1_frame(spark, rows, order_weight)), P1)
    adds, orders = p2_frames(spark, rows, order_weight)
    p2 = stages_from_canonical(p2_canonical(adds), P2, orders=orders)
    for stages, site in ((p1, "P1"), (p2, "P2")):
        got = [tuple(r) for r in lots_without_first_batch_from(stages.clean, site).collect()]
        assert got == [(site, LOT, 2, 2)]
    # the base lot keeps batch 1, so it is not reported
    base = stages_from_canonical(p1_canonical(p1_frame(spark, BASE, 200.0)), P1)
    assert lots_without_first_batch_from(base.clean, "P1").count() == 0


def batch_trend_rows(spark, rows, order_weight):
    from blendscope.plans.reports import batch_deviations, batch_trend_from

    p1 = stages_from_canonical(p1_canonical(p1_frame(spark, rows, order_weight)), P1)
    adds, orders = p2_frames(spark, rows, order_weight)
    p2 = stages_from_canonical(p2_canonical(adds), P2, orders=orders)
    parts = [
        batch_deviations(st.groups.where(L.clean_row(st.plant)), st.accuracy).withColumn("Site", F.lit(site))
        for st, site in ((p1, "P1"), (p2, "P2"))
    ]
    devs = sorted((r["Site"], r["BATCH_NUM"], r["MaterialID"], round(r["BatchPerc"], 9), round(r["batch_diff_inPerc"], 9))
                  for r in parts[0].unionByName(parts[1]).collect())
    trend = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in batch_trend_from(parts[0].unionByName(parts[1])).collect())
    return devs, trend


def test_batch_shares_against_recipe(spark):
    # batch 1 weighs A 91 and B 9 of 100 lb, batch 2 A 93 and B 7 of 100 lb;
    # the recipe shares are 90 and 10
    want_devs = [(site, b, m, share, dev) for site in ("P1", "P2") for b, m, share, dev in
                 [(1, A, 91.0, 1.0), (1, B, 9.0, -1.0), (2, A, 93.0, 3.0), (2, B, 7.0, -3.0)]]
    want_trend = [(site, b, 2, 0.0, mad, 0.0) for site in ("P1", "P2") for b, mad in [(1, 1.0), (2, 3.0)]]
    devs, trend = batch_trend_rows(spark, BASE, 200.0)
    assert sorted(devs) == sorted(want_devs)
    assert trend == sorted(want_trend)
    # a re-sent copy of the first addition with another weight is not counted
    devs, trend = batch_trend_rows(spark, append(BASE, 1, 5, actual=50.0), 200.0)
    assert sorted(devs) == sorted(want_devs)
    assert trend == sorted(want_trend)
    # a third ingredient in batch 2 only breaks completeness: the lot is dropped
    devs, trend = batch_trend_rows(spark, append(BASE, 4, 5, mat=999), 200.0)
    assert devs == [] and trend == []
