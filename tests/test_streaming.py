"""Incremental and streaming maintenance ends equal to the batch jobs.

Slices are cut from the small test exports inside the tests: by export
position, merged out of order, one of them twice, and a stream restarted
after new files arrive.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blendscope.plans import accuracy, quality
from blendscope.session import fresh_folder
from blendscope.sources import read_export, read_p1_log, read_p2_orders, schemas, table_path
from blendscope.streaming import silences, streams
from blendscope.streaming.incremental import LotTables, p1_tables, p2_tables

from conftest import rows_of


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/odd"


def chunks(df, n, parts):
    size = -(-n // parts)
    return [df.where((F.col("_row") >= i * size) & (F.col("_row") < (i + 1) * size)) for i in range(parts)]


def test_slices_in_any_order_equal_batch(spark, small):
    adds = read_export(spark, table_path(small, "p2_additions"), schemas.P2_ADDITIONS, with_position=True)
    orders = read_p2_orders(spark, small)
    a, o = chunks(adds, adds.count(), 2), chunks(orders, orders.count(), 2)
    tables = p2_tables(spark, fresh_folder(spark, "test-merge"), bucket_width=64)
    tables.merge(a[1].drop("_file", "_row"), o[1])
    mid = rows_of(tables.accuracy_table())
    tables.merge(a[0].drop("_file", "_row"), o[0])
    full = rows_of(tables.accuracy_table())
    assert full == rows_of(accuracy.blend_accuracy_p2(spark, small))
    assert mid != full
    tables.merge(a[1].drop("_file", "_row"), o[1])
    assert rows_of(tables.accuracy_table()) == full
    assert rows_of(tables.error_log_table()) == rows_of(quality.error_log(spark, small))


def test_stopped_merge_resumes(spark, small):
    log = read_export(spark, table_path(small, "p1_log"), schemas.P1_LOG, with_position=True)
    parts = chunks(log, log.count(), 2)
    root = fresh_folder(spark, "test-resume")
    tables = p1_tables(spark, root, bucket_width=128)
    tables.merge(parts[0].drop("_file", "_row"))
    # a merge that logged its slice but stopped before refreshing the tables
    from blendscope.operators import lots as L
    from blendscope.operators.plants import p1_canonical

    partial = L.addition_groups(p1_canonical(parts[1].drop("_file", "_row")))
    partial.withColumn("bucket", F.floor(F.col("LOT_NUM") / 128).cast("long")).write.mode("append").partitionBy(
        "bucket").parquet(root + "/groups")
    tables.merge(parts[1].drop("_file", "_row"))
    assert rows_of(tables.accuracy_table()) == rows_of(accuracy.blend_accuracy_p1(spark, small))


def test_stream_restarts_without_double_counting(spark, small):
    src = fresh_folder(spark, "test-stream-src")
    adds = read_export(spark, table_path(small, "p2_additions"), schemas.P2_ADDITIONS, with_position=True)
    parts = chunks(adds, adds.count(), 3)
    for i in (0, 1):
        parts[i].drop("_file", "_row").coalesce(1).write.parquet(f"{src}/part{i}")
    state = fresh_folder(spark, "test-stream-state")
    orders = read_p2_orders(spark, small)
    streams.accuracy_stream_p2(spark, f"{src}/*", orders, state)
    parts[2].drop("_file", "_row").coalesce(1).write.parquet(f"{src}/part2")
    tables = streams.accuracy_stream_p2(spark, f"{src}/*", orders, state)
    assert rows_of(tables.accuracy_table()) == rows_of(accuracy.blend_accuracy_p2(spark, small))
    assert rows_of(tables.error_log_table()) == rows_of(quality.error_log(spark, small))


def test_hourly_counts_are_finalised_hours(spark, small):
    out = streams.stream_hourly_additions_watermarked(spark, small).collect()
    assert out
    raw = read_p1_log(spark, small)
    assert all(r["additions"] > 0 for r in out)
    assert all((r["hour_end"] - r["hour_start"]).total_seconds() == 3600 for r in out)
    assert sum(r["additions"] for r in out if r["Site"] == "P1") <= raw.count()


def test_late_rows_withdraw_stalls(spark, small):
    """The second half of each export arrives after a restart; half of the rows of a lot make it look stalled."""
    data, state = fresh_folder(spark, "test-stalls"), fresh_folder(spark, "test-stalls-state")
    read_export(spark, table_path(small, "p2_orders"), schemas.P2_ORDERS).write.parquet(f"{data}/p2_orders.parquet")
    exports = {"p1_log": schemas.P1_LOG, "p2_additions": schemas.P2_ADDITIONS}
    found = []
    for half in range(2):
        for name, schema in exports.items():
            rows = read_export(spark, table_path(small, name), schema)
            rows.where(F.pmod(F.xxhash64(rows.columns[0]), F.lit(2)) == half).coalesce(1).write.mode("append").parquet(f"{data}/{name}.parquet")
        found.append(rows_of(silences.stream_stalled_lots(spark, data, state)))
    assert found[1] == rows_of(silences.stream_stalled_lots(spark, small))
    assert set(found[0]) - set(found[1])


def test_merges_shuffle_the_log_once_per_table(spark, small, monkeypatch, capsys):
    monkeypatch.setattr(LotTables, "_replace", lambda self, name, rows, buckets: rows.explain())
    p1_tables(spark, fresh_folder(spark, "test-shuffles")).merge(read_p1_log(spark, small))
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_merges_derive_both_tables_from_one_pass(spark, small, monkeypatch):
    plans = []
    monkeypatch.setattr(LotTables, "_replace", lambda self, name, rows, buckets: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    adds = read_export(spark, table_path(small, "p2_additions"), schemas.P2_ADDITIONS)
    p2_tables(spark, fresh_folder(spark, "test-one-pass")).merge(adds, read_p2_orders(spark, small))
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
