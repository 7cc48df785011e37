"""Hand-worked cases: narrow and equal values, uneven streams, written tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from blendscope.functions import time_from_parts
from blendscope.operators.stats import kernel_density, trimmed_limits
from blendscope.plans import cleaning, saved
from blendscope.session import fresh_folder
from blendscope.sources import schemas
from blendscope.streaming import streams
from conftest import rows_of


def test_density_of_a_narrow_range(spark):
    values = spark.createDataFrame([("P1", 0.0), ("P1", 1e-12)], "site string, x double")
    rows = kernel_density(values, "site", "x", bandwidth=0.03).collect()
    assert len(rows) == 512
    assert all(abs(r["scaled"] - 1) < 1e-9 for r in rows)


def test_limits_of_equal_values(spark):
    values = spark.createDataFrame([("a", 0.1)] * 3, "k string, v double")
    (row,) = trimmed_limits(spark, values, ["k"], "v").collect()
    assert (row["center"], row["lower"], row["upper"], row["n_kept"]) == (0.1, 0.1, 0.1, 3)


def test_limits_over_many_rounds(spark):
    """Each round drops the largest value; a group without a name is trimmed like the others, and rounds add no partitions."""
    rows = [(k, 1, float(v)) for k in ("a", None) for v in [0, 1] * 20 + [10**i for i in range(2, 8)]]
    found = trimmed_limits(spark, spark.createDataFrame(rows, "k string, part int, v double"), ["k", "part"], "v")
    assert [(r["n_kept"], r["n_total"], r["rounds"], r["center"]) for r in found.collect()] == [(40, 46, 7, 0.5)] * 2
    assert found.rdd.getNumPartitions() <= 8


def test_uneven_streams_lose_no_hour(spark, data_root):
    """One plant's export comes in many files, the other's in one, and still all closed hours are whole."""
    folder, data = fresh_folder(spark, "uneven"), f"{data_root}/sf0.001"
    log = spark.read.schema(schemas.P1_LOG).parquet(f"{data}/p1_log.parquet")
    log.repartitionByRange(6, "RecordID").write.parquet(f"{folder}/p1")
    spark.read.schema(schemas.P2_ADDITIONS).parquet(f"{data}/p2_additions.parquet").coalesce(1).write.parquet(f"{folder}/p2")
    p1 = spark.readStream.schema(schemas.P1_LOG).parquet(f"{folder}/p1")
    p2 = spark.readStream.schema(schemas.P2_ADDITIONS).parquet(f"{folder}/p2")
    counts = streams.hourly_additions(p1, p2).writeStream.format("parquet").option("path", f"{folder}/out")
    counts.option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start().awaitTermination()
    found = {r["hour_start"]: r["additions"] for r in spark.read.parquet(f"{folder}/out").filter("Site = 'P1'").collect()}
    hour = F.date_trunc("hour", time_from_parts("End").cast("timestamp")).cast("timestamp_ntz")
    want = {r["h"]: r["n"] for r in log.groupBy(hour.alias("h")).agg(F.count("*").alias("n")).filter("h >= '1970-01-01'").collect()}  # a two-digit year is late from the start
    last = max(found)
    assert found == {h: n for h, n in want.items() if h <= last}
    assert sum(found.values()) > 0.95 * sum(want.values())


def test_cleaned_table_is_written_and_replaced(spark, data_root):
    data, path = f"{data_root}/sf0.001", fresh_folder(spark, "clean")
    for _ in range(2):
        assert rows_of(saved.clean_p1(spark, data, path)) == rows_of(cleaning.clean_p1(spark, data))
    (counts,) = spark.read.parquet(f"{path}-rows").collect()
    assert counts["clean_rows"] == spark.read.parquet(path).count() <= counts["raw_rows"]


def test_cleaning_again_removes_nothing(spark, data_root):
    """The fixpoint's last round saw the rows that it returns and dropped none."""
    from blendscope.operators.plants import P2
    from blendscope.plans.stages import stages_from_canonical

    fixed = cleaning.clean_p2_to_fixpoint(spark, f"{data_root}/sf0.001").drop("rounds").withColumnRenamed("ADD_ID", "record_id")
    again = stages_from_canonical(fixed.withColumns({"Site": F.lit("P2"), "complete": F.lit(True)}), P2).clean
    assert again.count() == fixed.count()
