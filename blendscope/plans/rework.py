"""Repeated records: corrected weights told apart from logging faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.functions import from_micro_units, micro_units, month_of, recode_material, time_from_parts
from blendscope.operators.lots import by_lot
from blendscope.sources import read_p1_log, read_p2_additions


def logged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both plants' additions with their codes as logged."""
    p1 = read_p1_log(spark, data_dir).select(
        F.lit("P1").alias("Site"), F.col("RecordID").alias("record_id"), F.col("Lot").alias("LOT_NUM"), F.col("Batch").alias("BATCH_NUM"),
        "MaterialID", F.col("AddWeight").alias("weight"), time_from_parts("End").alias("END_TIME"),
    )
    p2 = read_p2_additions(spark, data_dir).select(
        F.lit("P2").alias("Site"), F.col("ADD_ID").alias("record_id"), "LOT_NUM", "BATCH_NUM", "MaterialID", F.col("ACTUAL").alias("weight"), "END_TIME"
    )
    return p1.unionByName(p2)


def rework_by_lot(records: DataFrame) -> DataFrame:
    """Each lot's re-weighs and whether it has a logging fault.

    Rows are summed up step by step: to records, to the different weights of an addition,
    to additions, to the ingredients of a batch, to lots. Each step is keyed by the lot, so
    the rows are shuffled once.
    """
    lot = ["Site", "LOT_NUM"]
    rows = by_lot(records, *lot).groupBy(*lot, "BATCH_NUM", "MaterialID", "record_id").agg(
        F.count("*").alias("copies"), F.max("weight").alias("weight"), F.max("END_TIME").alias("END_TIME")
    )
    weights = rows.groupBy(*lot, "BATCH_NUM", "MaterialID", "weight").agg(
        F.count("*").alias("records"), F.min("record_id").alias("first"), F.max("record_id").alias("last"),
        F.max("copies").alias("copies"), F.max("END_TIME").alias("END_TIME"),
    )
    known = F.col("weight").isNotNull()
    pounds = micro_units("weight")
    additions = weights.groupBy(*lot, "BATCH_NUM", "MaterialID").agg(
        F.count("weight").alias("weights"), (F.max("records") > 1).alias("logged_twice"), (F.max("copies") > 1).alias("sent_twice"),
        F.abs(F.max_by(pounds, F.when(known, F.col("last"))) - F.min_by(pounds, F.when(known, F.col("first")))).alias("changed"),
        F.max("END_TIME").alias("END_TIME"),
    )
    matched = F.col("BATCH_NUM").isNotNull() & F.col("MaterialID").isNotNull()
    reweighed = matched & (F.col("weights") > 1)
    batches = additions.groupBy(*lot, "BATCH_NUM", recode_material("MaterialID").alias("ingredient")).agg(
        F.count_if(reweighed).alias("reweighs"), F.sum(F.when(reweighed, F.col("changed"))).alias("changed"),
        (F.bool_or("sent_twice") | F.bool_or(matched & F.col("logged_twice")) | (F.count_if(matched) > 1)).alias("fault"),
        F.max("END_TIME").alias("END_TIME"),
    )
    return batches.groupBy(*lot).agg(
        F.sum("reweighs").alias("reweighs"), F.coalesce(F.sum("changed"), F.lit(0)).alias("changed"), F.bool_or("fault").alias("fault"), F.max("END_TIME").alias("END_TIME")
    )


def lot_rework_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and month: lots with corrected weights, and lots with repeats that are faults.

    A re-weigh is an addition whose records hold different weights. Faults are records that
    were sent twice, additions logged twice with one weight, and an ingredient logged under
    two of its codes in one batch. A lot can have both. Its month is that of its latest
    valid end time; lots without one are left out.

    pounds_changed  sum over the re-weighs of the difference between last and first weight
    """
    lots = rework_by_lot(logged_records(spark, data_dir)).where(F.col("END_TIME").isNotNull())
    return lots.groupBy("Site", month_of("END_TIME").alias("month")).agg(
        F.count("*").alias("lots"), F.count_if(F.col("reweighs") > 0).alias("reweighed_lots"), F.count_if("fault").alias("fault_lots"),
        F.sum("reweighs").alias("reweighs"), from_micro_units(F.sum("changed")).alias("pounds_changed"),
    )
