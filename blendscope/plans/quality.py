"""Data-quality jobs: the newer plant's error log and the rule reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendscope.functions import day_of, month_of, recode_material
from blendscope.operators import lots as L
from blendscope.operators.plants import P2
from blendscope.plans.stages import PlantStages, p1_stages, p2_stages
from blendscope.sources import read_p1_log, read_p2_additions, read_p2_orders
from blendscope.sources.schemas import EXPORTS
from blendscope.sources.exports import read_export, table_path

# The chart of daily errors is zoomed to at most this many lots per day.
ERROR_CHART_TOP = 10


def error_log_from(stages: PlantStages) -> DataFrame:
    return L.first_error(L.error_candidates(stages.materials, stages.plant))


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per faulty newer-plant lot: its first logging error and when.

    Candidates are Missing and One Batch lots dated by the lot's latest
    time, and each Value Error material dated by its own latest time; the
    earliest wins (null times last), then the type name. Lots logging
    material 0 are dropped by cleaning but are not listed here.
    """
    return error_log_from(p2_stages(spark, data_dir))


def daily_counts_from(log: DataFrame) -> DataFrame:
    return (
        log.where(F.col("EndTime").isNotNull())
        .groupBy(day_of("EndTime").alias("day"), "ErrorType")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def daily_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty newer-plant lots per calendar day and error type."""
    return daily_counts_from(error_log(spark, data_dir))


def stack_counts(counts: DataFrame) -> DataFrame:
    """Stack each day's types in descending type order from the bottom.

    The window is per day, and a day holds at most one row per error type,
    so each window partition is three rows.
    """
    w = Window.partitionBy("day").orderBy(F.desc("ErrorType")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    top = F.sum("n").over(w)
    return counts.select(
        "day", "ErrorType", "n", (top - F.col("n")).alias("bottom"), top.alias("top"),
        (top <= F.lit(ERROR_CHART_TOP)).alias("in_view"),
    )


def stacked_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error counts stacked by type, the table behind the error bar chart."""
    return stack_counts(daily_error_counts(spark, data_dir))


def weight_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of target and actual weights per newer-plant lot and material,
    null when a value of the group is missing; the value rule's basis."""
    m = p2_stages(spark, data_dir).materials
    return m.select(
        "LOT_NUM", "MaterialID", "TarMax", "TarMin", "TarRange", "ActMax", "ActMin", "ActRange",
        F.col("end_strict").alias("EndTime"),
    )


def zero_material_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newer-plant lots logging material 0, which cleaning drops and the
    error log leaves out."""
    adds = read_p2_additions(spark, data_dir)
    per_lot = adds.groupBy("LOT_NUM").agg(
        F.count_if(F.col("MaterialID") == 0).alias("zero_rows"),
        F.count(F.lit(1)).alias("rows"),
        L.strict(F.max("END_TIME"), F.bool_or(F.col("END_TIME").isNull())).alias("EndTime"),
    )
    return per_lot.where(F.col("zero_rows") > 0)


def quality_profile_from(stages: PlantStages) -> DataFrame:
    lots = stages.lots
    variants = ["n_diffningreds"] if "n_diffningreds" in lots.columns else []
    return lots.select(
        "LOT_NUM",
        *variants,
        "max_batch",
        "missing",
        "value_error",
        "zero_material",
        "one_batch",
        "EndTime",
        "has_order",
        (F.col("ok") & (F.col("n_kept") > 0)).alias("kept"),
        "end_latest",
    )


def lot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per newer-plant lot with every rule's verdict and whether it
    reaches the accuracy table."""
    return quality_profile_from(p2_stages(spark, data_dir, exact_variants=True)).drop("end_latest")


def lots_without_first_batch_from(clean: DataFrame, site: str) -> DataFrame:
    per_lot = clean.groupBy("LOT_NUM").agg(
        F.min("BATCH_NUM").alias("first_batch"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("BATCH_NUM") == 1).alias("_batch1_rows"),
    )
    return per_lot.where(F.col("_batch1_rows") == 0).select(
        F.lit(site).alias("Site"), "LOT_NUM", "first_batch", "rows"
    )


def lots_without_first_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots that pass cleaning but keep no row of batch 1, per plant.

    The recipe share is read from batch 1, so these lots silently get no
    deviation; ``first_batch`` is the lowest batch they kept and ``rows``
    their kept row count. The count per lot is one aggregate over the kept
    rows, partial per task before its shuffle.
    """
    p1 = lots_without_first_batch_from(p1_stages(spark, data_dir).clean, "P1")
    p2 = lots_without_first_batch_from(p2_stages(spark, data_dir).clean, "P2")
    return p1.unionByName(p2)


def monthly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of newer-plant lots breaking each rule per month of the lot's
    latest logged time, to judge whether a logging fix took effect."""
    prof = quality_profile_from(p2_stages(spark, data_dir)).where(F.col("end_latest").isNotNull())
    faulty = F.col("missing") | F.col("value_error") | F.col("zero_material") | F.col("one_batch")
    out = prof.groupBy(month_of("end_latest").alias("month")).agg(
        F.count(F.lit(1)).alias("lots"),
        F.count_if("missing").alias("missing"),
        F.count_if("value_error").alias("value_error"),
        F.count_if("zero_material").alias("zero_material"),
        F.count_if("one_batch").alias("one_batch"),
        F.count_if(faulty).alias("faulty"),
    )
    return out.withColumn("faulty_rate", F.col("faulty") / F.col("lots"))


def quarantine_p2_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw addition of a newer-plant lot breaking a rule, re-sent
    copies included, with the sorted list of rules its lot breaks."""
    lots = p2_stages(spark, data_dir).lots
    reasons = F.array_compact(
        F.array(
            F.when(F.col("missing"), F.lit("Missing")),
            F.when(F.col("one_batch"), F.lit("One Batch")),
            F.when(F.col("value_error"), F.lit("Value Error")),
            F.when(F.col("zero_material"), F.lit("Zero Material")),
        )
    )
    bad = lots.where(~F.col("rules_ok")).select("LOT_NUM", reasons.alias("reasons"))
    adds = read_p2_additions(spark, data_dir)
    return adds.join(bad, "LOT_NUM").select(*EXPORTS["p2_additions"].fieldNames(), "reasons")


def orphan_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatches between the newer plant's orders and additions."""
    orders = read_p2_orders(spark, data_dir, with_position=False)
    per_order_lot = orders.groupBy("LOT_NUM").agg(
        F.count(F.lit(1)).alias("order_rows"), F.count_distinct("TRGT_WGHT").alias("distinct_weights")
    )
    add_lots = read_p2_additions(spark, data_dir).select("LOT_NUM").distinct().withColumn("has_adds", F.lit(True))
    both = per_order_lot.join(add_lots, "LOT_NUM", "full")
    order_rows = F.coalesce(F.col("order_rows"), F.lit(0))
    issues = F.array_compact(
        F.array(
            F.when(F.col("has_adds").isNull(), F.lit("no additions")),
            F.when(F.col("order_rows").isNull(), F.lit("no order")),
            F.when(order_rows > 1, F.lit("several orders")),
        )
    )
    out = both.select(
        "LOT_NUM", F.explode(issues).alias("issue"), order_rows.alias("order_rows"),
        F.coalesce(F.col("distinct_weights"), F.lit(0)).alias("distinct_weights"),
    )
    return out


def duplicate_additions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and lot: rows that are re-sent copies, and records that
    repeat a (batch, material) already logged.

    Counted in three pre-aggregating steps (record, key, lot) instead of
    distinct counts over a whole lot.
    """
    p1 = read_p1_log(spark, data_dir).select(
        F.lit("P1").alias("Site"), F.col("RecordID").alias("rid"), F.col("Lot").alias("LOT_NUM"),
        F.col("Batch").alias("b"), recode_material("MaterialID").alias("m"),
    )
    p2 = read_p2_additions(spark, data_dir).select(
        F.lit("P2").alias("Site"), F.col("ADD_ID").alias("rid"), "LOT_NUM",
        F.col("BATCH_NUM").alias("b"), F.col("MaterialID").alias("m"),
    )
    rows = p1.unionByName(p2)
    per_record = rows.groupBy("Site", "LOT_NUM", "b", "m", "rid").agg(F.count(F.lit(1)).alias("rows"))
    per_key = per_record.groupBy("Site", "LOT_NUM", "b", "m").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("records")
    )
    per_lot = per_key.groupBy("Site", "LOT_NUM").agg(
        F.sum("rows").alias("rows"), F.sum("records").alias("records"), F.count(F.lit(1)).alias("keys")
    )
    out = per_lot.select(
        "Site", "LOT_NUM", (F.col("rows") - F.col("records")).alias("resent_rows"),
        (F.col("records") - F.col("keys")).alias("repeated_keys"),
    )
    return out.where((F.col("resent_rows") > 0) | (F.col("repeated_keys") > 0))


def _text(col: "F.Column", dtype: T.DataType):
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def profile_export(df: DataFrame, table_name: str, schema: T.StructType) -> DataFrame:
    """Rows, nulls, distinct non-null values and min/max per column of one export.

    Every column is grouped by its own values and then summed up. So each is read once,
    and tasks hold single values instead of a copy of the row for every column.
    """

    def profile(f: T.StructField) -> DataFrame:
        values = df.groupBy(F.col(f.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        counted = lambda n: F.coalesce(F.sum(n), F.lit(0))
        return values.agg(
            counted(F.col("n")).alias("rows"),
            counted(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            F.count("value").alias("distinct_values"),
            _text(F.min("value"), f.dataType).alias("min_value"),
            _text(F.max("value"), f.dataType).alias("max_value"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, map(profile, schema.fields))


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of each raw export read with its declared schema; the
    read fails when a declared column is missing."""
    out = None
    for name, schema in EXPORTS.items():
        df = read_export(spark, table_path(data_dir, name), schema)
        prof = profile_export(df, name, schema)
        out = prof if out is None else out.unionByName(prof)
    return out
