"""Comparisons of like with like: after the same ingredient, and between similar orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendscope.functions import from_micro_units, micro_units
from blendscope.operators import lots as L
from blendscope.plans.reports import lot_deviations
from blendscope.plans.stages import PlantStages, p1_stages, p2_stages


def with_predecessors(rows: DataFrame) -> DataFrame:
    """Kept additions with the ingredient weighed just before, kept or not.

    ``rows`` are flagged additions with ``logged``, the end times and record ids of all
    their records. The window runs over the lot's records in order of time and ends before
    the record's own time, so additions that ended together don't precede each other.
    """
    records = rows.select("LOT_NUM", "MaterialID", "record_id", "kept", "ACTUAL", "TARGET", F.explode("logged").alias("r")).where("r.time IS NOT NULL")
    earlier = Window.partitionBy("LOT_NUM").orderBy("r.time").rangeBetween(Window.unboundedPreceding, -1)
    found = records.withColumn("before", F.max(F.struct("r.time", "r.id", "MaterialID")).over(earlier))
    return found.where(F.col("kept") & (F.col("r.id") == F.col("record_id")) & F.col("before.MaterialID").isNotNull())


def errors_after(stages: PlantStages) -> DataFrame:
    """The plant's dosing errors by ingredient and the one before it, as counts and sums."""
    time = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("END_TIME"))
    logged = F.collect_set(F.struct(time.alias("time"), F.col("record_id").alias("id"))).alias("logged")
    groups = L.addition_groups(L.by_lot(stages.raw), logged)
    rows = with_predecessors(L.flagged_rows(groups, stages.plant, stages.lot_orders))
    return rows.groupBy(F.lit(stages.plant.site).alias("Site"), "MaterialID", F.col("before.MaterialID").alias("previous_material")).agg(
        F.count("*").alias("additions"), F.sum(micro_units("ACTUAL") - micro_units("TARGET")).alias("sum")
    )


def error_by_previous_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean dosing error of each ingredient by the ingredient weighed just before it.

    The ingredient before may belong to an earlier batch, or to an addition that cleaning
    drops. ``other_mean_error`` is the mean after all other ingredients. Where the two
    differ, weight is carried over or booked to the next addition.
    """
    errors = reduce(DataFrame.unionByName, map(errors_after, (p1_stages(spark, data_dir), p2_stages(spark, data_dir))))
    material = Window.partitionBy("Site", "MaterialID")  # a row per pair of ingredient codes
    mean = lambda total, n: F.round(from_micro_units(total), 6) / n
    others = {c: F.sum(c).over(material) - F.col(c) for c in ("sum", "additions")}
    return errors.select(
        "Site", "MaterialID", "previous_material", "additions", mean(F.col("sum"), F.col("additions")).alias("mean_error"),
        F.when(others["additions"] > 0, mean(others["sum"], others["additions"])).alias("other_mean_error"),
    )


def compared_lots(stages: PlantStages) -> DataFrame:
    """Each lot with a defined deviation: its recipe, pounds in hundredths, and mean absolute deviation."""
    size = F.round(F.col("pounds") * 100).cast("long")
    return lot_deviations(stages).select("LOT_NUM", "recipe", size.alias("size"), (F.col("total") / F.col("n")).alias("mean_abs"))


def closest_lots(lots: DataFrame, others: DataFrame) -> DataFrame:
    """Each lot with the one of ``others`` that has its recipe and the closest size.

    Both are sorted by size within the recipe, and each lot looks up and down for the next
    of the others; so no lots are compared in pairs. Of two that are equally close, the one
    with the smaller number counts.
    """
    per_size = others.groupBy("recipe", "size").agg(F.min_by(F.struct(F.col("LOT_NUM").alias("lot"), "mean_abs"), "LOT_NUM").alias("other"))
    rows = lots.unionByName(per_size.withColumn("other", F.struct("size", "other.*")), allowMissingColumns=True)
    recipe = Window.partitionBy("recipe")
    smaller, larger = (recipe.orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow) for o in ("size", F.desc("size")))
    rows = rows.withColumns({"below": F.max("other").over(smaller), "above": F.min("other").over(larger)}).where("other IS NULL")
    near = lambda side: F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col(side)["size"] - F.col("size")).alias("gap"), F.col(side)["lot"].alias("lot"), F.col(side).alias("match")))
    return rows.withColumn("match", F.least(near("below"), near("above"))["match"])


def like_for_like_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lot of the newer plant beside the older plant's lot of the same recipe and closest weight.

    A lot whose recipe the older plant never made has no match.
    """
    found = closest_lots(compared_lots(p2_stages(spark, data_dir)), compared_lots(p1_stages(spark, data_dir)))
    return found.select(
        "LOT_NUM", "recipe", (F.col("size") / 100).alias("weight"), "mean_abs",
        F.col("match.lot").alias("p1_lot"), (F.col("match.size") / 100).alias("p1_weight"), F.col("match.mean_abs").alias("p1_mean_abs"),
    )
