"""Accuracy of an order while it is being filled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendscope.functions import from_micro_units, micro_units, percent
from blendscope.operators.plants import PlantRules
from blendscope.plans.stages import p1_stages, p2_stages


def running_accuracy(clean: DataFrame, plant: PlantRules) -> DataFrame:
    """Every ingredient's deviation from its recipe share after every batch of its lot.

    ``clean`` holds the plant's kept records. An ingredient has a row for each of the lot's
    batches from the first that holds it, also for those that lack it. Its batches are
    gathered and spread out again over the lot's, which fills the grid without a join, and
    all totals are running sums within the lot.
    """
    held = F.struct("BATCH_NUM", micro_units("ACTUAL").alias("pounds"), micro_units("TARGET").alias("target_pounds"), "TARGET")
    materials = clean.groupBy("LOT_NUM", "MaterialID").agg(
        F.map_from_entries(F.collect_list(F.struct("BATCH_NUM", held.alias("row")))).alias("rows"),
        F.min("BATCH_NUM").alias("first"),
    )
    lot = Window.partitionBy("LOT_NUM")
    batches = F.array_distinct(F.flatten(F.collect_list(F.map_keys("rows")).over(lot)))
    recipe = F.col("rows")[F.col("first")] if plant.target_policy == "lowest_batch" else F.try_element_at("rows", F.lit(1))
    grid = materials.withColumns({"batches": batches, "recipe": recipe["TARGET"]})
    grid = grid.select("LOT_NUM", "MaterialID", "rows", "first", "recipe", F.explode(F.filter("batches", lambda b: b >= F.col("first"))).alias("BATCH_NUM"))
    row = F.try_element_at("rows", F.col("BATCH_NUM"))
    grid = grid.select("LOT_NUM", "MaterialID", "BATCH_NUM", "recipe", row["pounds"].alias("pounds"), F.when(F.col("BATCH_NUM") == 1, row["target_pounds"]).alias("first_target"))
    # ranges end with the last row of the same batch, so they hold whole batches
    so_far = lot.orderBy("BATCH_NUM").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = Window.partitionBy("LOT_NUM", "MaterialID").orderBy("BATCH_NUM").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = grid.withColumns(
        {
            "IngredWeight": from_micro_units(F.sum("pounds").over(own)),
            "ActTotalOrderWt": from_micro_units(F.sum("pounds").over(so_far)),
            "first_total": from_micro_units(F.sum("first_target").over(so_far)),
        }
    )
    deviation = percent("IngredWeight", "ActTotalOrderWt") - percent("recipe", "first_total")
    return totals.select(
        F.lit(plant.site).alias("Site"), "LOT_NUM", "BATCH_NUM", "MaterialID", "IngredWeight", "ActTotalOrderWt",
        F.round(deviation, 6).alias("OrderDiff_inPerc"),
    )


def running_order_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each ingredient's share lies from its recipe share after every batch so far.

    After a lot's last batch the values are those of the accuracy jobs. A deviation is null
    where batch 1 is missing or the recipe has no target.
    """
    plants = (p1_stages(spark, data_dir), p2_stages(spark, data_dir))
    return reduce(DataFrame.unionByName, (running_accuracy(p.clean, p.plant) for p in plants))
