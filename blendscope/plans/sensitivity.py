"""How much the cleaning rules decide about the plants' accuracy."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.operators import lots as L
from blendscope.operators.plants import P2, PlantRules
from blendscope.plans.stages import PlantStages, p1_stages, p2_stages

#: The lot rules by name, with the verdict column of each. The place gives its bit.
RULES = {"Missing": "missing", "Value Error": "value_error", "Zero Material": "zero_material", "One Batch": "one_batch"}
ALL_RULES = (1 << len(RULES)) - 1


def usual_rules(plant: PlantRules) -> int:
    """The bits of the rules that the plant's cleaning applies."""
    applied = (True, plant.value_limit is not None, plant.zero_rule, plant.one_batch_rule)
    return sum(on << bit for bit, on in enumerate(applied))


def scenarios(plant: PlantRules) -> dict[str, int]:
    """Which rules each scenario applies to the plant's lots, as bits."""
    without = {f"without {name}": ALL_RULES & ~(1 << bit) for bit, name in enumerate(RULES)}
    return {"own": usual_rules(plant), "all": ALL_RULES, "none": 0} | without


def accuracy_by_broken_rules(stages: PlantStages) -> DataFrame:
    """The plant's accuracy, summed up by the set of rules that a lot breaks: 16 rows at most.

    Every lot is judged by every rule, at the limits of the plant that has them all.
    """
    judged = replace(stages.plant, value_limit=P2.value_limit, zero_rule=True, one_batch_rule=True)
    lots = PlantStages(judged, stages.groups).materials
    if stages.lot_orders is not None:
        lots = lots.drop("OrderWt").join(stages.lot_orders.select("LOT_NUM", F.col("order_weight").alias("OrderWt")), "LOT_NUM")
    broken = reduce(lambda a, b: a + b, (F.col(column).cast("int") * (1 << bit) for bit, column in enumerate(RULES.values())))
    deviations = L.accuracy(lots.withColumn("ok", F.col("OrderWt").isNotNull()), broken.alias("broken"))
    deviation = F.col("OrderDiff_inPerc")
    per_lot = deviations.where(deviation.isNotNull()).groupBy("LOT_NUM", "broken").agg(F.count("*").alias("n"), F.sum(F.abs(deviation)).alias("total"))
    return per_lot.groupBy("broken").agg(F.count("*").alias("lots"), F.sum("n").alias("n"), F.sum("total").alias("total"))


def scenario_accuracy(stages: PlantStages) -> DataFrame:
    """One row per scenario, each a sum over the sets of broken rules that it lets pass."""
    plant = stages.plant
    cases = F.map_from_arrays(*(F.array(*map(F.lit, x)) for x in zip(*scenarios(plant).items())))
    sums = accuracy_by_broken_rules(stages).select(F.explode(cases).alias("scenario", "rules"), "*")
    passes = F.col("rules").bitwiseAND(F.col("broken")) == 0
    sums = sums.where(passes).groupBy("scenario").agg(*(F.sum(c).alias(c) for c in ("lots", "n", "total")))
    named = stages.groups.sparkSession.range(1).select(F.explode(F.map_keys(cases)).alias("scenario"))
    return named.join(sums, "scenario", "left").select(
        F.lit(plant.site).alias("Site"), "scenario", F.coalesce("lots", F.lit(0)).alias("lots"), F.coalesce("n", F.lit(0)).alias("n"),
        (F.col("total") / F.col("n")).alias("mean_abs"),
    )


def cleaning_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both plants' mean absolute deviation under their own cleaning rules, all, none, and all but one.

    Each export is read once for all scenarios: lots keep a mask of the rules they break.
    """
    return scenario_accuracy(p1_stages(spark, data_dir)).unionByName(scenario_accuracy(p2_stages(spark, data_dir)))
