"""What faulty lots lack, so that they can be repaired instead of dropped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendscope.functions import from_micro_units, micro_units, percent
from blendscope.operators import lots as L
from blendscope.plans.stages import PlantStages, p1_stages, p2_stages


def missing_runs(groups: DataFrame) -> DataFrame:
    """The longest runs of consecutive batches that lack one of their lot's ingredients.

    ``groups`` has one row per (lot, batch, material). A run lies between two batches that
    hold the ingredient, before the first or after the last. So each row looks back to the
    batch before it, and batches without any row need no row here either. The pounds
    weighed beyond their targets during a run are the difference of two running sums.
    All windows lie within the lot.
    """
    lot, batch = Window.partitionBy("LOT_NUM"), Window.partitionBy("LOT_NUM", "BATCH_NUM")
    through = lot.orderBy("BATCH_NUM").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    excess = micro_units("ACTUAL") - micro_units("TARGET")
    measures = {"n": excess.isNotNull().cast("long"), "sum": F.coalesce(excess, F.lit(0))}
    rows = groups.where("BATCH_NUM >= 1").select("LOT_NUM", "BATCH_NUM", "MaterialID", "TARGET", *(v.alias(k) for k, v in measures.items()))
    rows = rows.withColumn("last_batch", F.max("BATCH_NUM").over(lot)).withColumns(
        {f"{k}_{at}": F.sum(k).over(w) for k in measures for at, w in (("through", through), ("batch", batch), ("all", lot))}
    )
    rows = rows.where("MaterialID <> 0")
    material = Window.partitionBy("LOT_NUM", "MaterialID").orderBy("BATCH_NUM")
    before = {k: F.lag(f"{k}_through", 1, 0).over(material) for k in measures}
    rows = rows.withColumns(
        {
            "target": F.first("TARGET").over(material),
            "gap": F.struct(
                (F.lag("BATCH_NUM", 1, 0).over(material) + 1).alias("from_batch"),
                (F.col("BATCH_NUM") - 1).alias("to_batch"),
                *((F.col(f"{k}_through") - F.col(f"{k}_batch") - before[k]).alias(k) for k in measures),
            ),
            "rest": F.when(
                F.lead("BATCH_NUM").over(material).isNull(),
                F.struct(
                    (F.col("BATCH_NUM") + 1).alias("from_batch"),
                    F.col("last_batch").alias("to_batch"),
                    *((F.col(f"{k}_all") - F.col(f"{k}_through")).alias(k) for k in measures),
                ),
            ),
        }
    )
    runs = rows.select("LOT_NUM", "MaterialID", "target", F.explode(F.array("gap", "rest")).alias("r")).where("r.from_batch <= r.to_batch")
    return runs.select(
        "LOT_NUM", "MaterialID", "r.from_batch", "r.to_batch", "target",
        F.when(F.col("r.n") > 0, F.round(from_micro_units("r.sum"), 6)).alias("excess"),
    )


def missing_additions_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ingredient each lot lacks in which batches, in both plants.

    An ingredient that a lot has in some batch is expected in all, from 1 to the highest.

    target  the ingredient's target in the lowest batch that holds it
    excess  pounds weighed beyond target by all additions of these batches: about the
            missing target if the weight was booked to other ingredients, about 0 if it
            was never weighed; null if no addition there has both weights
    """
    plants = (p1_stages(spark, data_dir), p2_stages(spark, data_dir))
    return reduce(DataFrame.unionByName, (missing_runs(p.groups).select(F.lit(p.plant.site).alias("Site"), "*") for p in plants))


def salvaged_accuracy(stages: PlantStages) -> DataFrame:
    """Accuracy over the sound batches of lots that cleaning drops for single faults.

    A batch is sound if it has all of the lot's ingredients and each of its additions is
    complete, after the cutoff, of a valid code, and within the value limit of its target.
    """
    lot, batch = Window.partitionBy("LOT_NUM"), Window.partitionBy("LOT_NUM", "BATCH_NUM")
    faulty = (F.col("missing") | F.col("value_error") | F.col("zero_material")) & ~F.col("one_batch")
    rows = L.judged_rows(stages.groups, stages.plant).where(faulty & F.col("BATCH_NUM").isNotNull())
    code = F.nullif("MaterialID", F.lit(0))
    near = F.abs(F.col("ACTUAL") - F.col("TARGET")) <= stages.plant.value_limit
    good = L.clean_row(stages.plant) & F.coalesce(code.isNotNull() & near, F.lit(False))
    sound = F.bool_and(good).over(batch) & (F.count(code).over(batch) == F.size(F.collect_set(code).over(lot)))
    rows = rows.select("LOT_NUM", "BATCH_NUM", "MaterialID", "TARGET", "ACTUAL", sound.alias("sound"))
    batches = lambda of: F.size(F.collect_set(F.when(of, F.col("BATCH_NUM"))).over(lot)).cast("long")
    rows = rows.withColumns({"sound_batches": batches(F.col("sound")), "dropped_batches": batches(~F.col("sound"))}).where("sound")
    recipe = F.when(F.col("BATCH_NUM") == F.min("BATCH_NUM").over(lot), F.col("TARGET"))
    materials = rows.withColumn("recipe", recipe).groupBy("LOT_NUM", "MaterialID", "sound_batches", "dropped_batches").agg(
        F.sum(micro_units("ACTUAL")).alias("pounds"), F.max("recipe").alias("recipe")
    )
    totals = materials.withColumns(
        {
            "IngredWeight": from_micro_units("pounds"),
            "ActTotalOrderWt": from_micro_units(F.sum("pounds").over(lot)),
            "first_total": from_micro_units(F.sum(micro_units("recipe")).over(lot)),
        }
    )
    deviation = percent("IngredWeight", "ActTotalOrderWt") - percent("recipe", "first_total")
    return totals.select(
        "LOT_NUM", "MaterialID", "sound_batches", "dropped_batches", "IngredWeight", "ActTotalOrderWt", F.round(deviation, 6).alias("OrderDiff_inPerc")
    )


def salvage_faulty_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newer plant's faulty lots, judged by their sound batches alone.

    Lots that break a rule other than that of a single batch are covered. The lowest sound
    batch takes the part of batch 1, so the deviations of a lot sum to zero.
    """
    return salvaged_accuracy(p2_stages(spark, data_dir))
