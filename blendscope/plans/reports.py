"""Plant-comparison reports: the tables behind the analysis's charts and the
summaries built on the combined deviation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendscope.functions import day_of, from_micro_units, micro_units, month_of, percent
from blendscope.operators import lots as L
from blendscope.operators.stats import mean_se
from blendscope.plans.accuracy import plant_comparison
from blendscope.plans.stages import PlantStages, p1_stages, p2_stages
from blendscope.sinks import write_and_read_back


def abs_dev():
    """Absolute deviation of an ingredient's share, in percentage points."""
    return F.abs(F.col("OrderDiff_inPerc"))


# The per-ingredient chart is zoomed to deviations within +-5 points.
MATERIAL_PANEL_VIEW = (-5.0, 5.0)
ALL_PANEL = "(all)"


def clean_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both plants' kept records in canonical columns, tagged by Site."""
    cols = ["LOT_NUM", "BATCH_NUM", "MaterialID", "TARGET", "ACTUAL", "TRGT_WGHT", "END_TIME"]
    p1 = p1_stages(spark, data_dir).clean.select(F.lit("P1").alias("Site"), *cols)
    p2 = p2_stages(spark, data_dir).clean.select(F.lit("P2").alias("Site"), *cols)
    return p1.unionByName(p2)


def abs_error_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute deviation per plant with one standard error each side.

    Signed deviations of a lot sum to about zero by construction, so plants
    are compared on absolute deviation.
    """
    return mean_se(plant_comparison(spark, data_dir), ["Site"], abs_dev())


def abs_error_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute deviation with standard error per ingredient and plant."""
    return mean_se(plant_comparison(spark, data_dir), ["MaterialID", "Site"], abs_dev())


def abs_error_by_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute deviation with standard error per plant and size band."""
    return mean_se(plant_comparison(spark, data_dir), ["Site", "Size"], abs_dev(), bars=False)


def monthly_abs_error_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend of mean and largest absolute deviation per plant."""
    comp = plant_comparison(spark, data_dir)
    return comp.groupBy("Site", month_of("EndTime").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(abs_dev()).alias("mean_abs"), F.max(abs_dev()).alias("max_abs")
    )


def deviations_with(comparison: DataFrame, weight: str) -> DataFrame:
    """Deviations over time with a weight, as the scatter charts draw them."""
    return comparison.select("Site", "LOT_NUM", "MaterialID", "EndTime", "OrderDiff_inPerc", weight)


def error_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation over time per plant with the lot's weighed pounds (the
    order-size scatter chart's table); no row is removed by the chart's zoom."""
    return deviations_with(plant_comparison(spark, data_dir), "ActTotalOrderWt")


def error_by_ingredient_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation over time per plant with the ingredient's weighed pounds."""
    return deviations_with(plant_comparison(spark, data_dir), "IngredWeight")


def size_band_table(comparison: DataFrame) -> DataFrame:
    return comparison.select("Size", "Site", "LOT_NUM", "MaterialID", "EndTime", "OrderDiff_inPerc")


def error_by_size_band(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Deviation over time per plant in Small, Med and Large recipe-share
    bands, written one folder per band and read back."""
    table = size_band_table(plant_comparison(spark, data_dir))
    return write_and_read_back(spark, table, ["Size"], out_path, purpose="error-by-size-band")


def material_panel_table(comparison: DataFrame, with_all: bool = False) -> DataFrame:
    panel = F.col("MaterialID").cast("string")
    panels = F.array(panel, F.lit(ALL_PANEL)) if with_all else F.array(panel)
    lo, hi = MATERIAL_PANEL_VIEW
    return comparison.select(
        F.explode(panels).alias("panel"), "Site", "LOT_NUM", "MaterialID", "EndTime", "OrderDiff_inPerc",
        "IngredWeight", F.col("OrderDiff_inPerc").between(F.lit(lo), F.lit(hi)).alias("in_view"),
    )


def error_by_material_panel(spark: SparkSession, data_dir: str, with_all: bool = False,
                            out_path: str | None = None) -> DataFrame:
    """Deviation over time per ingredient panel, optionally with an
    all-ingredients panel, flagged by the chart's +-5 view; written one
    folder per panel and read back."""
    table = material_panel_table(plant_comparison(spark, data_dir), with_all)
    return write_and_read_back(spark, table, ["panel"], out_path, purpose="error-by-material-panel")


def material_cross_plant_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For ingredients used at both plants, how much worse P1 doses them."""
    by_mat = abs_error_by_material(spark, data_dir)
    p1 = F.col("Site") == "P1"
    p2 = F.col("Site") == "P2"
    wide = by_mat.groupBy("MaterialID").agg(
        F.max(F.when(p1, F.col("n"))).alias("n_p1"),
        F.max(F.when(p2, F.col("n"))).alias("n_p2"),
        F.max(F.when(p1, F.col("mean_abs"))).alias("mean_abs_p1"),
        F.max(F.when(p2, F.col("mean_abs"))).alias("mean_abs_p2"),
    ).where(F.col("n_p1").isNotNull() & F.col("n_p2").isNotNull())
    return wide.withColumns(
        {
            "gap": F.col("mean_abs_p1") - F.col("mean_abs_p2"),
            "ratio": F.try_divide(F.col("mean_abs_p1"), F.col("mean_abs_p2")),
        }
    )


def worst_lots_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per plant, the k lots with the largest single-ingredient deviation.

    The row_number filter is planned with a per-partition group limit, so
    only k candidates per plant and partition reach the final ranking.
    """
    comp = plant_comparison(spark, data_dir)
    worst = comp.groupBy("Site", "LOT_NUM").agg(
        F.max(abs_dev()).alias("max_abs_dev"),
        F.min_by("MaterialID", F.struct((-abs_dev()).alias("d"), F.col("MaterialID").alias("m"))).alias("MaterialID"),
    )
    w = Window.partitionBy("Site").orderBy(F.desc("max_abs_dev"), F.asc("LOT_NUM"))
    ranked = worst.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("Site", F.col("rank").cast("int").alias("rank"), "LOT_NUM", "MaterialID", "max_abs_dev")


def daily_plant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and day: lots and additions logged, pounds weighed and the
    mean absolute deviation of ingredients whose lot ended that day."""
    clean = clean_by_site(spark, data_dir)
    per_lot_day = clean.groupBy("Site", day_of("END_TIME").alias("day"), "LOT_NUM").agg(
        F.count(F.lit(1)).alias("additions"), F.sum("ACTUAL").alias("pounds")
    )
    prod = per_lot_day.groupBy("Site", "day").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("additions").alias("additions"), F.sum("pounds").alias("pounds")
    )
    dev = plant_comparison(spark, data_dir).groupBy("Site", day_of("EndTime").alias("day")).agg(
        F.count(F.lit(1)).alias("dev_rows"), F.avg(abs_dev()).alias("mean_abs_dev")
    )
    out = prod.join(dev, ["Site", "day"], "left")
    return out.select(
        "Site", "day", "lots", "additions", "pounds", F.coalesce(F.col("dev_rows"), F.lit(0)).alias("dev_rows"),
        "mean_abs_dev",
    )


def material_consumption_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pounds of each ingredient weighed per plant and month, from kept records."""
    clean = clean_by_site(spark, data_dir)
    return clean.groupBy("Site", month_of("END_TIME").alias("month"), "MaterialID").agg(
        F.count(F.lit(1)).alias("additions"), F.sum("ACTUAL").alias("pounds"), F.sum("TARGET").alias("target_pounds")
    )


def addition_deviation_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dosing error of single additions (actual - target) per plant and ingredient."""
    clean = clean_by_site(spark, data_dir)
    e = F.col("ACTUAL") - F.col("TARGET")
    return clean.groupBy("Site", "MaterialID").agg(
        F.count(F.lit(1)).alias("additions"),
        F.avg(e).alias("mean_error"),
        F.avg(F.abs(e)).alias("mean_abs_error"),
        F.avg(F.when(F.col("TARGET") > 0, F.abs(e) / F.col("TARGET") * 100.0)).alias("mean_abs_pct"),
    )


def batch_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and size of every kept batch, first to last logged addition."""
    clean = clean_by_site(spark, data_dir)
    out = clean.groupBy("Site", "LOT_NUM", "BATCH_NUM").agg(
        F.min("END_TIME").alias("first_end"), F.max("END_TIME").alias("last_end"),
        F.count(F.lit(1)).alias("additions"), F.sum("ACTUAL").alias("pounds"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("first_end"), F.col("last_end"))
    return out.select("Site", "LOT_NUM", "BATCH_NUM", "first_end", "last_end", seconds.alias("seconds"),
                      "additions", "pounds")


def abs_error_site_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the plants' mean absolute deviations differ beyond noise:
    one Welch comparison row, P1 against P2."""
    from blendscope.operators.stats import welch

    return welch(plant_comparison(spark, data_dir), F.col("Site"), "P1", "P2", abs_dev())


def lot_deviations(stages: PlantStages) -> DataFrame:
    """Each lot with a defined deviation: its recipe, pounds, and deviations summed up.

    A recipe is the lot's batch-1 ingredient codes, ascending, joined by '-'. It comes from
    the same rows as the deviations, one for each of the lot's ingredients.
    """
    rows = L.accuracy(stages.materials, F.col("b1_target_u").isNotNull().alias("in_recipe"))
    codes = F.array_sort(F.collect_list(F.when(F.col("in_recipe"), F.col("MaterialID"))))
    lots = rows.groupBy("LOT_NUM").agg(
        F.array_join(codes.cast("array<string>"), "-").alias("recipe"), F.max("ActTotalOrderWt").alias("pounds"),
        F.count("OrderDiff_inPerc").alias("n"), F.sum(abs_dev()).alias("total"), F.max(abs_dev()).alias("largest"),
    )
    return lots.where("n > 0").withColumn("Site", F.lit(stages.plant.site))


def abs_error_by_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest absolute deviation per plant and recipe."""
    lots = lot_deviations(p1_stages(spark, data_dir)).unionByName(lot_deviations(p2_stages(spark, data_dir)))
    return lots.groupBy("Site", "recipe").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_abs"),
        F.max("largest").alias("max_abs"),
    )


# Allowed deviation of an ingredient's delivered share from its recipe share,
# in percentage points, per recipe-share band. The plants specify a tolerance
# per band without stating it in the data; these are settings to be replaced
# by the plant's own specification.
DEFAULT_BAND_TOLERANCE = {"Small": 0.05, "Med": 0.1, "Large": 0.5}


def size_band_tolerance_check(spark: SparkSession, data_dir: str,
                              tolerance: dict[str, float] | None = None) -> DataFrame:
    """Flag ingredient deviations outside the tolerance of their size band.

    Every row of the combined deviation table is kept with its band's
    tolerance, the excess over it (0 when within) and an ``outside`` flag.
    """
    tol = DEFAULT_BAND_TOLERANCE if tolerance is None else tolerance
    tol_col = None
    for band, value in tol.items():
        cond = F.col("Size") == F.lit(band)
        tol_col = F.when(cond, F.lit(float(value))) if tol_col is None else tol_col.when(cond, F.lit(float(value)))
    comp = plant_comparison(spark, data_dir).withColumn("tolerance", tol_col)
    excess = F.greatest(abs_dev() - F.col("tolerance"), F.lit(0.0))
    return comp.select(
        "Site", "LOT_NUM", "MaterialID", "EndTime", "Size", "TarPercbyFirst", "OrderDiff_inPerc", "tolerance",
        excess.alias("excess"), (abs_dev() > F.col("tolerance")).alias("outside"),
    )


def batch_deviations(kept: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Each kept addition's share of its own batch against the recipe share.

    ``kept`` holds the complete, in-period additions of any lot; the join to
    ``accuracy``, which has rows only for accepted lots, drops the rest.
    Lot verdicts cover whole lots, so the batch totals of accepted lots are
    the same either way, and the plan skips a separate join to the verdicts.

    BatchPerc          the ingredient's weighed pounds over its batch's
                       weighed pounds, in percent (batch totals summed exactly
                       in micro-pounds)
    batch_diff_inPerc  BatchPerc - TarPercbyFirst, in percentage points

    The batch window holds one batch's distinct ingredients; the join to the
    recipe shares is keyed by (lot, ingredient), so one very large lot still
    spreads over many tasks.
    """
    w = Window.partitionBy("LOT_NUM", "BATCH_NUM")
    batch = kept.select("LOT_NUM", "BATCH_NUM", "MaterialID", "ACTUAL").withColumn(
        "_batch_wt", from_micro_units(F.sum(micro_units("ACTUAL")).over(w))
    )
    recipe = accuracy.select("LOT_NUM", "MaterialID", "TarPercbyFirst")
    share = percent("ACTUAL", "_batch_wt")
    return batch.join(recipe, ["LOT_NUM", "MaterialID"]).select(
        "LOT_NUM", "BATCH_NUM", "MaterialID", share.alias("BatchPerc"), "TarPercbyFirst",
        (share - F.col("TarPercbyFirst")).alias("batch_diff_inPerc"),
    )


def batch_accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether accuracy drifts within a lot: per plant and batch number, how
    far the batches' own ingredient shares stray from the recipe share.

    A lot can hit its recipe overall while single batches over- and
    under-dose; a mean absolute deviation that grows with the batch number
    points at a scale or feeder drifting over the run of a lot. Only defined
    deviations count; ``se_abs_dev`` is one standard error of the mean
    absolute deviation (null for a single value).
    """
    parts = [
        batch_deviations(st.groups.where(L.clean_row(st.plant)), st.accuracy).withColumn("Site", F.lit(st.plant.site))
        for st in (p1_stages(spark, data_dir), p2_stages(spark, data_dir))
    ]
    return batch_trend_from(parts[0].unionByName(parts[1]))


def batch_trend_from(deviations: DataFrame) -> DataFrame:
    """Summarise ``batch_deviations`` rows tagged by Site per plant and batch
    number, with map-side partial aggregates."""
    d = F.col("batch_diff_inPerc")
    return deviations.groupBy("Site", "BATCH_NUM").agg(
        F.count(d).alias("additions"),
        F.avg(d).alias("mean_dev"),
        F.avg(F.abs(d)).alias("mean_abs_dev"),
        (F.stddev_samp(F.abs(d)) / F.sqrt(F.count(d))).alias("se_abs_dev"),
    )
