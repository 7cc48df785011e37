"""Distribution, sampling, sketch and model-fit jobs over the deviations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.functions import day_of, xx_uniform
from blendscope.operators.stats import kernel_density, ols_fit, trimmed_limits
from blendscope.plans.accuracy import plant_comparison
from blendscope.plans.cleaning import canonical_additions

# Smoothing of the deviation distribution, in percentage points, and the
# window the analysis views it in.
DENSITY_BANDWIDTH = 0.03
DENSITY_POINTS = 512
DENSITY_VIEW = (-0.4, 0.4)

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Relative rank error of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Days are counted from this zone-free time in the drift fit.
DRIFT_EPOCH = "2017-01-01 00:00:00"


def error_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed distribution of ingredient deviations per plant, each scaled
    to peak at 1, on one 512-point grid spanning both plants' deviations."""
    return density_table(plant_comparison(spark, data_dir))


def density_table(comparison: DataFrame) -> DataFrame:
    return kernel_density(comparison, "Site", "OrderDiff_inPerc", DENSITY_BANDWIDTH, DENSITY_POINTS, DENSITY_VIEW)


def kpi_quantiles_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the deviation per plant from a mergeable
    quantile sketch (one pass, bounded memory per group)."""
    comp = plant_comparison(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_site = comp.groupBy("Site").agg(
        F.percentile_approx("OrderDiff_inPerc", qs, QUANTILE_ACCURACY).alias("_v"),
        F.count("OrderDiff_inPerc").alias("n"),
    )
    return per_site.select(
        "Site", F.posexplode("_v").alias("_i", "value"), "n"
    ).select("Site", F.element_at(qs, F.col("_i") + 1).alias("q"), "value", "n")


def approx_distinct_lots_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct lots per plant and day of the raw exports, with
    the exact row count; the distinct count is a HyperLogLog++ sketch."""
    raw = canonical_additions(spark, data_dir).where(F.col("END_TIME").isNotNull())
    return raw.groupBy("Site", day_of("END_TIME").alias("day")).agg(
        F.approx_count_distinct("LOT_NUM", DISTINCT_RSD).alias("lots_est"), F.count(F.lit(1)).alias("rows")
    )


def heavy_materials(spark: SparkSession, data_dir: str, min_share: float = 1.0) -> DataFrame:
    """Ingredients making up at least ``min_share`` percent of a plant's logged
    additions (a null code counting as one ingredient).

    One pass of partially aggregated counts per (plant, code): each task
    sends at most one row per code it saw, however skewed the codes are.
    """
    raw = canonical_additions(spark, data_dir)
    per_code = raw.groupBy("Site", "MaterialID").agg(F.count(F.lit(1)).alias("_rows"))
    per_site = per_code.groupBy("Site").agg(F.sum("_rows").alias("_site_rows"))
    share = F.col("_rows") / F.col("_site_rows") * 100.0
    out = per_code.join(per_site, "Site").select("Site", "MaterialID", share.alias("share_est"))
    return out.where(F.col("share_est") >= F.lit(min_share))


def stratified_accuracy_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """A reproducible sample of the combined deviation table, the same
    fraction from each plant.

    Each row is kept independently when a hash of its key and the seed falls
    below the fraction, so the sample depends on the seed and the data only,
    never on partitioning or the order of arrival.
    """
    comp = plant_comparison(spark, data_dir)
    return comp.where(xx_uniform("Site", "LOT_NUM", "MaterialID", seed=seed) < F.lit(float(fraction)))


def control_limits_by_material(spark: SparkSession, data_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Three-sigma control limits of the deviation per plant and ingredient,
    recomputed after trimming outliers until stable."""
    comp = plant_comparison(spark, data_dir)
    return trimmed_limits(spark, comp, ["Site", "MaterialID"], "OrderDiff_inPerc", sigmas)


def days_since(c: str, epoch: str = DRIFT_EPOCH):
    micros = F.timestamp_diff("MICROSECOND", F.lit(epoch).cast("timestamp_ntz"), F.col(c))
    return micros.cast("double") / F.lit(86400e6)


def kpi_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear drift of each ingredient's deviation over time per plant; a
    steady slope hints at a scale or feeder going out of calibration."""
    comp = plant_comparison(spark, data_dir)
    fit = ols_fit(comp, ["Site", "MaterialID"], days_since("EndTime"), F.col("OrderDiff_inPerc"))
    return fit.select("Site", "MaterialID", "n", (F.col("slope") * 365.0).alias("slope_per_year"), "intercept", "r2")


def abs_error_vs_order_size_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How absolute deviation changes with the log of the lot's weighed
    pounds per plant, testing whether small orders are less accurate."""
    comp = plant_comparison(spark, data_dir).where(F.col("ActTotalOrderWt") > 0)
    return ols_fit(comp, ["Site"], F.log(F.col("ActTotalOrderWt")), F.abs(F.col("OrderDiff_inPerc")))
