"""Accuracy jobs: each plant's ingredient deviations and the combined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.functions import size_band
from blendscope.plans.stages import p1_stages, p2_stages, stages_for
from blendscope.sources.schemas import ACCURACY_COLUMNS

COMPARISON_COLUMNS = ["Site"] + ACCURACY_COLUMNS + ["Size"]


def blend_accuracy_p1(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each ingredient's share of each older-plant lot lies from its
    recipe share. An ingredient missing from batch 1 takes its target from
    the lowest batch holding it, so a lot's recipe shares may exceed 100."""
    return p1_stages(spark, data_dir).accuracy


def blend_accuracy_p2(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each ingredient's share of each newer-plant lot lies from its
    recipe share; the recipe share is read from batch 1 only."""
    return p2_stages(spark, data_dir).accuracy


def accuracy_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both plants' accuracy rows, all of them, tagged by Site."""
    return tag_plants(blend_accuracy_p1(spark, data_dir), blend_accuracy_p2(spark, data_dir))


def tag_plants(p1: DataFrame, p2: DataFrame) -> DataFrame:
    """Both plants' accuracy tables as one, tagged by Site."""
    return p1.withColumn("Site", F.lit("P1")).unionByName(p2.withColumn("Site", F.lit("P2"))).select("Site", *ACCURACY_COLUMNS)


def combine_plants(accuracy_by_site_df: DataFrame) -> DataFrame:
    """Defined deviations of all plants, with the recipe-share size band."""
    return (
        accuracy_by_site_df.where(F.col("OrderDiff_inPerc").isNotNull())
        .withColumn("Size", size_band("TarPercbyFirst"))
        .select(*COMPARISON_COLUMNS)
    )


def plant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both plants' defined ingredient deviations in one table, tagged by
    plant and size band. Lot numbers of different plants are unrelated, so
    every key includes Site."""
    return combine_plants(accuracy_by_site(spark, data_dir))


def lookup_lot(spark: SparkSession, data_dir: str, lot: int = 41459448) -> DataFrame:
    """The newer plant's accuracy rows of one lot, for inspection."""
    return blend_accuracy_p2(spark, data_dir).where(F.col("LOT_NUM") == F.lit(lot))


def preview_head(spark: SparkSession, data_dir: str, site: str = "P2", n: int = 6) -> DataFrame:
    """The first ``n`` accuracy rows of a plant in (lot, material) order,
    numbered by ``position``. Planned as a top-k, not a full sort."""
    acc = stages_for(spark, data_dir, site).accuracy
    first = acc.orderBy("LOT_NUM", "MaterialID").limit(n)
    # at most n rows remain, so numbering them in one partition is bounded
    from pyspark.sql import Window

    w = Window.orderBy("LOT_NUM", "MaterialID")
    return first.select(F.row_number().over(w).cast("int").alias("position"), *ACCURACY_COLUMNS)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered levels of the chart categories: size bands sorted as text,
    ingredients sorted by number, each numbered from 1."""
    from pyspark.sql import Window

    comp = plant_comparison(spark, data_dir)
    sizes = comp.where(F.col("Size").isNotNull()).select(
        F.lit("Size").alias("column_name"), F.col("Size").alias("level"), F.col("Size").alias("_text"),
        F.lit(None).cast("long").alias("_num"),
    )
    materials = comp.select(
        F.lit("MaterialID").alias("column_name"), F.col("MaterialID").cast("string").alias("level"),
        F.lit(None).cast("string").alias("_text"), F.col("MaterialID").alias("_num"),
    )
    # distinct first: what remains is one row per level, bounded by the
    # catalogue of bands and ingredient codes, so a per-column window is small
    levels = sizes.unionByName(materials).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("_num").asc_nulls_last(), F.col("_text").asc_nulls_last())
    return levels.select("column_name", "level", F.row_number().over(w).cast("int").alias("level_index"))


def order_fill_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and lot, weighed pounds as a percentage of ordered pounds."""
    acc = accuracy_by_site(spark, data_dir)
    per_lot = acc.groupBy("Site", "LOT_NUM").agg(
        F.max("ActTotalOrderWt").alias("ActTotalOrderWt"), F.max("OrderWt").alias("OrderWt")
    )
    return per_lot.withColumn(
        "fill_pct", F.try_divide(F.col("ActTotalOrderWt"), F.col("OrderWt")) * 100.0
    )


def lot_share_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and lot: do delivered shares sum to 100 and deviations to 0?

    Sums skip nulls and are rounded to 6 places; ``undefined`` counts rows
    without a deviation. A lot whose recipe shares do not close shows a
    tar_sum away from 100.
    """
    acc = accuracy_by_site(spark, data_dir)
    return acc.groupBy("Site", "LOT_NUM").agg(
        F.count(F.lit(1)).alias("materials"),
        F.round(F.sum("ActPerc"), 6).alias("act_sum"),
        F.round(F.sum("TarPercbyFirst"), 6).alias("tar_sum"),
        F.round(F.sum("OrderDiff_inPerc"), 6).alias("diff_sum"),
        F.count_if(F.col("OrderDiff_inPerc").isNull()).alias("undefined"),
    )
