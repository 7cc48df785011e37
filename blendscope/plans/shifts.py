"""When an ingredient's dosing shifted for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendscope.functions import from_micro_units, micro_units
from blendscope.operators.shifts import SIGNIFICANCE, shift_periods
from blendscope.plans.stages import p1_stages, p2_stages

EPOCH = "1970-01-01 00:00:00"


def dosing_shift_periods(spark: SparkSession, data_dir: str, significance: float = SIGNIFICANCE) -> DataFrame:
    """The periods between lasting shifts of each ingredient's dosing error, per plant.

    A feeder that starts to fail, or a recalibration, begins a new period.
    """
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    time = F.timestamp_diff("MICROSECOND", epoch, F.col("END_TIME"))
    error = micro_units("ACTUAL") - micro_units("TARGET")
    rows = [
        p.clean.select(F.lit(p.plant.site).alias("Site"), "MaterialID", time.alias("time"), F.col("record_id").alias("id"), error.alias("value"))
        for p in (p1_stages(spark, data_dir), p2_stages(spark, data_dir))
    ]
    found = shift_periods(rows[0].unionByName(rows[1]), ["Site", "MaterialID"], significance)
    at = lambda c: F.timestamp_add("MICROSECOND", F.col(c), epoch)
    number = F.row_number().over(Window.partitionBy("Site", "MaterialID").orderBy("start", "first"))
    return found.select(
        "Site", "MaterialID", number.alias("period"), at("start").alias("from_time"), at("end").alias("to_time"),
        F.col("values").alias("additions"), (from_micro_units("total") / F.col("values")).alias("mean_error"),
    )
