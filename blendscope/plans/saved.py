"""Jobs that write their result as a table and return it as read back.

Reports and later jobs can read the written folder instead of computing the table
again. A rerun with the same ``out_path`` replaces the table; without one, each run
writes a new folder below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.plans import accuracy, cleaning, quality
from blendscope.session import fresh_folder
from blendscope.sinks import write_and_read_back, write_report
from blendscope.sources import read_p1_log, read_p2_additions, read_p2_orders


def _with_counts(spark: SparkSession, site: str, raw_rows: DataFrame, clean: DataFrame, out_path: str | None) -> DataFrame:
    """Write the cleaned rows, and beside them a ``<path>-rows`` table of raw and clean counts."""
    path = out_path or fresh_folder(spark, f"clean-{site.lower()}")
    saved = write_and_read_back(spark, clean, [], path)
    kept = saved.agg(F.count("*").alias("clean_rows"))
    counts = raw_rows.select(F.lit(site).alias("Site"), F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"), kept.scalar().alias("clean_rows"))
    write_report(counts, f"{path}-rows", [])
    return saved


def clean_p1(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The older plant's kept additions, with their row counts before and after."""
    raw = read_p1_log(spark, data_dir).agg(F.count("*").alias("raw_rows"))
    return _with_counts(spark, "P1", raw, cleaning.clean_p1(spark, data_dir), out_path)


def clean_p2(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The newer plant's kept additions, with their row counts before and after."""
    joined = cleaning.p2_raw_joined_rows(read_p2_additions(spark, data_dir), read_p2_orders(spark, data_dir, with_position=False))
    raw = joined.agg(F.sum("rows").cast("long").alias("raw_rows"))
    return _with_counts(spark, "P2", raw, cleaning.clean_p2(spark, data_dir), out_path)


def canonical_additions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Both plants' raw additions in one schema, partitioned by plant."""
    return write_and_read_back(spark, cleaning.canonical_additions(spark, data_dir), ["Site"], out_path, "canonical-additions")


def blend_accuracy_p1(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The older plant's ingredient accuracy."""
    return write_and_read_back(spark, accuracy.blend_accuracy_p1(spark, data_dir), [], out_path, "accuracy-p1")


def blend_accuracy_p2(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The newer plant's ingredient accuracy."""
    return write_and_read_back(spark, accuracy.blend_accuracy_p2(spark, data_dir), [], out_path, "accuracy-p2")


def plant_comparison(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Both plants' deviations in one table."""
    return write_and_read_back(spark, accuracy.plant_comparison(spark, data_dir), [], out_path, "plant-comparison")


def error_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The newer plant's logging errors."""
    return write_and_read_back(spark, quality.error_log(spark, data_dir), [], out_path, "error-log")


def quarantine_p2_rows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The additions that break a logging rule, set aside."""
    return write_and_read_back(spark, quality.quarantine_p2_rows(spark, data_dir), [], out_path, "quarantine-p2")
