"""Structured Streaming jobs over the plant exports.

Each job reads an export folder (or file) as a stream and, in
``foreachBatch``, merges the micro-batch into the plant's incremental tables
(``streaming.incremental``). The stream's checkpoint records which files were
consumed and the merge itself is idempotent, so a job stopped at any point
restarts without loss or double counting. No watermark is set on these jobs:
a row arriving days after its end time still updates its lot.

``hourly_additions`` is the one windowed aggregate: hourly counts per plant,
finalised by an event-time watermark, which deliberately drops rows arriving
later than the watermark allows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendscope.functions import time_from_parts
from blendscope.plans.quality import daily_counts_from
from blendscope.session import fresh_folder
from blendscope.sources import read_p2_orders, schemas, table_path
from blendscope.sources.exports import check_columns
from blendscope.streaming.incremental import LotTables, p1_tables, p2_tables


def run_merges(stream: DataFrame, merge: Callable[[DataFrame], object], checkpoint: str) -> None:
    """Hand what the stream holds now to ``merge``, one micro-batch after another."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge(batch)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def export_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a folder of export files, or over one export file
    (then its folder is watched for that file name). A missing column stops the ingest."""
    check_columns(spark.read.parquet(path).schema, schema, path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def accuracy_stream_p2(spark: SparkSession, additions_path: str, orders: DataFrame, state: str,
                       files_per_batch: int | None = None) -> LotTables:
    """Stream the newer plant's additions into its incremental tables, with
    the orders as a static table; returns the tables' handle."""
    tables = p2_tables(spark, state, static_orders=orders)
    run_merges(export_stream(spark, additions_path, schemas.P2_ADDITIONS, files_per_batch), tables.merge, f"{state}/_stream")
    return tables


def accuracy_stream_p1(spark: SparkSession, log_path: str, state: str, files_per_batch: int | None = None) -> LotTables:
    """Stream the older plant's logger export into its incremental tables."""
    tables = p1_tables(spark, state)
    run_merges(export_stream(spark, log_path, schemas.P1_LOG, files_per_batch), tables.merge, f"{state}/_stream")
    return tables


def stream_accuracy_p2(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Continuously maintained accuracy table of the newer plant, from its
    additions read as a stream and its orders as a static table."""
    state = state or fresh_folder(spark, "stream-accuracy-p2")
    tables = accuracy_stream_p2(spark, table_path(data_dir, "p2_additions"), read_p2_orders(spark, data_dir), state)
    return tables.accuracy_table()


def stream_error_log(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Continuously maintained error log of the newer plant."""
    state = state or fresh_folder(spark, "stream-error-log")
    tables = accuracy_stream_p2(spark, table_path(data_dir, "p2_additions"), read_p2_orders(spark, data_dir), state)
    return tables.error_log_table()


def stream_daily_error_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Faulty lots per day and error type, from the continuously maintained
    error log (a lot moves between days or types as its rows arrive)."""
    return daily_counts_from(stream_error_log(spark, data_dir, state))


def stream_accuracy_p1(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Continuously maintained accuracy table of the older plant."""
    state = state or fresh_folder(spark, "stream-accuracy-p1")
    return accuracy_stream_p1(spark, table_path(data_dir, "p1_log"), state).accuracy_table()


# Rows ending more than this long before the latest end time seen are too
# late for the hourly counts and are dropped by the watermark.
HOURLY_LATENESS = "6 hours"


def hourly_additions(p1_stream: DataFrame, p2_stream: DataFrame, lateness: str = HOURLY_LATENESS) -> DataFrame:
    """Hourly addition counts per plant over both streams, each hour emitted
    once the event-time watermark passes its end.

    Each stream has its own watermark, and the slower one decides, so the plant
    whose export is further ahead doesn't make the other's rows late."""

    def timed(stream: DataFrame, site: str, end: Column) -> DataFrame:
        rows = stream.select(F.lit(site).alias("Site"), end.cast("timestamp").alias("event_time"))
        return rows.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)

    both = timed(p1_stream, "P1", time_from_parts("End")).unionByName(timed(p2_stream, "P2", F.col("END_TIME")))
    counts = both.groupBy("Site", F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("additions"))
    return counts.select(
        "Site",
        F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
        F.col("w.end").cast("timestamp_ntz").alias("hour_end"),
        "additions",
    )


def stream_hourly_additions_watermarked(spark: SparkSession, data_dir: str, out: str | None = None,
                                        lateness: str = HOURLY_LATENESS) -> DataFrame:
    """Hourly addition counts per plant from both export streams, appended to
    a Parquet table as each hour is finalised by the watermark; returns the
    finalised hours written so far. Hours still open when the input ends stay
    in the stream's state until later data moves the watermark."""
    out = out or fresh_folder(spark, "hourly-additions")
    p1 = export_stream(spark, table_path(data_dir, "p1_log"), schemas.P1_LOG)
    p2 = export_stream(spark, table_path(data_dir, "p2_additions"), schemas.P2_ADDITIONS)
    query = (
        hourly_additions(p1, p2, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/table")
        .option("checkpointLocation", f"{out}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("Site string, hour_start timestamp_ntz, hour_end timestamp_ntz, additions long").parquet(
        f"{out}/table"
    )
