"""Report sinks: tables written as Parquet folders partitioned by a facet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blendscope.session import fresh_folder


def write_report(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` to ``path`` partitioned by ``partition_by``.

    A rerun replaces the folder's whole content (static overwrite), so a
    facet value that disappeared leaves no stale folder behind. Rows are brought
    together by facet first, large facets in several tasks, so the number of files
    follows the size of the data.
    """
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_report(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written report back with the schema and column order of ``like``.

    The schema is given explicitly, so partition values keep their declared
    types (an ingredient code stays text) instead of being inferred.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_and_read_back(spark: SparkSession, df: DataFrame, partition_by: list[str], path: str | None = None,
                        purpose: str = "report") -> DataFrame:
    """Write a report and return it as read back from storage."""
    target = path or fresh_folder(spark, purpose)
    write_report(df, target, partition_by)
    return read_report(spark, target, df)


def sink_report_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Save the combined deviation table partitioned by Site and Size, and
    return the rows read back, unchanged in names, types and values."""
    from blendscope.plans.accuracy import plant_comparison

    return write_and_read_back(spark, plant_comparison(spark, data_dir), ["Site", "Size"], out_path,
                               purpose="plant-comparison")
