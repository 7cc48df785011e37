"""Readers of the plant exports landed as Parquet.

Each reader checks the stored schema against the declared one before reading,
so a missing column stops the ingest, and turns floating NaN into null, since
both mean "no value" in a weighing log. Paths are arguments; a path may name a
single file or a folder of files of the same export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendscope.sources import schemas


class MissingColumnError(ValueError):
    """A declared column is absent from an export."""


def table_path(data_dir: str, name: str) -> str:
    """Location of export ``name`` inside a folder of landed exports."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when a declared column is missing from the stored schema."""
    present = {f.name for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks declared column(s): {', '.join(missing)}")


def _nan_to_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def read_export(spark: SparkSession, path: str, schema: T.StructType, with_position: bool = False) -> DataFrame:
    """Read one export with its declared schema.

    With ``with_position`` the result carries ``_file`` and ``_row``, the
    export's own row order (file path, then row within the file), which some
    rules use to pick the first of several rows.
    """
    stored = spark.read.parquet(path).schema
    check_columns(stored, schema, path)
    df = spark.read.schema(schema).parquet(path)
    if with_position:
        df = df.select(
            *schema.fieldNames(),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return _nan_to_null(df, schema)


def read_p1_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, table_path(data_dir, "p1_log"), schemas.P1_LOG)


def read_p2_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, table_path(data_dir, "p2_additions"), schemas.P2_ADDITIONS)


def read_p2_orders(spark: SparkSession, data_dir: str, with_position: bool = True) -> DataFrame:
    return read_export(spark, table_path(data_dir, "p2_orders"), schemas.P2_ORDERS, with_position=with_position)
