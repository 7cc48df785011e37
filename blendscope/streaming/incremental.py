"""Keep a plant's accuracy table and error log current as new data arrives.

State lives in a folder of Parquet tables, all partitioned by a lot bucket
(the lot number divided by ``bucket_width``; lot numbers rise with time within
a run of lots, so new data touches few buckets):

``groups/``    append-only log of partial (lot, batch, material) groups, one
               batch of partials per merged slice or micro-batch
``orders/``    append-only log of order rows, with their export position
``accuracy/``  the accuracy table
``error_log/`` the error log

A merge appends the slice's partial groups and order rows to the logs, then
recomputes the accuracy and error-log rows of every lot in the touched
buckets from the logs and replaces exactly those bucket partitions. The
group merge is idempotent (first record by record id, max, min, logical
or), so merging a slice twice, in any order, or re-running a merge that
stopped midway, leaves the same tables. No row is ever dropped for being
late: a late row simply lands in the log and its lot is recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendscope.operators import lots as L
from blendscope.operators.plants import P1, P2, PlantRules, p1_canonical, p2_canonical
from blendscope.plans.quality import error_log_from
from blendscope.plans.stages import stages_from_groups
from blendscope.session import ensure_checkpoint_dir
from blendscope.sources.schemas import ACCURACY_COLUMNS

DEFAULT_BUCKET_WIDTH = 4096
ERROR_LOG_COLUMNS = ["LOT_NUM", "EndTime", "ErrorType"]
ORDER_LOG_COLUMNS = ["LOT_NUM", "TRGT_WGHT", "_file", "_row"]

ACCURACY_SCHEMA = T.StructType(
    [
        T.StructField("LOT_NUM", T.LongType()),
        T.StructField("MaterialID", T.LongType()),
        T.StructField("EndTime", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in ACCURACY_COLUMNS[3:]]
)
ORDER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("LOT_NUM", T.LongType()),
        T.StructField("TRGT_WGHT", T.DoubleType()),
        T.StructField("_file", T.StringType()),
        T.StructField("_row", T.LongType()),
    ]
)
ERROR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("LOT_NUM", T.LongType()),
        T.StructField("EndTime", T.TimestampNTZType()),
        T.StructField("ErrorType", T.StringType()),
    ]
)


class LotTables:
    """The state folder of one plant's incrementally maintained tables.

    ``canonical`` turns the plant's raw export rows into canonical additions
    (``p1_canonical`` or ``p2_canonical``). For a plant whose ordered weight
    lives in an orders export, pass order rows with each merge (they are
    logged like the additions) or a ``static_orders`` frame that is read
    whole at each refresh. Order rows carry their export position in
    ``_file`` and ``_row`` (as ``read_p2_orders`` gives them).
    """

    def __init__(self, spark: SparkSession, root: str, plant: PlantRules,
                 canonical: Callable[[DataFrame], DataFrame], static_orders: DataFrame | None = None,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH, orders_export: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.plant = plant
        self.canonical = canonical
        self.static_orders = static_orders
        self.bucket_width = bucket_width
        self.orders_export = orders_export or static_orders is not None

    # paths -----------------------------------------------------------------
    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _bucket(self, lot: str = "LOT_NUM"):
        return F.floor(F.col(lot) / F.lit(self.bucket_width)).cast("long")

    def _exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path(name))
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(path)

    def _touched(self, rows: DataFrame) -> DataFrame:
        """The buckets of the rows' lots, one row each."""
        return rows.select(self._bucket().alias("bucket")).where("bucket IS NOT NULL").distinct()

    def log(self, name: str, rows: DataFrame) -> None:
        """Append rows to a log, by the bucket of their lot."""
        rows.withColumn("bucket", self._bucket()).write.mode("append").partitionBy("bucket").parquet(self._path(name))

    def logged(self, name: str, schema: T.StructType, buckets: DataFrame) -> DataFrame:
        """The log's rows of some buckets; the join prunes the folders of all others."""
        if not self._exists(name):
            return self.spark.createDataFrame([], schema)
        full = T.StructType([*schema.fields, T.StructField("bucket", T.LongType())])
        return self.spark.read.schema(full).parquet(self._path(name)).join(F.broadcast(buckets), "bucket", "left_semi").drop("bucket")

    # merging ---------------------------------------------------------------
    def merge(self, additions: DataFrame, orders: DataFrame | None = None) -> None:
        """Merge one slice of raw export rows and refresh the tables of its lots."""
        rows = self.canonical(additions)
        partial = L.addition_groups(L.by_lot(rows, ranges=True))  # consecutive lots share few buckets, so few files
        touched = self._touched(rows)
        self.log("groups", partial)
        if orders is not None:
            order_rows = orders.select(*ORDER_LOG_COLUMNS)
            touched = touched.union(self._touched(order_rows)).distinct()
            self.log("orders", order_rows)
        self._refresh(touched, partial.schema)

    def _refresh(self, touched: DataFrame, group_schema: T.StructType) -> None:
        """Recompute the accuracy and the error log of the given buckets from the logs."""
        ensure_checkpoint_dir(self.spark)
        buckets = touched.checkpoint()
        orders = None
        if self.static_orders is not None:
            orders = self.static_orders.select(*ORDER_LOG_COLUMNS)
            orders = orders.withColumn("bucket", self._bucket()).join(buckets, "bucket", "left_semi").drop("bucket")
        elif self.orders_export:
            orders = self.logged("orders", ORDER_LOG_SCHEMA, buckets)
        logged = L.by_lot(self.logged("groups", group_schema, buckets))
        stages = stages_from_groups(L.merge_addition_groups(logged), self.plant, orders)
        if self.plant.value_limit is None and not self.plant.one_batch_rule:
            self._replace("accuracy", stages.accuracy.select(*ACCURACY_COLUMNS), buckets)
            return
        stages.materials.persist()  # both tables come from it, so the log is read and shuffled once
        try:
            self._replace("accuracy", stages.accuracy.select(*ACCURACY_COLUMNS), buckets)
            self._replace("error_log", error_log_from(stages).select(*ERROR_LOG_COLUMNS), buckets)
        finally:
            stages.materials.unpersist()

    def refresh_from(self, name: str, merged: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Recompute derived tables from a log, for the buckets that ``merged`` rows touch."""
        ensure_checkpoint_dir(self.spark)
        buckets = self._touched(merged).checkpoint()
        for table, derive in tables.items():
            self._replace(table, derive(self.logged(name, merged.schema, buckets)), buckets)

    def _replace(self, name: str, rows: DataFrame, buckets: DataFrame) -> None:
        """Replace the given bucket partitions of a derived table.

        Every touched bucket gets one marker row (all values null) so a
        bucket whose lots all left the table is still overwritten; readers
        skip marker rows.
        """
        out = rows.withColumn("bucket", self._bucket()).unionByName(buckets, allowMissingColumns=True)
        (
            out.hint("rebalance", "bucket").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self._path(name))
        )

    # reading ---------------------------------------------------------------
    def table(self, name: str, schema: T.StructType) -> DataFrame:
        if not self._exists(name):
            return self.spark.createDataFrame([], schema)
        full = T.StructType(schema.fields + [T.StructField("bucket", T.LongType())])
        return (
            self.spark.read.schema(full).parquet(self._path(name))
            .where(F.col("LOT_NUM").isNotNull())
            .select(*schema.fieldNames())
        )

    def accuracy_table(self) -> DataFrame:
        return self.table("accuracy", ACCURACY_SCHEMA)

    def error_log_table(self) -> DataFrame:
        return self.table("error_log", ERROR_LOG_SCHEMA)


def p2_tables(spark: SparkSession, root: str, static_orders: DataFrame | None = None,
              bucket_width: int = DEFAULT_BUCKET_WIDTH) -> LotTables:
    """Incremental tables of the newer plant (additions and orders)."""
    return LotTables(spark, root, P2, p2_canonical, static_orders, bucket_width, orders_export=True)


def p1_tables(spark: SparkSession, root: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> LotTables:
    """Incremental tables of the older plant (its logger export)."""
    return LotTables(spark, root, P1, p1_canonical, None, bucket_width)
