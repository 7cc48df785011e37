"""Declared schemas of the plant exports.

Every export is read with these schemas rather than inferred ones, so a file
that lacks a declared column fails the ingest instead of silently yielding
nulls (see ``sources.exports.read_export``).
"""

from pyspark.sql import types as T

_TIME_PARTS = ["YY", "MM", "DD", "HH", "NN", "SS"]

# The older plant's logger export: one row per logged addition, times split
# into six integer parts (NN is the minute).
P1_LOG = T.StructType(
    [
        T.StructField("RecordID", T.LongType()),
        T.StructField("Lot", T.LongType()),
        T.StructField("Batch", T.IntegerType()),
        T.StructField("MaterialID", T.LongType()),
        T.StructField("TargetWeight", T.DoubleType()),
        T.StructField("AddWeight", T.DoubleType()),
        T.StructField("OrderWeight", T.DoubleType()),
    ]
    + [T.StructField(f"Start{p}", T.IntegerType()) for p in _TIME_PARTS]
    + [T.StructField(f"End{p}", T.IntegerType()) for p in _TIME_PARTS]
)

# The newer plant's additions: one row per logged addition.
P2_ADDITIONS = T.StructType(
    [
        T.StructField("ADD_ID", T.LongType()),
        T.StructField("LOT_NUM", T.LongType()),
        T.StructField("BATCH_NUM", T.IntegerType()),
        T.StructField("MaterialID", T.LongType()),
        T.StructField("TARGET", T.DoubleType()),
        T.StructField("ACTUAL", T.DoubleType()),
        T.StructField("END_TIME", T.TimestampNTZType()),
    ]
)

# The newer plant's orders: one row per exported order.
P2_ORDERS = T.StructType(
    [
        T.StructField("LOT_NUM", T.LongType()),
        T.StructField("TRGT_WGHT", T.DoubleType()),
    ]
)

EXPORTS = {
    "p1_log": P1_LOG,
    "p2_additions": P2_ADDITIONS,
    "p2_orders": P2_ORDERS,
}

# One canonical shape for the additions of every plant; record_id is the
# plant's own record number, used to pick the first of repeated records.
CANONICAL_ADDITIONS = T.StructType(
    [
        T.StructField("Site", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("LOT_NUM", T.LongType()),
        T.StructField("BATCH_NUM", T.IntegerType()),
        T.StructField("MaterialID", T.LongType()),
        T.StructField("TARGET", T.DoubleType()),
        T.StructField("ACTUAL", T.DoubleType()),
        T.StructField("TRGT_WGHT", T.DoubleType()),
        T.StructField("END_TIME", T.TimestampNTZType()),
    ]
)

ACCURACY_COLUMNS = [
    "LOT_NUM",
    "MaterialID",
    "EndTime",
    "IngredWeight",
    "ActTotalOrderWt",
    "OrderWt",
    "FirstBatchTarWt",
    "FirstBatchIngredWeight",
    "TarPercbyFirst",
    "ActPerc",
    "OrderDiff_inPerc",
]

P1_CLEAN_COLUMNS = ["RecordID", "LOT_NUM", "BATCH_NUM", "MaterialID", "TARGET", "ACTUAL", "TRGT_WGHT", "END_TIME"]
P2_CLEAN_COLUMNS = ["ADD_ID", "LOT_NUM", "BATCH_NUM", "MaterialID", "TARGET", "ACTUAL", "END_TIME", "TRGT_WGHT"]
