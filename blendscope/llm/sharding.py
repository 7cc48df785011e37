"""Sharding by virtual slots.

Records are hashed into a fixed number of slots, far more than there are shards. A
map gives each slot its shard. Balancing shards means editing a few entries of this
map, and each edit is stored as a new version, so old shard numbers stay explainable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots. The map and the sums per slot have this many rows at any data size.
SLOTS = 4096


def slot_of(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int")


def rebalanced(shard_of: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The map with as few slots moved as bring the shards' sizes close together.

    Each step moves one slot from the fullest shard to the emptiest, the one whose
    size comes closest to half the gap; it ends when no move would narrow the gap.
    Slots of shards that no longer exist are dealt out evenly first.
    """
    out = {slot: shard if shard < shards else slot % shards for slot, shard in shard_of.items()}
    held: dict[int, dict[int, int]] = {s: {} for s in range(shards)}
    for slot, shard in out.items():
        held[shard][slot] = sizes.get(slot, 0)
    total = {s: sum(own.values()) for s, own in held.items()}
    while True:
        full, empty = max(total, key=total.get), min(total, key=total.get)
        gap = total[full] - total[empty]
        fitting = [(abs(2 * size - gap), slot) for slot, size in held[full].items() if 0 < size < gap]
        if not fitting:
            return out
        slot = min(fitting)[1]
        out[slot] = empty
        held[empty][slot] = size = held[full].pop(slot)
        total[full] -= size
        total[empty] += size


def write_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int]) -> None:
    """Add a version of the slot map to the table at ``path``; earlier ones stay."""
    rows = spark.createDataFrame([(version, *x) for x in shard_of.items()], "version int, slot int, shard int")
    rows.coalesce(1).write.mode("append").parquet(path)


def read_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    rows = spark.read.schema("version int, slot int, shard int").parquet(path)
    return {r["slot"]: r["shard"] for r in rows.filter(F.col("version") == version).collect()}


def newest_version(spark: SparkSession, path: str) -> int | None:
    """The latest version of the slot map at ``path``, None if there is no map."""
    try:
        rows = spark.read.schema("version int, slot int, shard int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.agg(F.max("version")).first()[0]


def assign_shards(records: DataFrame, size: str, shards: int, map_path: str) -> DataFrame:
    """Adds ``virtual_slot``, ``shard`` and ``slot``, the record's place in its shard.

    ``records`` holds a few small columns that identify a record, and its size in
    ``size``. Places in a shard count from 0 without gaps. The newest slot map at
    ``map_path`` is balanced by size and stored as the next version; if there is none, an
    even map is stored first, as version 0. Equal records
    are counted before they are numbered, so one that makes up a large part of the
    table is never gathered row by row. Nulls are values like any other; an empty table
    gives an empty result. Columns with the names of the three new ones are replaced.
    """
    spark, records = records.sparkSession, records.drop("virtual_slot", "shard", "slot")
    slotted = records.select(F.struct("*").alias("record"), F.col(size).alias("size"), slot_of(*columns_of(records)).alias("virtual_slot"))
    counted = slotted.groupBy("virtual_slot", "record", "size").agg(F.count("*").alias("n"))
    per_slot = counted.groupBy("virtual_slot").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("size")).alias("size")).collect()
    version = newest_version(spark, map_path)
    if version is None:
        version = 0
        write_map(spark, map_path, version, {slot: slot % shards for slot in range(SLOTS)})
    shard_of = rebalanced(read_map(spark, map_path, version), {r["virtual_slot"]: r["size"] for r in per_slot}, shards)
    write_map(spark, map_path, version + 1, shard_of)
    rows_of = {r["virtual_slot"]: r["n"] for r in per_slot}
    starts, filled = [], dict.fromkeys(range(shards), 0)
    for slot, shard in sorted(shard_of.items()):
        starts.append((slot, shard, filled[shard]))
        filled[shard] += rows_of.get(slot, 0)
    places = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    before = F.sum("n").over(Window.partitionBy("virtual_slot").orderBy("record")) - F.col("n")
    first = F.col("start") + F.col("before")
    return (
        counted.withColumn("before", before)
        .join(F.broadcast(places), "virtual_slot")
        .select("record.*", "virtual_slot", "shard", F.explode(F.sequence(first, first + F.col("n") - 1)).alias("slot"))
    )


def columns_of(df: DataFrame) -> list[Column]:
    return [df[c] for c in df.columns]


def document_shards(documents: DataFrame, map_path: str, shards: int = 8) -> DataFrame:
    """Shards of near equal size in bytes for all documents.

    A text's size is its UTF-8 length plus 1, a null text's is 1.
    """
    text = F.coalesce("text", F.lit(""))
    records = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(records, "size", shards, map_path).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
