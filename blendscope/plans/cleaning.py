"""Cleaning jobs: canonical additions, each plant's kept records, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.functions import plain_number
from blendscope.operators import lots as L
from blendscope.operators.plants import P2, p1_canonical, p2_canonical, p2_joined_canonical
from blendscope.plans.stages import PlantStages, p1_stages, p2_stages, stages_from_canonical
from blendscope.session import ensure_checkpoint_dir
from blendscope.sources import read_p1_log, read_p2_additions, read_p2_orders
from blendscope.sources.schemas import P1_CLEAN_COLUMNS, P2_CLEAN_COLUMNS


def canonical_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both plants' raw additions in one canonical schema, before any rule.

    Older plant: one row per log row, codes recoded and the end time built
    from its parts. Newer plant: one row per addition and matching order row
    (one row with a null ordered weight where the lot has no order). Nothing
    is filtered; repeated and incomplete rows stay.
    """
    p1 = p1_canonical(read_p1_log(spark, data_dir), keep_complete=False)
    p2 = p2_joined_canonical(read_p2_additions(spark, data_dir), read_p2_orders(spark, data_dir, with_position=False))
    return p1.unionByName(p2)


def p1_clean_columns(clean: DataFrame) -> DataFrame:
    return clean.select(F.col("record_id").alias("RecordID"), *P1_CLEAN_COLUMNS[1:])


def p2_clean_columns(clean: DataFrame) -> DataFrame:
    return clean.select(F.col("record_id").alias("ADD_ID"), *P2_CLEAN_COLUMNS[1:])


def clean_p1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older plant's kept additions.

    Normalises the export (end time from parts, retired codes recoded), keeps
    the first record of each (lot, material, batch), only lots whose batches
    all hold the same number of distinct materials, only rows ending after
    2018-01-01, and last drops rows with any missing value.
    """
    return p1_clean_columns(p1_stages(spark, data_dir).clean)


def clean_p2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newer plant's kept additions, with the ordered weight of the lot.

    Lots are judged on all joined rows by four logging rules (missing
    additions, weight spread over 1000 lb, material 0, a single batch);
    failing lots are dropped whole, then rows ending before 2019-01-01 and
    rows with any missing value. Of repeated (lot, material, batch) records
    the first logged one is kept, joined to the lot's first order row.
    """
    return p2_clean_columns(p2_stages(spark, data_dir).clean)


def p2_raw_joined_rows(additions: DataFrame, orders: DataFrame) -> DataFrame:
    """Row count of the additions joined to their orders, per lot."""
    per_lot_orders = orders.groupBy("LOT_NUM").agg(F.count(F.lit(1)).alias("order_rows"))
    per_lot_adds = additions.groupBy("LOT_NUM").agg(F.count(F.lit(1)).alias("adds"))
    joined = per_lot_adds.join(per_lot_orders, "LOT_NUM", "left")
    return joined.select(
        (F.col("adds") * F.greatest(F.coalesce(F.col("order_rows"), F.lit(0)), F.lit(1))).alias("rows")
    )


def kept_row_count(stages: PlantStages) -> DataFrame:
    """One row, ``clean_rows``: how many records cleaning keeps.

    Every (lot, material) row of the lot chain counts its kept records, so the
    total over accepted lots equals the size of the kept-records table without
    building it: the count reads the export once, through the lot chain only.
    """
    kept = stages.materials.where(F.col("ok")).agg(F.sum("n_kept").alias("n"))
    return kept.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("clean_rows"))


def cleaning_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: rows in, rows kept by cleaning, and the percentage kept.

    The newer plant's incoming rows are counted after the join with its
    orders, so an addition with two order rows counts twice.
    """
    p1_raw = read_p1_log(spark, data_dir).agg(F.count(F.lit(1)).alias("raw_rows"))
    p1_clean = kept_row_count(p1_stages(spark, data_dir))
    additions = read_p2_additions(spark, data_dir).select("LOT_NUM")
    orders = read_p2_orders(spark, data_dir, with_position=False).select("LOT_NUM")
    p2_raw = p2_raw_joined_rows(additions, orders).agg(F.sum("rows").cast("long").alias("raw_rows"))
    p2_clean = kept_row_count(p2_stages(spark, data_dir))
    p1 = p1_raw.select(F.lit("P1").alias("Site"), "raw_rows", p1_clean.scalar().alias("clean_rows"))
    p2 = p2_raw.select(F.lit("P2").alias("Site"), F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                       p2_clean.scalar().alias("clean_rows"))
    return with_percent_kept(p1.unionByName(p2))


def with_percent_kept(counts: DataFrame) -> DataFrame:
    """Row counts before and after cleaning, with the percentage kept."""
    return counts.withColumn(
        "percent_kept", F.try_divide(F.col("clean_rows").cast("double"), F.col("raw_rows").cast("double")) * 100.0
    )


def retention_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning summary sentence per plant, e.g. 'P1 data reduced to  99.5 %'."""
    kept = cleaning_retention(spark, data_dir)
    return kept.select(
        "Site",
        F.concat(F.col("Site"), F.lit(" data reduced to  "), plain_number("percent_kept"), F.lit(" %")).alias("message"),
    )


def clean_p2_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the newer plant's cleaning on its own output until a round
    removes nothing.

    One pass can leave lots that break a rule on their remaining rows (the
    cutoff and null filters drop single rows after the lot rules). Round 1 is
    ``clean_p2``; each later round judges the previous round's rows with
    their own ordered weight. Each round's rows are checkpointed so lineage
    stays short; ``rounds`` counts the rounds run, the last removing nothing.
    """
    ensure_checkpoint_dir(spark)
    current = p2_stages(spark, data_dir).clean.select(L.GROUP_COLUMNS[:8]).checkpoint()
    before = current.count()
    rounds = 1
    while True:
        raw = current.select(
            F.lit("P2").alias("Site"),
            "record_id",
            "LOT_NUM",
            "BATCH_NUM",
            "MaterialID",
            "TARGET",
            "ACTUAL",
            "TRGT_WGHT",
            "END_TIME",
            F.lit(True).alias("complete"),
        )
        stages = stages_from_canonical(raw, P2)
        nxt = stages.clean.select(L.GROUP_COLUMNS[:8]).checkpoint()
        after = nxt.count()
        rounds += 1
        current = nxt
        if after == before:
            break
        before = after
    return p2_clean_columns(current).withColumn("rounds", F.lit(rounds).cast("int"))
