"""Upkeep of the list of retired ingredient codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.sources import read_p1_log, read_p2_additions


def batch_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct set of ingredient codes that a batch holds, and how many batches hold it.

    Codes are taken as logged. Additions without a batch number or an ingredient code are
    left out.
    """
    p1 = read_p1_log(spark, data_dir).select(F.lit("P1").alias("Site"), F.col("Lot").alias("LOT_NUM"), F.col("Batch").alias("BATCH_NUM"), "MaterialID")
    p2 = read_p2_additions(spark, data_dir).select(F.lit("P2").alias("Site"), "LOT_NUM", "BATCH_NUM", "MaterialID")
    rows = p1.unionByName(p2).where("BATCH_NUM IS NOT NULL AND MaterialID <> 0")
    batches = rows.groupBy("Site", "LOT_NUM", "BATCH_NUM").agg(F.array_sort(F.collect_set("MaterialID")).alias("codes"))
    return batches.groupBy("codes").agg(F.count("*").alias("batches"))


def code_pairs(items: str) -> "tuple[F.Column, F.Column]":
    """Explode each item of an array column, and then the items after it."""
    return F.posexplode(items).alias("at", "a"), F.slice(items, F.col("at") + 2, F.greatest(F.size(items), F.lit(1))).alias("later")


def interchangeable_codes(contents: DataFrame) -> DataFrame:
    """Pairs of codes of which either one is found beside the same other codes.

    Every content is entered once for each of its codes, under the codes that remain
    without it. Entries under one key differ in a single code, so they form the pairs
    directly and no two batches are ever compared. A key has at most as many entries as
    there are ingredient codes.
    """
    codes = contents.where(F.size("codes") > 1).select("codes", "batches", F.explode("codes").alias("code"))
    entries = codes.groupBy(F.array_remove("codes", F.col("code")).alias("rest")).agg(F.array_sort(F.collect_list(F.struct("code", "batches"))).alias("found"))
    pairs = entries.where(F.size("found") > 1).select("found", *code_pairs("found")[:1])
    pairs = pairs.select("a", F.explode(code_pairs("found")[1]).alias("b"))
    pairs = pairs.groupBy(F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b")).agg(
        F.count("*").alias("contexts"), F.sum("a.batches").alias("batches_a"), F.sum("b.batches").alias("batches_b")
    )
    both = contents.select("codes", "batches", *code_pairs("codes")[:1]).select("batches", F.col("a").alias("code_a"), F.explode(code_pairs("codes")[1]).alias("code_b"))
    both = both.groupBy("code_a", "code_b").agg(F.sum("batches").alias("together"))
    return pairs.join(both, ["code_a", "code_b"], "left").withColumn("together", F.coalesce("together", F.lit(0)))


def alias_code_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ingredient codes that may stand for one ingredient.

    contexts     different sets of other codes beside which either code is found
    batches_a/b  batches that hold code a, or b, beside one of these sets
    together     batches that hold both codes; two names of one ingredient seldom do
    """
    return interchangeable_codes(batch_contents(spark, data_dir))
