"""Labelled training rows for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most, a sample by a hash of their ids.
TRAINING_ROWS = 12_000


def fold(doc_id: Column | str, folds: int) -> Column:
    """The part of the data that a document belongs to; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def training_rows(documents: DataFrame, labels: DataFrame, label: str, used: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents for which ``used`` holds.

    The labels are sampled first, so few rows are sent to all documents. Labels that are
    null are left out; an id that has several labels counts with the largest.
    """
    chosen = labels.filter(used & F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
