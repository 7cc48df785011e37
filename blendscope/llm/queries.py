"""Jobs that apply each operator to the tables of a data folder.

Each takes ``(spark, data_dir)`` and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.llm import bpe, decontamination, language_model, packing, quality, rules, sharding, simhash, substrings, toxicity
from blendscope.llm.texts import small_batches
from blendscope.session import fresh_folder

TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of texts, ready for Python workers."""
    small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer(folder: str | None = None) -> str:
    """The content of the tokenizer file; its folder defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each text's token ids and of the text decoded from them."""
    rows = read(spark, data_dir, "documents").select("doc_id", bpe.encoded("text", tokenizer(), decode=True).alias("r"))
    return rows.select("doc_id", "r.n_tokens", F.sha2("r.ids", 256).alias("ids_sha256"), F.sha2("r.decoded", 256).alias("decoded_sha256"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark's items."""
    return decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    return substrings.repeat_digests(read(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, of eight that are near equal in bytes."""
    return sharding.document_shards(read(spark, data_dir, "documents"), fresh_folder(spark, "shard-map"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and the counts behind it."""
    return rules.verdicts(read(spark, data_dir, "documents"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's text is under a language model of the corpus."""
    return language_model.text_scores(read(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.quality_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document is in sequences of equal length for training."""
    return packing.packed_documents(read(spark, data_dir, "documents"), tokenizer())
