"""From raw documents to token ids, in stages that are each written as Parquet.

A stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
columns of ``docs``; the last one returns token ids. ``run`` applies all stages to the
documents of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.llm import bpe, decontamination, queries, rules, simhash, substrings
from blendscope.llm.texts import small_batches
from blendscope.session import fresh_folder


def apart(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one, so that no name clashes with a stage's own."""
    others = [docs[f"`{c}`"].alias(c) for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def together(rows: DataFrame, text: str, like: DataFrame) -> DataFrame:
    """The columns of ``like`` again, with another text, and its length where the table has one."""
    columns = {c: F.col("text" if c == "text" else f"others.`{c}`") for c in like.columns} | {"text": F.col(text)}
    if "n_chars" in like.columns:
        columns["n_chars"] = F.length(text).cast(like.schema["n_chars"].dataType)
    return rows.select(*(value.alias(c) for c, value in columns.items()))


def clean_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop poor lines, and documents that the quality rules reject; null and empty texts are among them."""
    small_batches(spark)
    judged = apart(docs).withColumn("judged", rules.judge("text")).filter("judged.kept")
    return together(judged, "judged.cleaned", docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; texts without words form one group."""
    small_batches(spark)
    return simhash.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that occur more than once out of all texts; null and short texts stay."""
    small_batches(spark)
    found = substrings.find_repeats(apart(docs)).withColumn("cut", substrings.without_repeats("text", "repeats"))
    return together(found, "cut", docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark's items out of all texts; null and empty texts stay."""
    found = decontamination.find_items(apart(docs), queries.read(spark, data_dir, "benchmark"))
    return together(found.withColumn("cut", decontamination.without_spans("text", "hits.spans")), "cut", docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each text, as little-endian unsigned 32-bit integers; a null text has none."""
    small_batches(spark)
    return docs.select("doc_id", bpe.encoded("text", queries.tokenizer()).alias("r")).select("doc_id", "r.n_tokens", "r.ids")


STAGES = [
    ("quality rules", clean_by_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read again."""
    docs, folder = queries.read(spark, data_dir, "documents"), fresh_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
