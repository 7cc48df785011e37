"""All stages over made-up documents whose other columns have the names that stages use."""

from __future__ import annotations

import random

import corpus_pipeline
from blendscope.session import fresh_folder

NAMES = ["repeats", "hits", "_found_0", "found0", "_kept", "_row", "_cut", "_judged", "judged", "cut", "others", "document", "row", "key", "number", "count", "a.b"]


def test_other_columns_pass_unchanged(spark):
    rng = random.Random(6)
    words = [a + b for a in "ba ko été mi zu ra".split() for b in "n s lo ra tek fu".split()]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, item = text(60), text(15)
    texts = [f"{text(80)}\n{text(90)}" for _ in range(12)]
    texts[1] += f" {passage}"
    texts[2] = f"{passage} {texts[2]}"
    texts[3] += f" {item} {text(20)}"
    rows = [(i, t, len(t or ""), *(f"{name} {i}" for name in NAMES)) for i, t in enumerate([*texts, texts[0], "too short", None, ""])]
    data_dir = fresh_folder(spark, "pipeline-test")
    spark.createDataFrame([("x", item), (None, None)], "item_id string, text string").write.parquet(f"{data_dir}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, " + ", ".join(f"`{name}` string" for name in NAMES))
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{number}")
        docs = spark.read.parquet(f"{data_dir}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            for row in docs.collect():
                assert [row[name] for name in NAMES] == [f"{name} {row['doc_id']}" for name in NAMES]
                assert row["n_chars"] == len(row["text"])
    cut = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/3").collect()}
    assert not any(p in t for p in (passage, item) for t in cut.values()) and cut[4] == texts[4]
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(12))


def test_no_documents(spark):
    data_dir = fresh_folder(spark, "pipeline-test")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{data_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
