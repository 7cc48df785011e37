"""The balance of shards, counted on made-up records."""

from __future__ import annotations

from collections import defaultdict

from blendscope.llm import sharding
from blendscope.session import fresh_folder


def test_shards_are_near_equal_and_numbered_without_gaps(spark):
    """A third of all records are equal, and one is as large as a thousand others."""
    rows = [(i, 1 + i % 90, "x") for i in range(20_000)] + [(-1, 3, "same")] * 10_000 + [(-2, 45_000, "large"), (None, 1, None)]
    records = spark.createDataFrame(rows, "id long, bytes long, count string")
    found = sharding.assign_shards(records, "bytes", 8, fresh_folder(spark, "test-shards")).collect()
    assert sorted(((r["id"], r["bytes"], r["count"]) for r in found), key=str) == sorted(rows, key=str)
    sizes, places = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r["shard"]] += r["bytes"]
        places[r["shard"]].append(r["slot"])
    mean = sum(sizes.values()) / 8
    assert set(sizes) == set(range(8)) and all(abs(size - mean) < 0.02 * mean for size in sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in places.values())
