"""Connected components of a graph that is only held as distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendscope.session import ensure_checkpoint_dir


def _least_neighbour(arcs: DataFrame) -> DataFrame:
    """For each node ``a``: the smallest of itself and its neighbours ``b``."""
    return arcs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``root``.

    ``links`` has two columns of longs, ``a`` and ``b``. In each round every node hands
    its smallest neighbour first to its larger neighbours, then to its smaller ones, so
    that paths shorten to stars around each component's smallest node. Nodes of high
    degree are reduced before the shuffle. Each round is written to the checkpoint
    folder; rounds end when nothing changes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = both.join(_least_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a != b").distinct()
        smaller = larger.join(_least_neighbour(larger), "a")
        smaller = smaller.select("b", "least").union(smaller.select("a", "least")).toDF("a", "b")
        edges = smaller.filter("a != b").distinct().checkpoint()
