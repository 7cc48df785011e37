"""The trie of conversation prefixes: how many conversations begin alike, and how far.

Turns stand in positional columns, and one ROLLUP over these columns counts all prefixes
together. A conversation with more turns than there are columns goes on in further rows,
each keyed by the trie node at which the row before it ended; the ROLLUP covers them too.

A node belongs to its smallest conversation. That conversation also owns every deeper
node on its way, so each conversation owns the last part of its turns and shares the
part before. Sums over a subtree are therefore sums over its conversations: of the bytes
that each shares with a smaller one, and of the branches that end with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendscope.session import ensure_checkpoint_dir

#: Positional columns, and so turns in a row.
WIDTH = 8
#: Neighbouring conversation ids that are written into one piece of a node's list.
LISTED = 10_000

#: The key of the node without turns.
ROOT = "named_struct('a', 0L, 'b', 0L)"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its depth, its id, and the node and bytes before and after it.

    A node's key is made of the hashes of all turns on the way to it, 128 bits in all.
    """
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *texts).withColumn("depth", F.row_number().over(order))
    rows = rows.withColumns({k: F.xxhash64(F.lit(seed), "depth", "role", "text") for seed, k in enumerate("ab")} | {"bytes": F.octet_length("text").cast("long")})
    rows = rows.withColumns({f"to_{k}": F.bit_xor(k).over(so_far) for k in "ab"} | {"through": F.sum("bytes").over(so_far), "n_turns": F.count("*").over(whole)})
    node = lambda key: F.struct(*(key(k).alias(k) for k in "ab"))
    return rows.select(
        "conv_id",
        "n_turns",
        F.struct(
            "depth",
            F.struct("a", "b").alias("id"),
            node(lambda k: F.col(f"to_{k}").bitwiseXOR(F.col(k))).alias("before"),
            node(lambda k: F.col(f"to_{k}")).alias("node"),
            (F.col("through") - F.col("bytes")).alias("bytes_before"),
            "through",
        ).alias("t"),
    )


def turn_columns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows of ``WIDTH`` turns: their ids in columns, and the nodes on the way."""
    row = F.floor((F.col("t.depth") - 1) / WIDTH).alias("row")
    rows = numbered_turns(turns).groupBy("conv_id", "n_turns", row).agg(F.array_sort(F.collect_list("t")).alias("t"))
    rows = rows.withColumn("nodes", F.concat(F.array(F.col("t")[0]["before"]), F.col("t.node"))).withColumn("bytes", F.concat(F.array(F.col("t")[0]["bytes_before"]), F.col("t.through")))
    silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
    silent = silent.selectExpr("conv_id", "0L AS n_turns", "0L AS row", f"array({ROOT}) AS nodes", "array(0L) AS bytes")
    return rows.select("*", *(F.get("t", F.lit(i))["id"].alias(f"turn{i}") for i in range(WIDTH))).drop("t").unionByName(silent, allowMissingColumns=True)


def prefixes(rows: DataFrame, **sums: str) -> DataFrame:
    """One row per node: its key, depth and smallest conversation, and further aggregates."""
    columns = ", ".join(f"turn{i}" for i in range(WIDTH))
    more = "".join(f", {sql} AS {name}" for name, sql in sums.items())
    found = rows.sparkSession.sql(
        f"""SELECT row, {WIDTH} - bit_count(grouping_id()) AS level, size(array_compact(array({columns}))) AS filled,
                   min(conv_id) AS conv_id, any_value(nodes) AS nodes, any_value(bytes) AS bytes{more}
            FROM {{rows}} GROUP BY row, nodes[0], ROLLUP ({columns})""",
        rows=rows,
    )
    # without its last turn a group is no node; a later row's start is the node that ended the row before
    own = found.where("level = filled AND (level > 0 OR row = 0)")
    above = F.greatest(F.col("level") - 1, F.lit(0))
    return own.select(
        F.get("nodes", "level").alias("node"),
        F.when(F.col("level") > 0, F.get("nodes", above)).alias("parent"),
        (F.col("row") * WIDTH + F.col("level")).alias("depth"),
        "conv_id",
        F.get("bytes", above).alias("bytes_before"),
        *sums,
    )


def list_digests(ends: DataFrame) -> DataFrame:
    """For each node: the SHA-256 of its conversations' ids, ascending, with commas between.

    Ids are unique, so a piece of the list has a bounded length; a node's pieces are hashed
    one after the other without ever being held together.
    """
    piece = F.floor(F.col("conv_id") / LISTED).alias("piece")
    pieces = ends.groupBy("node", piece).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["a", "b", "ends_sha256"])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node.a", "node.b", "ids")
    return ordered.mapInArrow(hashed, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by number, nulls first, equal numbers by role and text; a null role or text is
    empty; repeated rows are turns of their own; rows without a conv_id are left out.
    ``conversations`` may name further conv_ids, which have no turns. Without any
    conversation there are no rows.

    conv_id, depth  the smallest conversation that begins so, and the number of turns
    parent_conv_id  the same for the sequence without its last turn; null for the empty one
    n_convs         conversations that begin so
    n_children      distinct next turns
    n_leaves        ways to go on to an end that no other conversation goes beyond
    saved_tokens    bytes of text that needn't be read again in this subtree if each
                    distinct prefix is read once
    ends_sha256     digest of the conversations that end here
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = turn_columns(turns, turns if conversations is None else conversations).checkpoint()
    top = prefixes(rows, furthest="max(n_turns)").groupBy("conv_id").agg(
        F.min_by("bytes_before", "depth").alias("shared"), F.bool_or(F.col("furthest") == F.col("depth")).cast("long").alias("leaf")
    )
    # a conversation that owns no node is a copy: it shares all its turns
    whole = rows.groupBy("conv_id").agg(F.max(F.array_max("bytes")).alias("all_bytes"))
    parts = whole.join(top, "conv_id", "left").select("conv_id", F.coalesce("shared", "all_bytes").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    nodes = prefixes(
        rows.join(parts, "conv_id"), n_convs="count(*)", n_leaves="sum(leaf)", shared="sum(shared)", own_shared="min_by(shared, conv_id)"
    ).checkpoint()
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    last = F.element_at("nodes", -1)
    ends = list_digests(rows.where((F.col("row") + 1) * WIDTH >= F.col("n_turns")).select(last.alias("node"), "conv_id"))
    saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("bytes_before")
    return nodes.join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
