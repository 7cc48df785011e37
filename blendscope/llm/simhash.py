"""SimHash near-duplicates: fingerprints of word shingles that differ in few bits.

Fingerprints are indexed as a hierarchy. Upper nodes are masked patterns: the 64 bits
form six blocks, and a node holds the fingerprints that agree in four of them. Two
fingerprints at most two bits apart meet in at least one node, and as a node's members
differ in 22 bits at most, no node outgrows a task at any data size. Inside a node
the members are sorted by Gray rank, which puts similar patterns side by side. Runs of
neighbours share a pattern, and a run is skipped as soon as the differences to
patterns above it exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blendscope.llm.components import components
from blendscope.llm.texts import text_function
from blendscope.session import ensure_checkpoint_dir

SHINGLE = 3
DISTANCE = 2
SEED = 42
#: Blocks of bits, as bounds. A node's members agree in all but ``DISTANCE`` of them.
BLOCKS = (0, 11, 22, 33, 44, 54, 64)
#: Members under one inner node of a node's tree.
FANOUT = 16
#: Members that are looked up in a node's tree at a time.
LOOKED_UP = 4096


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The SimHash of the words' shingles as a signed 64-bit integer."""
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hashes = [xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    ones = np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column | str, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a whole text; texts without a word, and null, have 0."""
    rows = lambda texts: [(fingerprint(t.lower().split(), shingle),) for t in texts]
    return text_function(lambda: rows, {"fingerprint": "long"})(text)["fingerprint"]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    out = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


def tree_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the members up: what the codes below each inner node share, as mask and pattern."""
    levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
    while len(levels[-1][0]) > 1:
        mask, pattern = levels[-1]
        cuts = np.arange(0, len(mask), FANOUT)
        ones = np.bitwise_and.reduceat(mask & pattern, cuts)
        zeros = np.bitwise_and.reduceat(mask & ~pattern, cuts)
        levels.append((ones | zeros, ones))
    return levels


def hook(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair; a group is named by its first member."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(nearer := roots[roots], roots):
            roots = nearer


def linked_groups(codes: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For each of the distinct codes, sorted by Gray rank, the first one of its linked group."""
    roots = np.arange(len(codes))
    levels = tree_levels(codes)
    for start in range(0, len(codes), LOOKED_UP):
        asked = np.arange(start, min(start + LOOKED_UP, len(codes)))
        nodes = np.zeros(len(asked), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            mask, pattern = levels[depth]
            near = np.bitwise_count((codes[asked] ^ pattern[nodes]) & mask[nodes]) <= distance
            asked, nodes = asked[near], nodes[near]
            if depth:
                below = nodes[:, None] * FANOUT + np.arange(FANOUT)
                there = below < len(levels[depth - 1][0])
                asked, nodes = np.broadcast_to(asked[:, None], below.shape)[there], below[there]
        roots = hook(roots, asked, nodes)
    return roots


def links_in_nodes(distance: int):
    """An Arrow function from the members of nodes to links, each from a member to its group's first."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for members in column:
                codes = members.values.to_numpy().view(np.uint64)
                codes = codes[np.argsort(gray_rank(codes))]
                roots = linked_groups(codes, distance)
                moved = np.flatnonzero(roots != np.arange(len(roots)))
                out.append(np.stack([codes[moved], codes[roots[moved]]], axis=1).ravel().view(np.int64))
            yield pa.array(out, pa.list_(pa.int64()))

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<bigint>")


def near_links(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within the distance."""
    masks = []
    for free in combinations(range(len(BLOCKS) - 1), distance):
        bits = sum(1 << i for k in free for i in range(BLOCKS[k], BLOCKS[k + 1]))
        masks.append(int(np.array(~bits & (1 << 64) - 1, np.uint64).view(np.int64)))
    code = F.col("fingerprint")
    patterns = F.array(*(F.struct(F.lit(i).alias("mask"), code.bitwiseAND(F.lit(m)).alias("pattern")) for i, m in enumerate(masks)))
    nodes = codes.select(code, F.explode(patterns).alias("node")).groupBy("node").agg(F.collect_list("fingerprint").alias("members"))
    found = nodes.filter(F.size("members") > 1).select(links_in_nodes(distance)("members").alias("links"))
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("links"), F.lit(2)),
        lambda i: F.struct(F.element_at("links", i).alias("a"), F.element_at("links", i + 1).alias("b")),
    )
    return found.filter(F.size("links") > 0).select(F.explode(pairs).alias("link")).select("link.*").distinct()


def groups_of(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """For each distinct ``fingerprint`` the ``root`` fingerprint of the group it is linked to."""
    roots = components(near_links(codes, distance)).toDF("fingerprint", "root")
    return codes.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: its fingerprint in hex and ``component_id``.

    That is the smallest doc_id that links lead to, the document itself included. Equal
    texts, and all texts without a word, have equal fingerprints and are linked. Ids
    that repeat keep all their rows; a null id is never the smallest unless all are null.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = documents.select("doc_id", fingerprints("text", shingle).alias("fingerprint")).checkpoint()
    codes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = codes.join(groups_of(codes.select("fingerprint"), distance), "fingerprint")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id.

    Rows that share that id are told apart by their text; of equal rows one stays. Other
    columns may have any names.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints("text", shingle).alias("fingerprint")).checkpoint()
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    codes = marked.groupBy("fingerprint").agg(F.min(first).alias("first"))
    kept = codes.join(groups_of(codes.select("fingerprint"), distance), "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    kept = kept.select(F.xxhash64("first.doc_id", "first.text_hash").alias("key"))
    found = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", F.xxhash64("text")).alias("key")).join(kept, "key", "left_semi")
    number = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return found.withColumn("number", number).filter("number = 1").select("document.*")
