"""Substring dedup: removes long passages that occur more than once in a corpus.

A suffix tree of all texts would show repeats as inner nodes that lie deep enough. As only
one depth matters, no tree is built: hashes of all windows of ``width`` words are compared
instead. Of every window one short run of words, its prefix, stands for it, the one whose
hash is the smallest. Equal windows have equal runs at the same place, so the windows that
share a run can be judged among themselves; they take the place of a subtree. A run that
occurs once has no repeated window and is dropped. The windows of a run that outgrows a
task's memory are counted before they are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendscope.llm.texts import run_bounds, run_edges, text_blocks, window_hashes, word_counts, word_hashes
from blendscope.session import ensure_checkpoint_dir

WIDTH = 35
#: Words of a prefix.
PREFIX = 8
#: Bytes of a window's hash. All are kept: a common prefix can have many millions of windows.
PRINT = 8
#: Suffixes in a subtree that one task holds at a time.
SUBTREE = 100_000
#: Prefixes of large subtrees that are sent to all workers at most; more are joined.
SENT_PREFIXES = 100_000
WORD = re.compile(rb"[^\x20\x09-\x0d]+")

_LOW = np.uint64(0xFFFFFFFF)


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    out, size = values, 1
    while 2 * size <= width:
        out, size = np.minimum(out[:-size], out[size:]), 2 * size
    rest = width - size
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def suffixes(words: list[list[bytes]], width: int) -> tuple[np.ndarray, ...]:
    """The groups of neighbouring windows that one prefix stands for, in several texts.

    Returns for each group: its text, its prefix, its first window's place in the text
    and the number of windows; last, a print of each window of all groups.
    """
    starts = word_counts(words)
    hashes = word_hashes([w for own in words for w in own])
    if len(hashes) < width:
        return *(np.empty(0, np.int64) for _ in range(4)), np.empty(0, np.uint64)
    prefixes = window_hashes(hashes, PREFIX)
    ranked = (prefixes & ~_LOW) | np.arange(len(prefixes), dtype=np.uint64)  # of equal ones the first counts
    chosen = (least_in_windows(ranked, width - PREFIX + 1) & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(words)), np.diff(starts))
    places = np.flatnonzero(text[: len(chosen)] == text[width - 1 :])
    chosen, text = chosen[places], text[places]
    first = np.flatnonzero(np.diff(chosen, prepend=-1) | np.diff(text, prepend=-1))
    prints = window_hashes(hashes, width)[places]
    counts = np.diff(np.append(first, len(places)))
    return text[first], prefixes[chosen[first]].view(np.int64), places[first] - starts[text[first]], counts, prints


def suffix_rows(width: int, with_windows: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows of ``row`` and ``text`` to rows of suffixes, or of their prefixes alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, done = batch["row"].to_numpy(), 0
            for block in text_blocks(batch["text"]):
                text, prefix, start, counts, prints = suffixes([t.split() for t in block], width)
                if with_windows:
                    ends = pa.py_buffer(np.append(0, np.cumsum(counts) * PRINT).astype(np.int32))
                    windows = pa.Array.from_buffers(pa.binary(), len(counts), [None, ends, pa.py_buffer(prints)])
                    yield pa.RecordBatch.from_arrays([pa.array(prefix), pa.array(rows[done + text]), pa.array(start), windows], ["prefix", "row", "start", "windows"])
                else:
                    yield pa.RecordBatch.from_arrays([pa.array(prefix)], ["prefix"])
                done += len(block)

    return run


def deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From whole subtrees to the windows below their deep nodes.

    Sorting a subtree's windows puts the leaves of each node side by side; a node as deep
    as a window is a repeat if it has two leaves. ``windows`` of the result has bit i set
    if the window that starts i words after ``start`` is one.
    """
    for batch in batches:
        members = batch["members"]
        tree = np.repeat(np.arange(len(members)), pa.compute.list_value_length(members).to_numpy())
        flat = members.flatten()
        row, start, windows = (flat.field(i) for i in range(3))
        counts = pa.compute.binary_length(windows).to_numpy() // PRINT
        prints, trees = np.frombuffer(b"".join(windows.to_pylist()), np.uint64), np.repeat(tree, counts)
        order = np.lexsort((prints, trees))
        same = (np.diff(prints[order]) == 0) & (np.diff(trees[order]) == 0)
        repeated = np.zeros(len(order), bool)
        repeated[order] = np.append(same, False) | np.append(False, same)
        first = np.cumsum(counts) - counts
        bits = repeated.astype(np.int64) << (np.arange(len(order)) - np.repeat(first, counts))
        bits = np.bitwise_or.reduceat(bits, first) if len(first) else bits
        found = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([row.take(pa.array(found)), start.take(pa.array(found)), pa.array(bits[found])], ["row", "start", "windows"])


def repeated_windows(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """Where windows start that occur again: ``row``, ``start`` and ``windows``, as bits from there on.

    ``texts`` has ``row``, a long that names the row, and ``text``.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    texts = texts.select("row", "text")
    prefixes = texts.mapInArrow(suffix_rows(width, False), "prefix long").groupBy("prefix").count().filter("count > 1").checkpoint()
    leaves = texts.mapInArrow(suffix_rows(width, True), "prefix long, row long, start long, windows binary")
    large = prefixes.filter(F.col("count") > SUBTREE).select("prefix")
    n_large = large.count()
    if n_large <= SENT_PREFIXES:  # then the many suffixes of one prefix stay where they are
        large = F.broadcast(large)
    small = leaves.join(large, "prefix", "left_anti") if n_large else leaves
    small = small.join(prefixes.filter(F.col("count") <= SUBTREE).select("prefix"), "prefix")
    subtrees = small.groupBy("prefix").agg(F.collect_list(F.struct("row", "start", "windows")).alias("members"))
    found = subtrees.select("members").mapInArrow(deep_nodes, "row long, start long, windows long")
    if n_large:
        found = found.union(repeated_in_large(leaves.join(large, "prefix")))
    return found.groupBy("row", "start").agg(F.bit_or("windows").alias("windows"))


def repeated_in_large(leaves: DataFrame) -> DataFrame:
    """As ``deep_nodes``, for prefixes with more suffixes than one task should hold."""
    places = F.sequence(F.lit(0), F.floor(F.octet_length("windows") / PRINT).cast("int") - 1)
    each = leaves.select("prefix", "row", "start", "windows", F.explode(places).alias("i"))
    each = each.select("prefix", "row", (F.col("start") + F.col("i")).alias("start"), F.substring("windows", F.col("i") * PRINT + 1, F.lit(PRINT)).alias("window"))
    nodes = each.groupBy("prefix", "window").count().filter("count > 1").select("prefix", "window")
    return each.join(nodes, ["prefix", "window"]).select("row", "start", F.lit(1).cast("long").alias("windows"))


def runs_of(places: list[dict] | None, width: int) -> list[int]:
    """The bounds of the runs of words that repeated windows cover."""
    if not places:
        return []
    starts = np.array([(p["start"], p["windows"]) for p in places], np.int64)
    edges = np.zeros(starts[:, 0].max() + 64 + width + 1, np.int64)
    for i in range(64):
        at = starts[(starts[:, 1] >> i) & 1 == 1, 0] + i
        np.add.at(edges, at, 1)
        np.add.at(edges, at + width, -1)
    return run_bounds(np.cumsum(edges) > 0).tolist()


def find_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Adds ``repeats``: where repeated windows start, as ``repeated_windows`` gives it.

    A window is ``width`` words of one text; it is repeated if the same words also start
    anywhere else, in the same text too. Rows are told apart by doc_id and text; rows equal
    in both repeat each other and get the same windows. Without any, as in null and short
    texts, ``repeats`` is null. A column of that name is replaced; all others stay.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    found = repeated_windows(documents.select(row, "text"), width)
    places = found.groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    return documents.drop("repeats").select(F.struct("*").alias("document"), row).join(places, "row", "left").select("document.*", "repeats")


def without_repeats(text: Column | str, repeats: Column | str, width: int = WIDTH) -> Column:
    """The text without the words in repeated windows and what lies between them.

    The rest of the text, and texts without repeats, stay as they are.
    """

    def run(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts, repeats):
            text = text.as_py()
            if places.is_valid:
                raw = text.encode()
                edges = [0, *run_edges(raw, runs_of(places.as_py(), width), WORD), len(raw)]
                text = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            out.append(text)
        return pa.array(out, pa.string())

    run.__annotations__ = {"texts": pa.Array, "repeats": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(text, repeats)


def kept_words(text: Column | str, repeats: Column | str, width: int = WIDTH) -> Column:
    """A struct of ``n_words``, ``n_removed`` and ``kept``: the words outside repeated windows, with a space between them."""

    def run(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for text, places in zip(texts, repeats):
            words, bounds = (text.as_py() or "").encode().split(), runs_of(places.as_py(), width)
            counts.append(len(words))
            for a, b in zip(bounds[-2::-2], bounds[::-2]):
                del words[a:b]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    run.__annotations__ = {"texts": pa.Array, "repeats": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "struct<n_words: bigint, n_removed: bigint, kept: string>")(text, repeats)


def repeat_digests(documents: DataFrame) -> DataFrame:
    """One row per document: its words, those in repeated passages, and a digest of the rest."""
    found = find_repeats(documents.select("doc_id", "text"))
    return found.select("doc_id", kept_words("text", "repeats").alias("r")).select("doc_id", "r.n_words", "r.n_removed", F.sha2("r.kept", 256).alias("kept_sha256"))
