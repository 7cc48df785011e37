"""Benchmark decontamination: finds passages of test items in training texts.

Every run of ten words of a test item is a window. The windows' hashes are sent to all
workers, which look up each run of a text's words. One hash finds candidates; the hashes
of the single words decide.
"""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendscope.llm.texts import run_bounds, run_edges, text_function, window_hashes, word_counts, word_hashes
from blendscope.session import ensure_checkpoint_dir

WINDOW = 10
#: Bytes of test items whose windows are held at a time. Larger sets of items are
#: looked up in several blocks, each in its turn, with the texts written in between.
ITEM_BYTES = 64 << 20

#: A-Z become a-z; digits, a-z and all beyond ASCII stay; the rest parts words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FILTER_BITS = 20
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class ItemWindows:
    """The windows of a set of test items, as sorted arrays of hashes.

    They take about four bytes for each byte of the items, in every Python process.
    """

    def __init__(self, items: list[tuple[str, bytes]], width: int = WINDOW) -> None:
        self.names = [item for item, _ in items]
        hashes = [word_hashes(words_of(text)) for _, text in items]
        starts = word_counts(hashes)
        self.words = np.concatenate([np.empty(0, np.uint64), *hashes])
        sizes = np.diff(starts)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in np.unique(np.minimum(sizes[sizes > 0], width)).tolist():
            own = np.flatnonzero(np.minimum(sizes, width) == n)
            counts = sizes[own] - n + 1
            place = np.arange(counts.sum()) + np.repeat(starts[own] - np.cumsum(counts) + counts, counts)
            hashes = window_hashes(self.words, n)[place]
            order = np.lexsort((place, hashes))
            may_start = np.zeros(1 << _FILTER_BITS, bool)
            may_start[hashes >> _FILTER_SHIFT] = True
            self.windows[n] = hashes[order], place[order].astype(np.uint32), np.repeat(own, counts)[order].astype(np.uint32), may_start

    def find(self, texts: list[bytes]) -> list[tuple]:
        """For each text: the number of words, the runs of hit words as bounds and as spans, and the items hit."""
        words = [words_of(t) for t in texts]
        starts = word_counts(words)
        ids = word_hashes([w for own in words for w in own])
        edges, hit_items = np.zeros(len(ids) + len(texts) + 1, np.int64), [set() for _ in texts]
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        for n, (known, place, item, may_start) in self.windows.items():
            hashes = window_hashes(ids, n)
            at = np.flatnonzero(may_start[hashes >> _FILTER_SHIFT] & (text[: len(hashes)] == text[n - 1 :]))
            first, last = (np.searchsorted(known, hashes[at], side) for side in ("left", "right"))
            at, first, last = (x[first < last] for x in (at, first, last))
            same = (self.words[place[first].astype(np.int64)[:, None] + np.arange(n)] == ids[at[:, None] + np.arange(n)]).all(axis=1)
            at, first, last = (x[same] for x in (at, first, last))
            np.add.at(edges, at + text[at], 1)  # a free place after each text parts its runs from the next one's
            np.add.at(edges, at + text[at] + n, -1)
            for t, a, b in np.unique(np.stack([text[at], first, last], axis=1), axis=0).tolist():
                hit_items[t].update(item[a:b].tolist())
        starts = starts + np.arange(len(starts))
        bounds = run_bounds(np.cumsum(edges) > 0)
        cuts = np.searchsorted(bounds, starts)
        runs = [(bounds[a:b] - s).tolist() for s, a, b in zip(starts, cuts, cuts[1:])]
        return [(len(w), own, spans_of(t, own), sorted({self.names[i] for i in items})) for t, w, own, items in zip(texts, words, runs, hit_items)]


def spans_of(text: bytes, runs: list[int]) -> list[int]:
    """The places in the text, in characters, where runs of words start and end."""
    edges = run_edges(text, runs, WORD) if runs else []
    return list(accumulate(len(text[a:b].decode()) for a, b in zip([0, *edges], edges)))


def item_blocks(items: DataFrame) -> int:
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return size // ITEM_BYTES + 1


def find_items(texts: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Adds ``hits`` to ``texts``: a struct of n_words, n_hit, runs, spans and items.

    ``texts`` has a ``text`` column, ``items`` has item_id and text. A word is hit if a
    window of an item covers it; an item of fewer words than ``width`` is one window.
    ``runs`` holds the bounds of the runs of hit words, ``spans`` the same as places in the
    text, counted in characters, and ``items`` the sorted ids. Null or empty texts and items have no words
    and no hits. Items that repeat an id count once. A column ``hits`` is replaced; all
    others stay.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    blocks = item_blocks(items)
    marked = texts.drop("hits").select(F.struct("*").alias("row"), "text")
    for k in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k) if blocks > 1 else items
        rows = own.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).collect()
        windows = texts.sparkSession.sparkContext.broadcast(ItemWindows([(i, t.encode()) for i, t in rows], width))
        find = text_function(lambda w=windows: w.value.find, {"n_words": "long", "runs": "array<long>", "spans": "array<long>", "items": "array<string>"})
        marked = marked.withColumn(f"found{k}", find("text"))
        if blocks > 1:  # no process holds two blocks
            marked = marked.checkpoint()
            windows.unpersist()
    found = [F.col(f"found{k}") for k in range(blocks)]
    runs = merged_runs([f["runs"] for f in found])
    hits = F.struct(
        found[0]["n_words"].alias("n_words"),
        covered(runs).alias("n_hit"),
        runs.alias("runs"),
        merged_runs([f["spans"] for f in found]).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(f["items"] for f in found))))).alias("items"),
    )
    return marked.select("row.*", hits.alias("hits"))


def merged_runs(runs: list[Column]) -> Column:
    """The bounds of the union of runs that several blocks of items found."""
    if len(runs) == 1:
        return runs[0]
    pairs = lambda r: F.transform(F.sequence(F.lit(0), F.floor(F.size(r) / 2).cast("int")), lambda i: F.slice(r, 2 * i + 1, F.lit(2)))
    spans = F.flatten(F.array(*map(pairs, runs)))
    join = lambda out, x: F.when(
        (F.size(out) > 0) & (F.element_at(out, -1) >= x[0]),
        F.concat(F.slice(out, F.lit(1), F.size(out) - 1), F.array(F.greatest(F.element_at(out, -1), x[1]))),
    ).otherwise(F.concat(out, x))
    return F.aggregate(F.array_sort(F.filter(spans, lambda x: F.size(x) == 2)), F.array().cast("array<bigint>"), join)


def without_spans(text: Column | str, spans: Column | str) -> Column:
    """The text without what lies in the spans; the rest, and a null text, stay as they are."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    edges = F.concat(F.array(F.lit(0).cast("long")), spans, F.array(F.length(text).cast("long")))
    piece = lambda i: F.substring(text, (edges[i] + 1).cast("int"), (edges[i + 1] - edges[i]).cast("int"))
    pieces = F.transform(F.sequence(F.lit(0), F.size(spans), F.lit(2)), piece)
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)


def covered(runs: Column) -> Column:
    """The number of words in runs: ends less starts."""
    return F.aggregate(F.transform(runs, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, b: a + b)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how many words and which items of the benchmark it holds."""
    hits = find_items(documents.select("doc_id", "text"), benchmark).select("doc_id", "hits.*")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
