"""Language-model scores from a Bloom filter of quantised n-gram counts.

The filter holds words and pairs of words. One that occurs c times is entered once for
each step of a logarithmic scale up to c, so its count is read back by probing step after
step until one is missing. The filter is sent to all workers, so it has a fixed largest
size. N-grams too rare to fit are looked up by joins instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendscope.llm.labelled import fold
from blendscope.llm.texts import joined, per_text, text_blocks, text_function, word_counts, word_hashes
from blendscope.session import fresh_folder

#: Counts that differ by less than this factor may be read back as equal.
BASE = 1.5
#: Bits of a segment; an n-gram's bits lie in one segment.
SEGMENT = 1 << 20
#: Bits for each entry of the filter, and its entries at most (64 MB).
ENTRY_BITS, PROBES = 12, 5
MAX_ENTRIES = 512 * SEGMENT // ENTRY_BITS
#: Words whose exact counts are sent to all workers at most; others are joined.
COMMON_WORDS = 200_000
#: Weight of the single words' probabilities beside the pairs seen.
PRIOR = 30.0

_END = b""
_STEP = np.uint64(0x9E3779B97F4A7C15)


def steps_of(counts: np.ndarray) -> np.ndarray:
    """The number of entries for a count."""
    return 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)


def counts_of(steps: np.ndarray) -> np.ndarray:
    """The count that a number of entries stands for: the middle of its range, 0 for none."""
    low = np.ceil(BASE ** (steps - 1.0) - 1e-9)
    return np.where(steps > 0, (low + np.maximum(np.ceil(BASE**steps - 1e-9) - 1, low)) / 2, 0)


def probes_of(hashes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the first bit of an entry is, and how far it is to each next one, modulo the segment."""
    mixed = joined(hashes, np.full(len(hashes), step, np.uint64))
    return mixed.astype(np.uint32), (mixed >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def bits_of(hashes: np.ndarray, step: int) -> np.ndarray:
    """The bits of an entry, as places in its segment."""
    first, strides = probes_of(hashes, step)
    return (first[:, None] + np.arange(PROBES, dtype=np.uint32) * strides[:, None]) % np.uint32(SEGMENT)


def segment_of(hashes: np.ndarray, segments: int) -> np.ndarray:
    return ((hashes * _STEP) >> np.uint64(40)).astype(np.int64) % segments


class CountFilter:
    def __init__(self, octets: np.ndarray) -> None:
        self.octets = octets  # a row for each segment

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """The approximate counts of n-grams, never too low by more than a step."""
        steps, there, step = np.zeros(len(hashes), np.int64), np.arange(len(hashes)), 0
        octets, starts = self.octets.reshape(-1), segment_of(hashes, len(self.octets)) * (SEGMENT // 8)
        while len(there):
            step += 1
            bits, strides = probes_of(hashes, step)
            for _ in range(PROBES):  # most entries that are missing lack their first bit
                place = bits & np.uint32(SEGMENT - 1)
                found = np.flatnonzero(octets[starts + (place >> np.uint32(3))] >> (place & np.uint32(7)).astype(np.uint8) & np.uint8(1))
                if len(found) < len(there):
                    there, hashes, starts, bits, strides = (x[found] for x in (there, hashes, starts, bits, strides))
                bits = bits + strides
            steps[there] = step
        return counts_of(steps)


def fill_segments(segments: int):
    """From rows of ``segment``, ``hash`` and ``n``, sorted by segment, to each segment's bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            segment, hashes, n = (batch[c].to_numpy() for c in ("segment", "hash", "n"))
            hashes, steps = hashes.view(np.uint64), steps_of(n)
            for own in np.unique(segment):
                bits = held.setdefault(int(own), np.zeros(SEGMENT, bool))
                h, s = hashes[segment == own], steps[segment == own]
                for step in range(1, s.max() + 1):
                    bits[bits_of(h[s >= step], step)] = True
            for own in [k for k in held if k != segment[-1]]:  # no more rows of these follow
                yield packed(own, held.pop(own))
        for own, bits in held.items():
            yield packed(own, bits)

    return run


def packed(segment: int, bits: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int64()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words and ends, of the pairs with what stands before, and each text's start."""
    words = [[*t.lower().split(), _END] for t in texts]
    starts = word_counts(words)
    hashes = word_hashes([w for own in words for w in own])
    return hashes, joined(np.roll(hashes, 1), hashes), starts  # before a text's first word stands an end


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of words and of pairs in each batch of texts."""
    for batch in batches:
        found = [tokens_of(block)[:2] for block in text_blocks(batch["text"])]
        for pair in (0, 1):
            if found:
                hashes, n = np.unique(np.concatenate([f[pair] for f in found]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"pair": np.full(len(n), bool(pair)), "hash": hashes.view(np.int64), "n": n})


def least_count(counts: DataFrame, size, most: int) -> int:
    """The lowest count from which on all n-grams together have a size of at most ``most``."""
    left, least = most, None
    for row in counts.groupBy("n").agg(F.sum(size).alias("size")).orderBy(F.desc("n")).toLocalIterator():
        left -= row["size"]
        if left < 0:
            return least or row["n"] + 1
        least = row["n"]
    return 1


def entries() -> Column:
    """The number of entries for a count, as ``steps_of``."""
    return 1 + F.floor(F.log(BASE, F.col("n")) + 1e-9)


def build_filter(counts: DataFrame) -> np.ndarray:
    """The filter of these n-grams."""
    total = counts.agg(F.sum(entries())).first()[0] or 0
    segments = total * ENTRY_BITS // SEGMENT + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(segment_of(b["hash"].to_numpy().view(np.uint64), segments)), b["hash"], b["n"]], ["segment", "hash", "n"])

    placed = counts.select("hash", "n").mapInArrow(place, "segment long, hash long, n long")
    filled = placed.repartition("segment").sortWithinPartitions("segment").mapInArrow(fill_segments(segments), "segment long, bits binary")
    octets = np.zeros((segments, SEGMENT // 8), np.uint8)
    for row in filled.toLocalIterator():
        octets[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return octets


def rare_scores(scored: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """What n-grams outside the filter add to the scores: rows of ``row`` and ``gain``.

    ``scored`` lists the pairs not found in the filter. ``alone`` is the count of a pair's
    second word, or 0 if that is outside too; then ``words`` has its hash. A word's count
    changes its own probability and that of the word after it.
    """
    words, pairs = (counts.filter(F.col("pair") == pair).select("hash", "n") for pair in (False, True))
    each = scored.select("row", F.explode(F.arrays_zip("pairs", "words", "alone")).alias("x")).select("row", "x.*")
    known = each.filter("alone > 0").select("row", "pairs", "alone", F.lit(0.0).alias("own"))
    own = F.log10(F.col("n") + 1) - F.log10(1 + F.col("n") / PRIOR)
    found = each.filter("alone = 0").join(words, F.col("words") == F.col("hash")).select("row", "pairs", F.col("n").cast("double").alias("alone"), own.alias("own"))
    together = F.log10(1 + F.col("n") * size / (PRIOR * (F.col("alone") + 1)))
    both = known.union(found).join(pairs, F.col("pairs") == F.col("hash"), "left")
    return both.select("row", (F.col("own") + F.coalesce(together, F.lit(0.0))).alias("gain"))


def text_scores(documents: DataFrame) -> DataFrame:
    """One row per document: log10 probabilities of its whole text under two models.

    ``base_score`` comes from exact counts of single words with one added to each, ``score``
    from words and pairs, whose counts are exact only outside the filter. Both learn from all
    documents but a seventh, chosen by a hash of their ids. A null text is empty and has only
    its end.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "language-model")
    held_out = fold("doc_id", 7) == 2
    found = documents.filter(~held_out).select("text").mapInArrow(count_tokens, "pair boolean, hash long, n long")
    found.groupBy("pair", "hash").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words = counts.filter(~F.col("pair")).select("hash", "n")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = least_count(words, F.lit(1), COMMON_WORDS)
    common = words.filter(F.col("n") >= least).toArrow().sort_by("hash")
    least_inside = least_count(counts, entries(), MAX_ENTRIES)
    octets = build_filter(counts.filter(F.col("n") >= least_inside))
    shared = spark.sparkContext.broadcast((common["hash"].to_numpy(), common["n"].to_numpy(), octets))
    size = total + kinds + 1
    floor, lowest = float(np.log10(size)), float(counts_of(steps_of(np.array([least_inside])))[0])

    def start(learned: bool):
        known, known_counts, octets = shared.value
        ngrams = CountFilter(octets)
        # n-grams of a text that was learned from occur, so those below a count of 2 occur once
        outside = int(learned and least_inside == 2)
        all_found = least_inside == 1 or outside

        def read(hashes: np.ndarray) -> np.ndarray:
            n = ngrams.counts(hashes)
            return np.where(n < lowest, outside, n)

        def rows(texts: list[bytes]) -> list[tuple]:
            hashes, pairs, starts = tokens_of(texts)
            kind, place = np.unique(hashes, return_inverse=True)
            at = np.minimum(np.searchsorted(known, kind.view(np.int64)), max(len(known) - 1, 0))
            exact = np.where(known[at] == kind.view(np.int64), known_counts[at], 0) if len(known) else np.zeros(len(kind), np.int64)
            exact, rough = exact[place], read(kind)[place]
            kind, place = np.unique(pairs, return_inverse=True)
            together = read(kind)[place]
            before = np.roll(rough, 1)
            before[starts[:-1]] = rough[starts[1:] - 1]  # a text begins after an end
            seen = np.minimum(together, before)
            likely = (seen + PRIOR * (rough + 1) / size) / (PRIOR + before)
            rare, missing = np.flatnonzero(exact == 0), np.flatnonzero((seen == 0) & (not all_found))
            cuts, gaps = np.searchsorted(rare, starts), np.searchsorted(missing, starts)
            rare, alone = hashes[rare].view(np.int64), rough[missing]
            pairs, unknown = pairs[missing].view(np.int64), np.where(alone == 0, hashes[missing].view(np.int64), 0)
            sums = zip(np.diff(starts), per_text(exact > 0, starts), per_text(np.log10(exact + 1), starts), per_text(np.log10(likely), starts))
            return [(*s, rare[a:b], pairs[c:d], unknown[c:d], alone[c:d]) for s, a, b, c, d in zip(sums, cuts, cuts[1:], gaps, gaps[1:])]

        return rows

    fields = {"n_tokens": "long", "n_known": "long", "common": "double", "score": "double"}
    fields |= {"rare": "array<long>", "pairs": "array<long>", "words": "array<long>", "alone": "array<double>"}
    learned, others = (
        documents.filter(held_out != learned).select("doc_id", held_out.alias("held_out"), text_function(partial(start, learned), fields)("text").alias("s"))
        for learned in (True, False)
    )
    scored = learned.union(others).select("doc_id", "held_out", "s.*", F.monotonically_increasing_id().alias("row"))
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rest = words.filter(F.col("n") < least)
    added = scored.select("row", F.explode("rare").alias("hash")).join(rest, "hash").select("row", F.lit(1).alias("n"), F.log10(F.col("n") + 1).alias("log"), F.lit(0.0).alias("gain"))
    if least_inside > 1:
        gains = rare_scores(scored, counts.filter(F.col("n") < least_inside), size)
        added = added.union(gains.select("row", F.lit(0), F.lit(0.0), "gain"))
    added = added.groupBy("row").agg(F.sum("n").alias("n"), F.sum("log").alias("log"), F.sum("gain").alias("gain"))
    return scored.join(added, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("log", F.lit(0.0)) - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )
