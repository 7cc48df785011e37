"""Runs of words that repeat with a fixed period, such as a phrase said ten times over.

A run is a stretch of consecutive words in which words ``period`` places apart are
equal, no smaller period holds, at least ``COPIES`` periods and ``LEAST`` words fit, and
no neighbouring word continues it. Every word of a run occurs at least ``COPIES`` times
in it. So a word that is rarer within its segment splits the segment, which may make
other words rare; this goes on until no segment changes. Most texts are gone by then.
What is left is scanned for the lag between equal groups of words.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendscope.llm.texts import text_function

#: A run holds at least so many periods, and so many words.
COPIES, LEAST = 4, 6


def breaks(*columns: np.ndarray) -> np.ndarray:
    """Where stretches begin in which the first column rises by one and the others stay."""
    first, *others = columns
    new = np.diff(first, prepend=-2) != 1
    for column in others:
        new |= np.diff(column, prepend=-1) != 0
    return new


def frequent_segments(places: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places, and their words, that may lie in a run.

    A segment is a stretch of consecutive places. Each step drops the words that are too
    rare within their segment; segments that lost nothing are done with.
    """
    done, kinds = [], int(words.max(initial=0)) + 1
    while len(places):
        new = breaks(places)
        segment = np.cumsum(new) - 1
        pair, _ = pd.factorize(segment * kinds + words)
        stays = np.bincount(pair)[pair] >= COPIES
        stays &= np.bincount(segment)[segment] >= LEAST
        whole = np.logical_and.reduceat(stays, np.flatnonzero(new))[segment]
        done.append((places[whole], words[whole]))
        places, words = places[stays & ~whole], words[stays & ~whole]
    places, words = (np.concatenate(x) for x in zip(*done)) if done else (places, words)
    order = np.argsort(places)
    return places[order], words[order]


def lag_scan(places: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All runs: a row of start, length and period for each.

    Groups of 2, 4, 8, ... words get names, so that equal groups have equal names. A
    group that is longer than the period, but at most twice as long, comes again within
    its run after exactly one period. So a run is a stretch of groups with one lag to
    the next equal group. Groups too rare for a run of a longer period are dropped.
    """
    runs, width = [np.empty((0, 3), np.int64)], 1
    while len(places):
        named = np.full(places[-1] + width + 1, -1)
        named[places] = words
        right = named[places + width]
        places, words, right = places[right >= 0], words[right >= 0], right[right >= 0]
        words, _ = pd.factorize(words * (int(right.max(initial=0)) + 1) + right)
        width *= 2
        order = np.argsort(words, kind="stable")
        lag = np.zeros(len(places), np.int64)
        lag[order[:-1]] = np.where(np.diff(words[order]) == 0, np.diff(places[order]), 0)
        fits = (lag >= width // 2) & (lag < width)
        start, period = places[fits], lag[fits]
        first = np.flatnonzero(breaks(start, period))
        length = np.diff(first, append=len(start)) - 1 + period[first] + width
        found = np.stack([start[first], length, period[first]], axis=1)
        runs.append(found[length >= np.maximum(LEAST, COPIES * period[first])])
        often = np.bincount(words, minlength=1)[words] >= COPIES - 1
        places, words = places[often], words[often]
    return np.concatenate(runs)


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as words, its runs by start and period."""
    names: dict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((names[w] for text in texts for w in text), np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + 1) - sizes - 1  # a free place between texts keeps them apart
    runs = lag_scan(*frequent_segments(np.arange(len(words)) + np.repeat(np.arange(len(texts)), sizes), words))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[text]
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts)))) if texts else []


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats; its first period stays."""
    if not len(runs):
        return words
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]


def periodic_runs(text: str | Column) -> Column:
    """The runs of a whole text and the text without their repetitions.

    Returns a struct of ``starts`` (word numbers from 0), ``lengths`` and ``periods``,
    ordered by start and period, and ``collapsed``, the kept words joined by one space.
    Words are divided by ASCII white space. A null is an empty text: no runs, nothing kept.
    """

    def rows(texts: list[bytes]) -> list[tuple]:
        words = [t.split() for t in texts]
        return [(*runs.T, b" ".join(collapse(w, runs)).decode()) for w, runs in zip(words, find_runs(words))]

    return text_function(lambda: rows, {"starts": "array<long>", "lengths": "array<long>", "periods": "array<long>", "collapsed": "string"})(text)


def run_digests(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests.

    Of equally long runs the one that starts first counts, then the one of the smallest
    period; a document without runs has nulls there. Repeated rows are documents of
    their own, and columns other than doc_id and text are ignored.
    """
    found = documents.select("doc_id", periodic_runs("text").alias("r")).select(
        "doc_id", F.arrays_zip("r.starts", "r.lengths", "r.periods").alias("runs"), "r.collapsed"
    ).select("doc_id", F.transform("runs", lambda r: F.struct(*(r[c].alias(c) for c in ("starts", "lengths", "periods")))).alias("runs"), "collapsed")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["lengths"].alias("length"), (-r["starts"]).alias("start"), (-r["periods"]).alias("period"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["starts"], r["lengths"], r["periods"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id",
        "n_runs",
        (-F.col("top.start")).alias("start"),
        "top.length",
        (-F.col("top.period")).alias("period"),
        F.floor(F.col("top.length") * 1000 / (-F.col("top.period"))).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
