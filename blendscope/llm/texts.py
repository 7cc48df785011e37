"""Helpers for operators that read whole texts inside Arrow functions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Column types that text functions return.
ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

#: Bytes of text that are taken apart into words at a time, which bounds a worker's memory.
BLOCK_BYTES = 2 << 20

#: Spark's setting for the bytes sent to a Python worker at a time, and what texts do well with.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in small batches, unless the session has a limit of its own.

    Spark's default of 64 MB is held several times over on both sides of each running task.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The column's texts as UTF-8 bytes, in order, in lists of about ``limit`` bytes.

    A null is an empty text. A text longer than the limit has a list of its own.
    """
    if len(column) == 0:
        return
    sizes = pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // limit
    starts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(column)]
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield [t or b"" for t in column.slice(a, b - a).cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of the sequences that ``a`` and ``b`` hash, one after the other."""
    x = a * _ODD + b
    x ^= x >> _HALF
    x *= _ODD2
    return x ^ (x >> _HALF)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring values, from hashes of halves.

    The result has ``len(hashes) - width + 1`` values, none if that is negative.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, power, size = None, 0, hashes, 1
    while True:
        if width & size:
            part = power[done : done + n]
            out = part if out is None else joined(out, part)
            done += size
        if done == width:
            return out
        power = joined(power[:-size], power[size:])
        size *= 2


def text_function(start: Callable[[], Callable[[list[bytes]], list[tuple]]], fields: dict[str, str]) -> Callable[..., Column]:
    """A function from a text column to a struct column with these fields.

    ``start`` runs once in every task. What it returns takes a list of texts and
    returns a tuple of the fields' values for each. Spark takes the function for a
    non-deterministic one, or it would run again for a filter on its result.
    """
    types = [ARROW_TYPES[t] for t in fields.values()]

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_block = start()
        for column in columns:
            rows = [row for block in text_blocks(column) for row in of_block(block)]
            values = list(zip(*rows)) or [()] * len(types)
            del rows
            yield pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(values, types)], list(fields))
            del values, column
        del of_block
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "struct<" + ", ".join(f"{k}: {t}" for k, t in fields.items()).replace("long", "bigint") + ">").asNondeterministic()


def word_counts(texts: list[list[bytes]]) -> np.ndarray:
    """Where each text's words start among the words of all of them, and where the last ends."""
    return np.cumsum([0, *map(len, texts)])


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each text's values, which lie between its start and the next."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[starts])


def run_edges(text: bytes, bounds: list[int], word: re.Pattern[bytes]) -> list[int]:
    """Where runs of words, given by their bounds, start and end in the text, as bytes."""
    words = [m.span() for m in word.finditer(text)]
    return [x for a, b in zip(bounds[::2], bounds[1::2]) for x in (words[a][0], words[b - 1][1])]


def run_bounds(marked: np.ndarray) -> np.ndarray:
    """Where each run of true values starts and ends."""
    return np.flatnonzero(np.diff(marked, prepend=False, append=False))
