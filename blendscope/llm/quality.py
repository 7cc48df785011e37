"""Quality classifier: logistic regression on hashed word n-grams.

It is trained by follow-the-regularised-leader updates, which keep the weights of rare
n-grams at zero, and scores a text by one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendscope.llm.labelled import fold, training_rows
from blendscope.llm.texts import joined, text_function, window_hashes, word_hashes

BITS = 18
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.02
#: Weight of a text's n-grams against the constant; they share it by how often they occur.
SCALE = 10.0
THRESHOLD = 0.3

#: Words, and runs of marks.
_TOKENS = re.compile(rb"[0-9a-z\x80-\xff']+|[^\s0-9a-z\x80-\xff']+")
#: Stands for a word whose three-word window the text has elsewhere too.
_AGAIN = np.uint64(1)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of one and two words, and their shares of the text.

    Words in repeated windows are one and the same word here, so that repetition is
    an n-gram like others.
    """
    hashes = word_hashes(_TOKENS.findall(text.lower()))
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0)
    windows = window_hashes(hashes, 3)
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    hashes[np.flatnonzero(counts[place] > 1)] = _AGAIN
    grams = np.concatenate([joined(hashes, hashes), window_hashes(hashes, 2)]) >> np.uint64(64 - BITS)
    found, counts = np.unique(grams.astype(np.int64), return_counts=True)
    return found, counts * (SCALE / len(grams))


def logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


class FollowTheLeader:
    """Weights of a logistic regression; the last one belongs to the constant."""

    def __init__(self) -> None:
        self.sums, self.squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(self.squares[at])) / RATE + L2)

    def update(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slopes = (logistic(weights @ values) - label) * values
        squares = self.squares[at] + slopes**2
        self.sums[at] += slopes - (np.sqrt(squares) - np.sqrt(self.squares[at])) / RATE * weights
        self.squares[at] = squares


def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From all training rows to one row with the weights."""
    rows = [(*features(t.encode()), y) for b in batches for t, y in zip(b["text"].to_pylist(), b["label"].to_pylist())]
    model, constant = FollowTheLeader(), 1 << BITS
    rows = [(np.append(at, constant), np.append(values, 1.0), y) for at, values, y in rows]
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            model.update(*rows[i])
    yield pa.RecordBatch.from_pydict({"weights": [model.weights().astype(np.float32).tobytes()]})


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: how likely it is of good quality, from its text alone.

    A fifth of the documents, by a hash of their ids, is never trained on. An empty or
    null text has the score of the constant; without labels every score is a half.
    """
    rows = training_rows(documents, labels, "quality", fold("doc_id", 5) != 0)
    model = rows.repartition(1).sortWithinPartitions(F.xxhash64("text")).mapInArrow(fit, "weights binary").first()
    shared = documents.sparkSession.sparkContext.broadcast(model["weights"] if model else bytes(4 * ((1 << BITS) + 1)))

    def start():
        weights = np.frombuffer(shared.value, np.float32)

        def score(text: bytes) -> float:
            at, values = features(text)
            return logistic(weights[at] @ values + weights[-1])

        return lambda texts: [(score(t),) for t in texts]

    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), text_function(start, {"score": "double"})("text")["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
