"""Packed sequences: tokens against the tokenizer library, and how few sequences there are.

All texts and lengths are made up for these tests.
"""

from __future__ import annotations

import os
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from blendscope.llm import bpe, packing
from blendscope.llm.queries import tokenizer

CAPACITY = 64


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_words_are_encoded_as_by_the_library(library):
    rng, encoder = random.Random(3), packing.text_encoder(tokenizer())
    for case in range(20_000):
        top = 0x300 if case % 2 else rng.choice([0x80, 0x3000, 0x1FFFF])
        text = "".join(chr(c) for c in (rng.randrange(top) for _ in range(rng.randint(1, 20))) if not 0xD800 <= c < 0xE000)
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def odd_texts() -> list[str | None]:
    rng = random.Random(8)
    parts = ["the", "it's", "Été", "é", "́", " ", "\n", " ", " ", "\x1c", "\x85", "<|endoftext|>", "<|", "|>", "Σ", "ΣΑΣ", "１２", "123", "!?", "naïve", "ß", "İ", "\U0001f600", "ﬁ", "of", "ת഻ּ", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    return [*texts, None, "", " ", "word " * 500, texts[0], texts[0]]


def test_every_document_is_packed_whole(spark, library):
    texts = odd_texts()
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)] + [(7, "the same id again", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    packed = packing.pack(packing.token_pieces(documents, tokenizer(), CAPACITY), CAPACITY).collect()
    by_id, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= CAPACITY and r["start"] == r["piece"] * CAPACITY
        by_id[r["doc_id"]].append((r["piece"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    want = defaultdict(list)
    for i, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END]
        want[i] += [(n, ids[a : a + CAPACITY]) for n, a in enumerate(range(0, len(ids), CAPACITY))]
    assert {k: sorted(v) for k, v in by_id.items()} == {k: sorted(v) for k, v in want.items()}
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)])]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= CAPACITY


def test_sequences_hold_their_pieces_in_order(spark):
    documents = spark.createDataFrame([(i, "one two three " * (i % 9)) for i in range(60)], "doc_id long, text string")
    pieces = packing.token_pieces(documents, tokenizer(), CAPACITY).selectExpr("*", "'a' AS rank", "'b' AS offset", "'c' AS place")
    packed = packing.pack(pieces, CAPACITY).checkpoint()
    assert packed.select("rank", "place").distinct().collect() == [("a", "c")]
    whole = {r["sequence_id"]: r["ids"] for r in packing.packed_ids(packed).collect()}
    for r in packed.collect():
        assert whole[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])] == r["ids"]
    assert sum(map(len, whole.values())) == 4 * sum(r["length"] for r in packed.collect())


def test_evolution_finds_packings_that_best_fit_misses():
    """Lengths that fill some sequences exactly when rightly put together, three or four in each."""
    rng, better = random.Random(2), 0
    for _ in range(20):
        lengths = []
        for _ in range(8):
            cuts = sorted(rng.sample(range(8, CAPACITY - 8), rng.choice([2, 3])))
            lengths += np.diff([0, *cuts, CAPACITY]).tolist()
        counts = dict(Counter(lengths))
        greedy = packing.best_fit(Counter(), counts, sorted(counts, reverse=True), CAPACITY).total()
        found: list[packing.Packing] = []
        for migration in range(packing.MIGRATIONS):
            found = packing.breed(found, counts, CAPACITY, random.Random(migration))
        packed = Counter()
        for pattern, n in found[0].items():
            assert packing.filled(pattern) <= CAPACITY
            packed.update({length: k * n for length, k in pattern})
        assert packed == counts
        assert 8 <= found[0].total() <= greedy
        better += found[0].total() < greedy
    assert better >= 5


def test_refilling_saves_the_sequence_that_best_fit_wastes(monkeypatch):
    """Many documents whose sequences must be all but full for the least number; no breeding is needed."""
    monkeypatch.setattr(packing, "CHILDREN", 0)
    rng = random.Random(5)
    lengths = [int(20 * 200 ** rng.random()) for _ in range(20_000)]
    lengths.append(-sum(lengths) % packing.CAPACITY - 150)
    counts = dict(Counter(lengths))
    least = packing.least_sequences(counts, packing.CAPACITY)
    assert lengths[-1] > 0 and packing.best_fit(Counter(), counts, sorted(counts, reverse=True), packing.CAPACITY).total() > least
    found = packing.breed([], counts, packing.CAPACITY, random.Random(1))[0]
    packed = Counter()
    for pattern, n in found.items():
        assert packing.filled(pattern) <= packing.CAPACITY
        packed.update({length: k * n for length, k in pattern})
    assert packed == counts and found.total() == least


def test_many_pieces_of_one_length_are_ranked_in_lots(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED", 100)
    pieces = spark.createDataFrame([(5 if i % 3 else 7, "x") for i in range(900)], "length long, lot string")
    ranks = defaultdict(list)
    for r in packing.ranked(pieces.checkpoint()).collect():
        ranks[r["length"]].append(r["rank"])
    assert {k: sorted(v) for k, v in ranks.items()} == {5: list(range(600)), 7: list(range(300))}


def test_no_documents_and_bad_lengths(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(none, tokenizer()).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(0,)], "length long"))


def test_own_encoder_orders_marks_as_the_library_does(library):
    """Made-up runs of letters and combining marks, some of which newer Unicode tables reorder."""
    rng, encoder = random.Random(4), bpe.WordEncoder(tokenizer())
    marks = [chr(c) for c in range(0x300, 0x20000) if unicodedata.combining(chr(c))]
    texts = ["ת഻ּ"] + ["".join(rng.choice(marks) if rng.random() < 0.5 else chr(rng.randrange(0x61, 0xC00)) for _ in range(6)) for _ in range(30_000)]
    found = encoder.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
