"""Periodic runs against a plain search over every lag.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random

from blendscope.llm import periodic


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Stretches that a lag keeps equal, smallest lag first; a longer lag doesn't count there again."""
    out, seen = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q) and (i, j - i + q) not in seen:
                seen.add((i, j - i + q))
                out.append((i, j - i + q, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def repetitive_words(rng: random.Random) -> list[str]:
    words, kinds = [], "ab" if rng.random() < 0.5 else "abcdefg"
    while rng.random() < 0.85:
        phrase = rng.choices(kinds, k=rng.randint(1, 9))
        words += (phrase * 8)[: rng.randint(1, 7 * len(phrase))]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(4)
    for _ in range(1500):
        texts = [repetitive_words(rng) for _ in range(rng.randint(1, 4))]
        found = periodic.find_runs([[w.encode() for w in t] for t in texts])
        assert [list(map(tuple, r.tolist())) for r in found] == [plain_runs(t) for t in texts]


def test_digests(spark):
    rng = random.Random(5)
    texts = [" ".join(repetitive_words(rng)) for _ in range(60)]
    texts += [None, "", " \n", "one", "go\tgo\ngo go  go", "no " * 6, "ja nein " * 20_000 + "x", "é ß " * 4, texts[0], texts[0]]
    rows = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(texts)]
    got = periodic.run_digests(spark.createDataFrame(rows, "doc_id long, text string, runs string, n int"))
    want = []
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 40_000, 2)]
        again = {k for s, n, p in runs for k in range(s + p, s + n)}
        top = min(((-n, s, p) for s, n, p in runs), default=None)
        longest = (top[1], -top[0], top[2], 1000 * -top[0] // top[2]) if top else (None,) * 4
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for k, w in enumerate(words) if k not in again)
        want.append((i, len(runs), *longest, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept))))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert periodic.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
