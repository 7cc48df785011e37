"""The trie of conversation prefixes against a plain version that builds every prefix.

All conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from blendscope.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, row int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        out.append(
            (
                min(ids),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(ids),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(out)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "ja", "né", "a longer text"]))
    found = {i: [turn() for _ in range(rng.choice([1, 2, 7, 8, 9, 16, 17, 20]))] for i in range(40)}
    for i in range(40, 120):
        other = found[rng.randrange(i)]
        found[i] = other[: rng.randint(0, len(other))] + [turn() for _ in range(rng.choice([0, 0, 1, 8]))]
    found |= {100_000 + i: found[5] for i in range(30)} | {-4: found[5], 90_000: found[5] * 12}
    return found


def test_matches_a_plain_version(spark, conversations):
    rows = [(c, i, *turn, "x", 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 0, "user", "no conversation", "x", 1))
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), every)
    assert sorted(map(tuple, got.collect())) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 2, None, None), (1, 2, None, None), (2, 0, "user", "first"), (2, 1, "", "")]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted(map(tuple, got.collect())) == plain_trie({1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")]})


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
