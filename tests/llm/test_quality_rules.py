"""Counts and verdicts of the quality rules on made-up documents."""

from __future__ import annotations

import pytest

from blendscope.llm import rules

PROSE = "\n".join(" ".join(f"w{line}x{i}" for i in range(12)) + "." for line in range(6))


@pytest.mark.parametrize(
    "text,symbols,duplicates,kept,cleaned",
    [
        (PROSE, 0, 0, True, PROSE),
        (f"{PROSE}\n### a | b\nHome | News | About", 6, 0, True, PROSE),  # a heading of marks, and links
        (f"{PROSE}\nend of it\nend of it\n\n\n", 0, 1, True, f"{PROSE}\nend of it\nend of it\n\n\n"),
        (f"{PROSE}\n" + "\n".join(f"click here for offer number{i} of many thousand{i} great offers waiting{i} " * 2 for i in range(9)), 0, 0, False, PROSE),
        ("$% " * 60, 120, 0, False, ""),  # as many marks as that make no text
        ("too short", 0, 0, False, "too short"),
    ],
)
def test_verdicts(text, symbols, duplicates, kept, cleaned):
    row = dict(zip(rules.FIELDS, rules.judged(text.encode())))
    assert (row["n_symbols"], row["n_dup_lines"], row["kept"], row["cleaned"]) == (symbols, duplicates, kept, cleaned)
    assert row["n_words"] == len(text.split()) and row["word_chars"] == sum(map(len, text.split()))
