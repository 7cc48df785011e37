"""Quality rules that clean a text line by line before they judge the whole.

A line fails if it is mostly marks, a row of navigation links, or boilerplate. Failed
lines go. A document that loses too much this way is rejected, and so is one that
is too short or mostly repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendscope.llm.texts import text_function

MIN_WORDS = 50
#: Largest share of words in repeated three-word windows, in percent.
MAX_REPEATED = 50
#: Largest number of marks, and of separators between links, for each word of a line.
MAX_MARKS = 0.5
MAX_SEPARATORS = 0.2
#: Largest share of a document's word characters that may go with failed lines.
MAX_LOST = 0.5

_MARKS = b"#*$%&|<>"
_SEPARATORS = {b"|", b">", b"/", "»".encode(), "•".encode(), "·".encode()}
_SHOUTED = re.compile(rb"[!?]{2}")
_BOILERPLATE = re.compile(
    rb"(?i)licensed under|all rights reserved|copyright \(c\)|terms of (?:use|service)|privacy policy"
    rb"|cookie (?:policy|settings)|enable javascript|subscribe to our|sign up for|click here"
)


def line_passes(line: bytes, words: list[bytes]) -> bool:
    marks = len(line) - len(line.translate(None, _MARKS)) + len(_SHOUTED.findall(line))
    separators = sum(map(words.count, _SEPARATORS))
    return marks <= MAX_MARKS * len(words) and separators <= MAX_SEPARATORS * len(words) and not _BOILERPLATE.search(line)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def judged(text: bytes) -> tuple:
    words, seen, kept, duplicates, lost = text.split(), set(), [], 0, 0
    for line in text.split(b"\n"):
        own = line.split()
        if own:
            duplicates += line in seen
            seen.add(line)
        if not own or line_passes(line, own):
            kept.append(line)
        else:
            lost += sum(map(len, own))
    size, repeated = sum(map(len, words)), repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED * len(words)
    return (
        len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, _MARKS)), duplicates, repeated,
        failed, not failed and lost <= MAX_LOST * size, b"\n".join(kept).decode() if lost else text.decode(),
    )


FIELDS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "cleaned": "string",
}


def judge(text: Column | str) -> Column:
    """A struct of the text's counts, the verdict ``kept``, and the ``cleaned`` text.

    Words are parted by ASCII white space. A null text has no words and is rejected.
    """
    return text_function(lambda: lambda texts: [judged(t) for t in texts], FIELDS)(text)


def verdicts(documents: DataFrame) -> DataFrame:
    """One row per document with its counts and whether the rules keep it."""
    rows = documents.select("doc_id", judge("text").alias("r"))
    return rows.select("doc_id", *(f"r.{c}" for c in FIELDS if c != "cleaned"))
