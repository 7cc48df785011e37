"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

The encoding of a word is found from its prefixes. If a prefix ends in token t
and the part before t ends in token s, then t is the prefix's last token exactly
when merging the symbols of s and t gives s and t again. So one token per prefix
describes the encoding of all prefixes. The distinct words of a batch form a
trie; it is walked depth first, and words that share a prefix share its tokens.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from blendscope.llm.texts import text_function

#: Encoded words that a task remembers.
REMEMBERED_WORDS = 150_000
#: The last of the combining marks that all versions of Unicode order alike.
LAST_MARK = "\u036f"


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes and decodes texts; one per task."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model, self.suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in vocab.items()} | {i: s for s, i in self.special.items()}
        symbols = byte_symbols()
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.spelled: dict[int, tuple[bytes, bool]] = {}
        for s, i in vocab.items():
            if s in self.special:
                continue
            ends = s.endswith(self.suffix)
            raw = bytes(symbols[c] for c in (s[: -len(self.suffix)] if ends else s))
            (self.final if ends else self.inner)[raw] = i
            self.spelled[i] = raw, ends
        for table in (self.inner, self.final):  # the ends of tokens, so that a search knows when to stop
            table |= {raw[i:]: -1 for raw in table for i in range(1, len(raw)) if raw[i:] not in table}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in reversed(pairs)}
        self.made = {i: self.merges.get(self.parts.get(i), -1) for i in vocab.values()}
        self.special_ids = {s: i.to_bytes(4, "little") for s, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.special_ids)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.content, self.symbols, self.library = content, symbols, None
        self.assigned: set[str] = set()

    def _fits(self, before: int, token: int) -> bool:
        """Whether the two tokens stay apart when their symbols are merged anew.

        Their own merges are undone, latest first. If what then meets at the border
        has a merge that comes before the one undone last, the tokens don't stay. Of
        two merges of one rank the left one comes first.
        """
        limit = float("inf")
        while True:
            if self.merges.get((before, token), limit) < limit:
                return False
            if self.made[before] > self.made[token]:
                limit, before = self.made[before], self.parts[before][1]
            elif self.made[token] >= 0:
                limit, token = self.made[token] + 0.5, self.parts[token][0]
            else:
                return True

    def _last_token(self, word: bytes, end: int, last: list[int | None], table: dict[bytes, int]) -> int:
        """The last token of the encoding of ``word[:end]``."""
        found = []
        for start in range(end - 1, -1, -1):
            token = table.get(word[start:end])
            if token is None:
                break
            if token >= 0:
                found.append((start, token))
        for start, token in reversed(found):
            if not start or self._fits(last[start], token):
                return token
        raise ValueError(f"the vocabulary lacks a symbol of {word[:end]!r}")

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """The tokens of each distinct word.

        Sorted words visit their trie depth first: ``last`` holds the last token of
        every prefix on the way from the root, and a word keeps those of the prefix
        that it shares with the word before.
        """
        out: dict[bytes, list[int]] = {}
        last: list[int | None] = [None]
        before = b""
        for word in sorted(set(words)):
            n, shared = len(word), 0
            while shared < min(n, len(before)) - 1 and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, n):
                last.append(self._last_token(word, end, last, self.inner))
            token, end, ids = self._last_token(word, n, last, self.final), n, []
            while token is not None:
                ids.append(token)
                end -= len(self.spelled[token][0])
                token = last[end]
            out[word] = ids[::-1]
            before = word
        return out

    def _split(self, text: str) -> list[str]:
        """The words of a text without special tokens, normalised as the file says."""
        if not text.isascii():
            if not self.assigned.issuperset(text):
                new = set(text) - self.assigned
                if any(unicodedata.category(c) == "Cn" or c > LAST_MARK and unicodedata.combining(c) for c in new):
                    return self._split_by_library(text)
                self.assigned |= new
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words.findall(text.lower())

    def _split_by_library(self, text: str) -> list[str]:
        """As ``_split``, for characters that this Python's Unicode tables and the library's may order differently."""
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.content)
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(self.symbols[c] for c in piece).decode() for piece, _ in pieces]

    def _pieces(self, text: str) -> list[str]:
        """The text's words and special tokens, in order."""
        out, at = [], 0
        for found in self.specials.finditer(text):
            out += [*self._split(text[at : found.start()]), found[0]]
            at = found.end()
        return out + self._split(text[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        The words that aren't known yet are encoded first, all in one trie.
        """
        pieces = [self._pieces(text) for text in texts]
        words = set().union(*pieces)
        if len(self.known) > REMEMBERED_WORDS:  # words that these texts have too are likely to come again
            self.known = self.special_ids | {w: self.known[w] for w in words if w in self.known}
        new = words.difference(self.known)
        encoded = self.encode_words([w.encode() for w in new])
        self.known.update((w.decode(), np.array(ids, "<u4").tobytes()) for w, ids in encoded.items())
        return [b"".join(map(self.known.__getitem__, words)) for words in pieces]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, special ones too, with a space between them."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded(text: str | Column, tokenizer: str, decode: bool = False) -> Column:
    """The ids of a whole text and, if asked for, the text decoded from them.

    ``tokenizer`` is the content of a tokenizer file with a word-end suffix. Returns
    a struct of ``ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and
    perhaps ``decoded``. A null is an empty text and has no ids.
    """

    def start():
        encoder = WordEncoder(tokenizer)

        def rows(texts: list[bytes]) -> list[tuple]:
            ids = encoder.encode([t.decode() for t in texts])
            return [(i, len(i) // 4, encoder.decode(i)) if decode else (i, len(i) // 4) for i in ids]

        return rows

    fields = {"ids": "binary", "n_tokens": "long"} | ({"decoded": "string"} if decode else {})
    return text_function(start, fields)(text)
