"""Packing of tokenized documents into as few sequences of a fixed length as possible.

Documents of equal length can take each other's place. So a packing says which lengths
stand together in a sequence, and in how many sequences they do. Its size depends on the
sequence length alone, whatever the corpus holds.

A grouping genetic algorithm looks for the best packing. A child takes whole well-filled
sequences from one parent, then those of the other parent whose documents are still free;
displaced documents go to the sequence with the least room that holds them. Islands,
each in a task of its own, breed packings and hand their best on to the next island. Before an
island breeds, it improves its best packing by itself: sequences with room are taken apart and
filled anew with documents that fit exactly. At last every document finds its place in the
packing by its rank among those of its length.
"""

from __future__ import annotations

import json
import os
import random
import re
import unicodedata
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendscope.llm.bpe import byte_symbols
from blendscope.llm.texts import text_function
from blendscope.session import ensure_checkpoint_dir

#: Tokens in a sequence, and the id that ends each document.
CAPACITY, END = 4096, 1
#: Islands, packings on each, children between two migrations, and migrations at most.
ISLANDS, POPULATION, CHILDREN, MIGRATIONS = 8, 10, 60, 4
#: Times that an island refills its best packing before it breeds, and full sequences taken apart each time.
REFILLS, REOPENED = 5, 300
#: Lengths tried as the first of three that fill a room, from the longest on.
TRIED = 100
#: Pieces of one length that are ranked together.
RANKED = 500_000
#: Words whose ids a process remembers.
REMEMBERED = 600_000

#: Lengths and how often each stands in a sequence, and the number of such sequences.
Packing = Counter[tuple[tuple[int, int], ...]]


#: The letters, numbers and white space below the first combining mark, U+0300. Text of these
#: characters needs no normalising but lower case.
SIMPLE = {r"\p{L}": "L", r"\p{N}": "N", r"\s": "\t\n\v\f\r \x85\xa0"}


class TextEncoder(dict[str, bytes]):
    """Token ids as the tokenizer library finds them, but each word is encoded once in a process.

    It holds the ids of the words met so far. Texts with other characters, or with what
    may be a special token, are cut at white space only; those pieces begin with a space.
    """

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(content)
        self.library.no_padding()
        self.library.no_truncation()
        pattern = json.loads(content)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for written, kind in SIMPLE.items():
            members = kind if len(kind) > 1 else "".join(chr(c) for c in range(0x300) if unicodedata.category(chr(c))[0] == kind)
            pattern = pattern.replace(written, re.escape(members))
        self.words, self.other = re.compile(pattern), re.compile("[\u0300-\U0010ffff]")
        self.symbols = {b: c for c, b in byte_symbols().items()}
        self.tokenize = self.library.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if piece[0] == " ":
            ids = self.library.encode(piece, add_special_tokens=False).ids
        else:
            # letters and digits of ASCII stand for themselves in the vocabulary
            symbols = piece if piece.isascii() and piece.isalnum() else piece.encode().decode("latin-1").translate(self.symbols)
            ids = [t.id for t in self.tokenize(symbols)]
        found = self[piece] = array("I", ids).tobytes()
        return found

    def encode(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        lower = text.decode().lower()
        simple = "<|" not in lower and (lower.isascii() or not self.other.search(lower))
        pieces = self.words.findall(lower) if simple else [" " + p.decode() for p in text.split()]
        return b"".join(map(self.__getitem__, pieces))


@cache
def text_encoder(content: str) -> TextEncoder:
    """The encoder of this Python process, which serves one task after another."""
    return TextEncoder(content)


def encoded(text: str | Column, tokenizer: str, end: int = END) -> Column:
    """The ids of a whole text and a last one, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the content of a tokenizer file. A null is an empty text.
    """

    def start():
        encoder, last = text_encoder(tokenizer), np.array([end], "<u4").tobytes()
        return lambda texts: [(encoder.encode(t) + last,) for t in texts]

    return text_function(start, {"ids": "binary"})(text)["ids"]


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """The ids of each document in pieces that fit a sequence: doc_id, piece, start, length, ids.

    Only documents with more than ``capacity`` ids are cut; the last piece may be shorter.
    Null and empty texts have one id. Repeated rows are documents of their own.
    """
    rows = documents.select("doc_id", encoded("text", tokenizer, end).alias("all_ids")).withColumn("n", F.octet_length("all_ids") / 4)
    rows = rows.select("doc_id", "all_ids", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / capacity).cast("int"))).alias("piece"))
    ids = F.substring("all_ids", F.col("piece") * 4 * capacity + 1, F.lit(4 * capacity))
    rows = rows.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), ids.alias("ids"))
    return rows.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def filled(pattern: tuple[tuple[int, int], ...]) -> int:
    return sum(length * copies for length, copies in pattern)


def best_fit(kept: Packing, free: dict[int, int], order: list[int], capacity: int) -> Packing:
    """Put free documents, given as a number for each length, into the fullest sequences that hold them.

    Sequences that are filled alike are filled further at one stroke.
    """
    room: dict[int, list[tuple[tuple, int]]] = defaultdict(list)
    for pattern, n in kept.items():
        room[capacity - filled(pattern)].append((pattern, n))
    spaces = sum(1 << space for space in room)  # a bit for each space that some sequence has
    for length in order:
        left = free[length]
        while left:
            wide = spaces >> length
            if wide:
                space = length + (wide & -wide).bit_length() - 1
                pattern, n = room[space].pop()
            else:
                space, pattern, n = capacity, (), left
            copies = min(space // length, left)
            taken = min(n, left // copies)
            left -= taken * copies
            if pattern and n > taken:
                room[space].append((pattern, n - taken))
            if not room[space]:
                spaces &= ~(1 << space)
            space -= copies * length
            room[space].append(((*pattern, (length, copies)), taken))
            spaces |= 1 << space
    out: Packing = Counter()
    for patterns in room.values():
        for pattern, n in patterns:
            copies = Counter()
            for length, k in pattern:
                copies[length] += k
            out[tuple(sorted(copies.items(), reverse=True))] += n
    return out


def exact_fit(free: np.ndarray, room: int) -> list[int]:
    """Up to three free documents that fill the room exactly, long ones first; none if there are no such."""
    if free[room]:
        return [room]
    for first in (0, *np.flatnonzero(free[:room])[: -TRIED - 1 : -1].tolist()):
        rest = room - first
        there = free[: rest + 1] > 0
        for second in np.flatnonzero(there & there[::-1])[:-3:-1].tolist():
            lengths = [x for x in (first, second, rest - second) if x]
            if all(free[x] >= lengths.count(x) for x in lengths):
                return lengths
    return []


def refilled(packing: Packing, capacity: int, rng: random.Random) -> Packing:
    """The packing with all sequences that have room, and some full ones, taken apart and filled anew.

    Each gets its longest document first, and then such as leave no room, if there are any.
    Sequences are filled alike as long as there are documents for it, so the work doesn't
    grow with their number.
    """
    child, free = Counter(packing), np.zeros(capacity + 1, np.int64)
    full = [p for p in packing if filled(p) == capacity]
    opened = {p: n for p, n in packing.items() if filled(p) < capacity} | dict.fromkeys(rng.sample(full, min(REOPENED, len(full))), 1)
    for pattern, n in opened.items():
        child[pattern] -= n
        for length, copies in pattern:
            free[length] += n * copies
    while free.any():
        lengths, left, room = [], free.copy(), capacity
        while len(fitting := np.flatnonzero(left[: room + 1])):
            chosen = (lengths and exact_fit(left, room)) or [int(fitting[-1])]
            lengths += chosen
            room -= sum(chosen)
            np.subtract.at(left, chosen, 1)
        pattern = tuple(sorted(Counter(lengths).items(), reverse=True))
        n = min(int(free[length]) // copies for length, copies in pattern)
        child[pattern] += n
        for length, copies in pattern:
            free[length] -= n * copies
    return +child


def cross(one: Packing, other: Packing, counts: dict[int, int], capacity: int, rng: random.Random) -> Packing:
    """A child with well-filled sequences of ``other``, and those of ``one`` that still can be.

    Of the latter, sequences with room are often broken up, so that their documents mix.
    """
    free, child = dict(counts), Counter()
    typical = sum(filled(p) * n for p, n in other.items()) / other.total()
    chosen = [(p, n) for p, n in other.items() if filled(p) >= typical and rng.random() < 0.5]
    staying = [(p, n) for p, n in one.items() if rng.random() < (0.95 if filled(p) == capacity else 0.5)]
    for pattern, n in chosen + sorted(staying, key=lambda x: -filled(x[0])):
        n = min(n, *(free[length] // copies for length, copies in pattern))
        if n:
            child[pattern] += n
            for length, copies in pattern:
                free[length] -= n * copies
    return best_fit(child, free, sorted((x for x in free if free[x]), reverse=True), capacity)


def rating(packing: Packing) -> tuple[int, int]:
    """Less is better: fewer sequences, then fuller ones beside emptier ones."""
    return packing.total(), -sum(n * filled(p) ** 2 for p, n in packing.items())


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """No packing has fewer: for all tokens, and for documents of which no two go together."""
    return max(-(-sum(length * n for length, n in counts.items()) // capacity), sum(n for length, n in counts.items() if 2 * length > capacity))


def breed(packings: list[Packing], counts: dict[int, int], capacity: int, rng: random.Random) -> list[Packing]:
    """The best of an island after some children, or as soon as no packing can be better.

    A new island begins with documents packed in falling order of length, and then in
    orders that are more or less like it. The best packing is refilled before others are bred.
    """
    bound = least_sequences(counts, capacity)
    packings = sorted(packings, key=rating) or [best_fit(Counter(), counts, sorted(counts, reverse=True), capacity)]
    for _ in range(REFILLS):
        if packings[0].total() > bound:
            packings[0] = min(packings[0], refilled(packings[0], capacity, rng), key=rating)
    while len(packings) < POPULATION and packings[0].total() > bound:
        packings.append(best_fit(Counter(), counts, sorted(counts, key=lambda x: -x * rng.uniform(0.5, 1)), capacity))
    packings.sort(key=rating)
    for _ in range(CHILDREN):
        if packings[0].total() <= bound:
            break
        one, other = rng.sample(packings, 2)
        packings = sorted([*packings, cross(one, other, counts, capacity, rng)], key=rating)[:POPULATION]
    return packings[:POPULATION]


def read_packing(text: str) -> Packing:
    return Counter({tuple(map(tuple, pattern)): n for pattern, n in json.loads(text)})


def evolved_packing(spark: SparkSession, counts: dict[int, int], capacity: int = CAPACITY) -> Packing:
    """The best packing that the islands find for so many documents of each length.

    It ends early if no packing can have fewer sequences.
    """
    schema = "island long, place int, sequences long, waste double, packing string"

    def epoch(migration: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def of_island(rows: pd.DataFrame) -> pd.DataFrame:
            island = int(rows["island"].iloc[0])
            packings = breed([read_packing(x) for x in rows["packing"].dropna()], counts, capacity, random.Random(f"{island} {migration}"))
            found = [(island, i, *rating(p), json.dumps(list(p.items()))) for i, p in enumerate(packings)]
            return pd.DataFrame(found, columns=["island", "place", "sequences", "waste", "packing"])

        return of_island

    packings = spark.range(ISLANDS).select(F.col("id").alias("island"), F.lit(None).cast("string").alias("packing"))
    for migration in range(MIGRATIONS):
        packings = packings.groupBy("island").applyInPandas(epoch(migration), schema).checkpoint()
        best = packings.orderBy("sequences", "waste", "island").first()
        if best["sequences"] <= least_sequences(counts, capacity):
            break
        elite = packings.where("place = 0").withColumn("island", (F.col("island") + 1) % ISLANDS)
        packings = packings.union(elite).select("island", "packing")
    return read_packing(best["packing"])


def places(packing: Packing) -> np.ndarray:
    """Where the documents of each length go, in order of length and rank.

    Columns: length, first rank, copies in a sequence, first sequence, offset there.
    """
    rows, ranks, sequence = [], Counter(), 0
    for pattern, n in packing.items():
        offset = 0
        for length, copies in pattern:
            rows.append((length, ranks[length], copies, sequence, offset))
            ranks[length] += n * copies
            offset += length * copies
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def ranked(pieces: DataFrame) -> DataFrame:
    """Each piece, as a struct, with its length and its ``rank`` among those of equal length, from 0.

    A length that very many pieces have is dealt out to several lots.
    """
    lots = pieces.count() // RANKED + 1
    rows = pieces.select("length", F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("number"))
    rows = rows.withColumn("lot", F.pmod(F.xxhash64("number"), F.lit(lots)))
    sizes = rows.groupBy("length", "lot").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("lot")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("length", "lot").orderBy("number"))
    return rows.join(sizes.select("length", "lot", before.alias("before")), ["length", "lot"]).select("length", "piece", (F.col("before") + place - 1).alias("rank"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with the ``sequence_id`` that each is in and its ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``capacity`` in each row; other columns pass
    unchanged, but for those with the names of the two new ones, which are replaced.
    Sequences are numbered from 0 and have no gaps between pieces.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    table = spark.sparkContext.broadcast(places(evolved_packing(spark, counts, capacity)) if counts else np.empty((0, 5), np.int64))

    def find(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lengths, first, copies, sequence, offset = table.value.T
        starts = lengths << 48 | first
        for length, rank in columns:
            length, rank = length.to_numpy(), rank.to_numpy()
            i = np.searchsorted(starts, length << 48 | rank, side="right") - 1
            turn = rank - first[i]
            yield pa.StructArray.from_arrays([pa.array(sequence[i] + turn // copies[i]), pa.array(offset[i] + turn % copies[i] * length)], ["sequence_id", "offset"])

    find.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    placed = F.arrow_udf(find, "struct<sequence_id: bigint, offset: bigint>")
    return ranked(pieces).select("piece", placed("length", "rank").alias("place")).select("piece.*", "place.*")


def packed_ids(packed: DataFrame) -> DataFrame:
    """The ids of each whole sequence, from packed pieces that have their ``ids``."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packed_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document is, with a checksum of its ids."""
    pieces = token_pieces(documents, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)
