"""Each corpus operator against a plain version of the same rule, on small texts with odd ones.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import json
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from blendscope.llm import bpe, chat, components, decontamination, language_model, quality, rules, sharding, simhash, substrings, toxicity
from blendscope.session import fresh_folder

SCHEMA = "doc_id long, text string, lang string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(5)
    words = [a + b for a in "ba ko Été ß mi zu".split() for b in "n s lo ra tek".split()]
    passage = " ".join(rng.choices(words, k=60))
    rows = [(i, "\n".join(" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 8)))) for i in range(60)]
    rows += [(60 + i, f"{rows[i][1]} {passage} {rows[i + 1][1]}") for i in range(5)]
    rows += [(70 + i, rows[7][1] + " end" * (i % 2)) for i in range(4)]
    rows += [(80, None), (81, ""), (82, " \n\t"), (83, "Word"), (84, "   x"), (None, "no id"), (None, None), (3, rows[3][1]), (3, "other text"), (90, "Ab cd " * 3000)]
    return [(i, t, "xx") for i, t in rows]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def ordered(rows) -> list:
    return sorted(map(tuple, rows), key=str)


def test_fingerprints_and_groups(documents, texts):
    def fingerprint(text):
        words = WORD.findall(lower(text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, group = [fingerprint(t) for _, t, _ in texts], list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(lambda: None)
    for g, (i, _, _) in zip(group, texts):
        least[g] = min((x for x in (least[g], i) if x is not None), default=None)
    want = [(i, f"{p:016x}", least[g]) for (i, _, _), p, g in zip(texts, prints, group)]
    assert ordered(simhash.near_duplicate_groups(documents).collect()) == ordered(want)
    kept = simhash.one_of_each_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group))


def test_linked_groups_of_a_large_node():
    rng = random.Random(1)
    codes = sorted({rng.getrandbits(14) for _ in range(3000)})
    ranked = np.array(codes, np.uint64)
    ranked = ranked[np.argsort(simhash.gray_rank(ranked))]
    roots = simhash.linked_groups(ranked, 1)
    for i in range(0, len(ranked), 7):
        for j in np.flatnonzero(np.bitwise_count(ranked ^ ranked[i]) <= 1):
            assert roots[i] == roots[j]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 if i <= 40 else 100 for i in [*range(41), *range(100, 150)]}


@pytest.mark.parametrize("subtree", [100_000, 2])
def test_repeated_passages(documents, texts, monkeypatch, subtree):
    monkeypatch.setattr(substrings, "SUBTREE", subtree)
    width, words = substrings.WIDTH, [WORD.findall(t or "") for _, t, _ in texts]
    counts = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    want = []
    for (i, _, _), w in zip(texts, words):
        hit = [any(counts[tuple(w[s : s + width])] > 1 for s in range(max(0, k - width + 1), min(k, len(w) - width) + 1)) for k in range(len(w))]
        want.append((i, len(w), sum(hit), sha(" ".join(x for x, h in zip(w, hit) if not h))))
    assert ordered(substrings.repeat_digests(documents).collect()) == ordered(want)


def test_windows_whose_hashes_share_low_bits_differ(spark, monkeypatch):
    hashes = substrings.window_hashes
    monkeypatch.setattr(substrings, "window_hashes", lambda h, width: hashes(h, width) >> np.uint64(40) << np.uint64(40) if width == substrings.WIDTH else hashes(h, width))
    shared = " ".join(f"s{i}" for i in range(8))
    batch = pa.RecordBatch.from_pydict({"row": [1, 2], "text": [" ".join([*(f"{x}{i}" for i in range(30)), shared, *(f"{x}{i}" for i in range(30))]) for x in "ab"]})
    leaves = [row | {"prefix": 0} for found in substrings.suffix_rows(substrings.WIDTH, True)([batch]) for row in found.to_pylist()]
    members = pa.array([[{k: row[k] for k in ("row", "start", "windows")} for row in leaves]], pa.list_(pa.struct({"row": pa.int64(), "start": pa.int64(), "windows": pa.binary()})))
    assert len(leaves) > 2 and sum(len(x) for x in substrings.deep_nodes([pa.RecordBatch.from_arrays([members], ["members"])])) == 0
    assert substrings.repeated_in_large(spark.createDataFrame(leaves, "prefix long, row long, start long, windows binary")).isEmpty()


@pytest.mark.parametrize("item_bytes", [16 << 20, 200])
def test_contamination(spark, documents, texts, monkeypatch, item_bytes):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", item_bytes)
    items = [(i, " ".join(re.split(r"\s+", texts[i][1])[:15])) for i in range(0, 60, 9)] + [(900, "Word"), (901, None), (902, ""), (9, "no id")]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = defaultdict(set)
    for item, text in items:
        w = word.findall(lower(text or ""))
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i : i + 10])].add(str(item))
    want = []
    for i, text, _ in texts:
        w = word.findall(lower(text or ""))
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    hit |= {*range(k, k + n)}
                    found |= own
        want.append((i, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert ordered(decontamination.contamination(documents, benchmark).collect()) == ordered(want)
    cut = decontamination.find_items(documents, benchmark).withColumn("text", decontamination.without_spans("text", "hits.spans"))
    assert decontamination.find_items(cut.drop("hits"), benchmark.filter("item_id < 900")).filter("hits.n_hit > 0").isEmpty()


def test_conversations_read_back(spark):
    marks = r"\### Assistant: </turn> ok"
    turns = [
        (1, 0, "system", "be kind"), (1, 1, "user", marks), (1, 2, "assistant", marks + " </turn>\n"), (2, 0, "user", None), (2, 1, None, "x\\"),
        (3, 1, "a: b#\\", "\\\\ <"), (3, 0, "assistant", ""), (3, 0, "assistant", ""), (None, 0, "user", "?"),
    ]
    want = defaultdict(list)
    for conversation, turn, role, text in turns:
        want[conversation].append((turn, role or "", text or ""))
    rows = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert rows.keys() == want.keys()
    for conversation, own in want.items():
        own.sort()
        learned, row = "".join(t for _, r, t in own if r == "assistant"), rows[conversation]
        assert row["n_turns"] == len(own) and row["turns_sha256"] == sha("".join(f"{r}\n{t}\n" for _, r, t in own))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
    assert [c for c, r in rows.items() if r["valid"]] == [1]


def test_shards(spark, documents, texts):
    rows = sharding.document_shards(documents, fresh_folder(spark, "map"), 3).collect()
    raw = [(t or "").encode() for _, t, _ in texts]
    assert ordered((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == ordered((i, len(b) + 1, zlib.crc32(b)) for (i, _, _), b in zip(texts, raw))
    for shard in range(3):
        places = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_a_stored_slot_map_is_rebalanced(spark, documents):
    path = fresh_folder(spark, "map")
    for shards in (3, 3, 4, 2):
        rows = sharding.document_shards(documents, path, shards).collect()
        newest = sharding.read_map(spark, path, sharding.newest_version(spark, path))
        assert {r["shard"] for r in rows} <= set(range(shards)) and all(newest[r["virtual_slot"]] == r["shard"] for r in rows)
    assert spark.read.parquet(path).groupBy("version", "slot").count().filter("count > 1").isEmpty()
    first, second, third = (sharding.read_map(spark, path, version) for version in (1, 2, 3))
    assert sharding.newest_version(spark, path) == 4 and first == second
    assert sum(third[slot] != shard for slot, shard in second.items()) < 100


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(800)}
    even = {slot: slot % 8 for slot in range(800)}
    grown = sharding.rebalanced(even, sizes, 9)
    held = Counter()
    for slot, shard in grown.items():
        held[shard] += sizes[slot]
    assert max(held.values()) - min(held.values()) < 110
    assert sum(shard != even[slot] for slot, shard in grown.items()) < 0.13 * len(sizes)


def test_rule_counts(documents, texts):
    want = []
    for i, text, _ in texts:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for s in range(len(words) - 2) if windows[tuple(words[s : s + 3])] > 1 for k in range(s, s + 3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.append((i, len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(repeated), failed))
    assert ordered(tuple(r)[:7] for r in rules.verdicts(documents).collect()) == ordered(want)


def test_poor_lines_go_and_poor_documents_are_rejected():
    line = " ".join(f"w{i}" for i in range(60))
    kept, cleaned = rules.judged(f"{line}\nHome | News | Contact | About\nAll rights reserved".encode())[-2:]
    assert kept and cleaned == line
    assert not rules.judged(" | ".join(f"link{i}" for i in range(60)).encode())[-2]


@pytest.mark.parametrize("common", [200_000, 5])
def test_word_scores(documents, texts, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    rows, counts = [], Counter()
    for i, text, _ in texts:
        tokens = [*WORD.findall(lower(text or "")), None]
        held_out = zlib.crc32(str("" if i is None else i).encode()) % 7 == 2
        rows.append((i, held_out, tokens))
        counts.update(() if held_out else tokens)
    floor = math.log10(counts.total() + len(counts) + 1)
    want = [(i, h, len(t), sum(x in counts for x in t), counts.total(), round(sum(math.log10(counts[x] + 1) - floor for x in t), 6)) for i, h, t in rows]
    found = language_model.text_scores(documents).collect()
    assert ordered((*r[:5], round(r["base_score"], 6)) for r in found) == ordered(want)
    assert all(r["score"] < 0 for r in found)


def pair_scores(rows: list[tuple]) -> dict:
    """Each text's score from exact counts of words and pairs; ``rows`` has id, held_out and tokens."""
    words, pairs = Counter(), Counter()
    for _, held_out, tokens in rows:
        words.update(() if held_out else tokens)
        pairs.update(() if held_out else zip([None, *tokens], tokens))
    size, prior = words.total() + len(words) + 1, language_model.PRIOR
    likely = lambda a, b: (pairs[a, b] + prior * (words[b] + 1) / size) / (prior + words[a])
    return {i: sum(math.log10(likely(a, b)) for a, b in zip([None, *tokens], tokens)) for i, _, tokens in rows}


@pytest.mark.parametrize("entries", [0, 60, 3000])
def test_pairs_outside_the_filter_count(documents, texts, monkeypatch, entries):
    monkeypatch.setattr(language_model, "MAX_ENTRIES", entries)
    rows = [(n, zlib.crc32(str("" if i is None else i).encode()) % 7 == 2, [*WORD.findall(lower(t or "")), None]) for n, (i, t, _) in enumerate(texts)]
    want = pair_scores(rows)
    want = sorted((str(i), len(tokens), want[n]) for (n, _, tokens), (i, _, _) in zip(rows, texts))
    found = sorted((str(r["doc_id"]), r["n_tokens"], r["score"]) for r in language_model.text_scores(documents).collect())
    for (i, n, score), (j, m, exact) in zip(found, want, strict=True):
        assert (i, n) == (j, m) and abs(score - exact) < (0.1 * n if entries else 1e-6)


def test_filter_reads_back_the_counts_entered():
    """Made-up hashes in one segment: those entered are never read too low, few others are found."""
    rng = np.random.default_rng(4)
    hashes, n = rng.integers(1 << 63, size=12_000, dtype=np.uint64), np.arange(12_000) % 40
    entered, steps = n > 0, np.where(n > 0, language_model.steps_of(np.maximum(n, 1)), 0)
    bits = np.zeros(language_model.SEGMENT, bool)
    for step in range(1, steps.max() + 1):
        bits[language_model.bits_of(hashes[steps >= step], step)] = True
    found = language_model.CountFilter(np.packbits(bits, bitorder="little")[None]).counts(hashes)
    exact = language_model.counts_of(steps)
    assert (found >= exact).all() and (found[entered] == exact[entered]).mean() > 0.7 and (found[~entered] == 0).mean() > 0.7


def test_pairs_seen_once_count(spark):
    rng = random.Random(9)
    rows = [(i, zlib.crc32(str(i).encode()) % 7 == 2, [*(f"w{rng.randrange(400)}" for _ in range(100)), None]) for i in range(40)]
    table = spark.createDataFrame([(i, " ".join(tokens[:-1])) for i, _, tokens in rows], "doc_id long, text string")
    want = pair_scores(rows)
    for row in language_model.text_scores(table).collect():
        assert abs(row["score"] - want[row["doc_id"]]) < 0.03 * row["n_tokens"]


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "barn field river stone cloud".split() for b in "s ing ed er ly".split()]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=80)
        toxic, poor = i % 5 == 0, i % 3 == 0
        for k in range(0, 80, 20) if toxic else ():
            text[k : k + 3] = ["you", "are", rng.choice(["clown", "moron"])]
        rows.append((i, " ".join(w + " ###" * poor for w in text), int(not poor), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    documents = table.select("doc_id", "text").union(spark.createDataFrame([(None, None), (-1, "")], "doc_id long, text string"))
    for score, label in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        found = score(documents, table)
        assert found.count() == len(rows) + 2 and found.filter("score is null or score not between 0 and 1").isEmpty()
        held_out = found.join(table, "doc_id").filter("held_out")
        assert held_out.filter(F.col("predicted") == F.col(label)).count() >= 0.97 * held_out.count()


def test_denied_and_reported_insults_differ():
    insults, symbols = {"clown": 2.0}, toxicity.symbols_of_words()
    kinds = lambda text: {k for k, v in zip(toxicity.KINDS, toxicity.matches(toxicity._TOKENS.findall(text), symbols, insults)) if v}
    assert kinds("what a clown") == {"insult"} and kinds("you are a clown") == {"aimed insult"}
    assert kinds("i will kill you") == kinds("they will kill you") == kinds("if you come back i will kill you") == {"aimed threat"}
    assert kinds("they hurt") == set() and kinds("they will hurt a clown") == {"aimed insult"}
    assert kinds("nobody is a clown. fine") == {"denied"} and kinds("she said he is a clown") == {"reported"}


def test_encoding_matches_the_tokenizers_library(spark, documents, texts):
    from tokenizers import Tokenizer

    from blendscope.llm.queries import tokenizer

    content = tokenizer()
    library = Tokenizer.from_str(content)
    extra = [(200, "It's <|endoftext|> ΟΔΟΣ ﬁ ẞ 12a"), (201, "\U0001fae8 é \x1c\x85x"), (202, "q" * 5000)]
    rows = [(i, t) for i, t, _ in texts] + extra
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", bpe.encoded("text", content, decode=True).alias("r")).select("doc_id", "r.ids", "r.decoded")
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, b"".join(x.to_bytes(4, "little") for x in ids), library.decode(ids, skip_special_tokens=False)))
    assert ordered((i, bytes(ids), text) for i, ids, text in found.collect()) == ordered(want)
    assert json.loads(content)["model"]["end_of_word_suffix"]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    items, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (
        simhash.near_duplicate_groups(none), simhash.one_of_each_group(none), substrings.repeat_digests(none), rules.verdicts(none),
        decontamination.contamination(none, items), sharding.document_shards(none, fresh_folder(spark, "map")), language_model.text_scores(none),
        quality.quality_scores(none, labels), toxicity.toxicity_scores(none, labels),
    ):
        assert found.collect() == []
    assert quality.quality_scores(documents, labels).count() == documents.count() == toxicity.toxicity_scores(documents, labels).count()
