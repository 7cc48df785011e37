"""Toxicity scores from a weighted grammar of clauses.

Words are read as symbols: insult, threat, target, negation, report. A cascade of small
transducers reads each clause and rewrites its insults and threats by what stands before
them, so "you are a clown" weighs differently from "nobody called her a clown". The
weights of insults, and of each kind of match, are learned from labelled documents.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendscope.llm.labelled import fold, training_rows
from blendscope.llm.texts import text_function
from blendscope.session import ensure_checkpoint_dir

THRESHOLD = 0.7
#: How many standard errors a word's log odds must lie above 0, and how high they must be.
CERTAINTY, LEAST_ODDS = 3.0, 1.5

#: Words of the four languages that change what an insult in their clause means.
SYMBOLS = {
    "target": "you your he she they him her them du dich ihr sie er tu vous il elle ils tú usted él ella ellos",
    "negation": "not no never nobody isn't aren't nicht kein keine nie niemand pas jamais aucun personne nunca jamás nadie",
    "report": "said says called calls wrote quoted claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió",
    "threat": "kill hurt beat destroy shoot stab töten schlagen umbringen tuer frapper détruire matar golpear destruir",
}
#: Each transducer: from a state and a symbol to the next state and the symbol put out.
#: Other symbols pass unchanged.
TRANSDUCERS = (
    {("", "target"): ("aimed", "target"), ("aimed", "insult"): ("aimed", "aimed insult"), ("aimed", "threat"): ("aimed open", "threat"),
     ("aimed open", "insult"): ("aimed open", "aimed insult"), ("aimed open", "target"): ("aimed", "aimed threat"),
     ("", "threat"): ("open", "threat"), ("open", "target"): ("aimed", "aimed threat")},
    {("", "negation"): ("denied", "negation"), **{("denied", x): ("denied", "denied") for x in ("insult", "aimed insult", "aimed threat")}},
    {("", "report"): ("told", "report"), **{("told", x): ("told", "reported") for x in ("insult", "aimed insult", "aimed threat", "denied")}},
)
#: Kinds of matches, with the weight that each has before anything is learned.
KINDS = {"insult": 1.0, "aimed insult": 1.5, "aimed threat": 1.0, "denied": 0.2, "reported": 0.2}

_TOKENS = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:\n]")
_CLAUSE_ENDS = frozenset(".!?;:\n")
START = ("",) * len(TRANSDUCERS)


@cache
def step(states: tuple[str, ...], symbol: str) -> tuple[tuple[str, ...], str]:
    """One step of the composed transducer."""
    after = []
    for state, arcs in zip(states, TRANSDUCERS):
        state, symbol = arcs.get((state, symbol), (state, symbol))
        after.append(state)
    return tuple(after), symbol


def matches(tokens: list[str], symbols: dict[str, str], insults: dict[str, float]) -> list[float]:
    """The summed weight of each kind of match over all clauses."""
    out = dict.fromkeys(KINDS, 0.0)
    states = START
    for token in tokens:
        if token in _CLAUSE_ENDS:
            states = START
        elif symbol := "insult" if token in insults else symbols.get(token):
            states, found = step(states, symbol)
            if found in out:
                out[found] += insults.get(token, 1.0)
    return list(out.values())


def features(text: str, symbols: dict[str, str], insults: dict[str, float]) -> list[float]:
    tokens = _TOKENS.findall(text.lower())
    harmful = not insults.keys().isdisjoint(tokens) or any(symbols.get(t) == "threat" for t in set(tokens))
    found = matches(tokens, symbols, insults) if harmful else [0.0] * len(KINDS)
    return [*np.log1p(found).tolist(), float(np.log1p(sum(found))), float(np.log1p(len(tokens))), 1.0]


def symbols_of_words() -> dict[str, str]:
    return {word: symbol for symbol, words in SYMBOLS.items() for word in words.split()}


def learn_insults(rows: DataFrame) -> dict[str, float]:
    """Words that toxic documents hold far more often than others, with their log odds.

    ``rows`` are a sample of bounded size, which bounds the number of words too.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)?)")))
    totals = rows.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    counts = rows.select("label", F.explode(words).alias("word")).groupBy("word").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    t, c = F.col("t") + 0.5, F.col("n") - F.col("t") + 0.5
    odds = F.log(t / (toxic + 1)) - F.log(c / (clean + 1))
    sure = odds / F.sqrt(1 / t + 1 / c)
    found = counts.select("word", odds.alias("odds"), sure.alias("sure")).filter((F.col("sure") >= CERTAINTY) & (F.col("odds") >= LEAST_ODDS))
    return {r["word"]: r["odds"] for r in found.collect()}


def learn_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near the weights known before."""
    prior = np.array([*KINDS.values(), 0.0, 0.0, -2.0])
    hold, weights = np.array([1.0] * (len(prior) - 1) + [0.01]), prior.copy()
    for _ in range(30 if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + hold * (weights - prior)
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), slope)
    return weights


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: how likely its text is toxic.

    A third of the documents, by a hash of their ids, is never learned from. Null texts
    are empty; texts without insults or threats get the score of their length alone.
    Repeated rows are scored alike, and other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows = training_rows(documents, labels, "toxic", fold("doc_id", 3) != 1).checkpoint()
    symbols = symbols_of_words()
    insults = spark.sparkContext.broadcast({w: o for w, o in learn_insults(rows).items() if w not in symbols})
    read = text_function(lambda: lambda texts: [tuple(features(t.decode(), symbols, insults.value)) for t in texts], {f"x{i}": "double" for i in range(len(KINDS) + 3)})
    table = rows.select(read("text").alias("x"), "label").select("x.*", "label").toArrow()
    known = np.stack([c.to_numpy() for c in table.columns], axis=1).astype(float)
    weights = learn_weights(known[:, :-1], known[:, -1])

    def score(text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(features(text.decode(), symbols, insults.value), weights), -30, 30))))

    found = text_function(lambda: lambda texts: [(score(t),) for t in texts], {"score": "double"})("text")["score"]
    return documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), found.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
