"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

Folding lower-cases a text, turns look-alike letters, digits and signs into
the Latin letters they stand for, and leaves single spaces between words. The
lexicon's entries, words and word beginnings, are learnt from labelled texts
with a weight each, and so are exception phrases: neighbours beside which an
entry is harmless. A text's score grows with the weight it holds for its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.storage import ship_library, stored
from quakelake.sources.tables import read_table

# Labelled texts learnt from, picked by a hash of doc_id.
LABELLED_ROWS = 20_000
# Least toxic texts that hold an entry, least log odds.
LEAST_TEXTS = 5
LEAST_WEIGHT = 2.0
# Lengths of word beginnings that may become entries.
STEMS = (4, 5, 6)

# Greek and Cyrillic letters drawn like Latin ones, then digits and signs used for letters.
LOOKALIKES = str.maketrans("αβεικνορτυχавеікмнорстухѕјԁո", "abeikvoptuxabeikmhopctyxsjdn")
SUBSTITUTES = str.maketrans("013457@$€|", "oieastasel")

_INVISIBLE = re.compile("[­̀-ͯ​-‏⁠﻿]")
_WORDS = re.compile(r"[^\W\d_]+")


def folded(text: str | None) -> str:
    """The words of a text in their folded form, each between single spaces."""
    plain = _INVISIBLE.sub("", (text or "").lower()).translate(LOOKALIKES).translate(SUBSTITUTES)
    return f" {' '.join(_WORDS.findall(plain))} "


@dataclass
class Lexicon:
    weights: dict[str, float]  # entry, with its leading space and, for whole words, its closing one
    exceptions: set[str]  # two neighbouring words that make an entry harmless
    slope: np.ndarray
    intercept: float

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        if self.weights:
            found.make_automaton()
        return found


def matches(automaton: ahocorasick.Automaton, text: str) -> dict[int, float]:
    """Start of each matched word in a folded text -> the weight of its heaviest entry."""
    found: dict[int, float] = {}
    if len(automaton):
        for end, (length, weight) in automaton.iter(text):
            start = end + 2 - length
            found[start] = max(weight, found.get(start, weight))
    return found


def phrases(text: str, start: int) -> tuple[str, str]:
    """The word at ``start`` of a folded text with the word before it, and with the word after it."""
    end = text.index(" ", start)
    before = text.rfind(" ", 0, max(0, start - 1)) + 1
    after = text.find(" ", end + 1)
    return text[before:end], text[start : after if after > 0 else end]


def features(lexicon: Lexicon, automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """(weight found, weight for each hundred words), both on a log scale."""
    text = folded(text)
    total = sum(
        weight
        for start, weight in matches(automaton, text).items()
        if not lexicon.exceptions or lexicon.exceptions.isdisjoint(phrases(text, start))
    )
    return math.log1p(total), math.log1p(100 * total / max(1, text.count(" ") - 1))


def _entries(text: str) -> set[str]:
    found = set()
    for word in set(folded(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in STEMS if len(word) > n)
    return found


def _counts(sample: DataFrame, make_finder: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """How many toxic and clean texts hold each string that a finder, made once for each task, sees in them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean, parts = Counter(), Counter(), make_finder()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else clean).update(parts(text))
        entries = list(toxic.keys() | clean.keys())
        counts = {"toxic": [toxic[e] for e in entries], "clean": [clean[e] for e in entries]}
        yield pd.DataFrame({"entry": entries, **counts})

    found = sample.mapInPandas(count, "entry string, toxic long, clean long")
    return found.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn(spark: SparkSession, labelled: DataFrame, rows: int = LABELLED_ROWS) -> Lexicon:
    """Learn entries, exceptions and the scale of scores from ``labelled`` (doc_id, text, toxic 0 or 1).

    About ``rows`` whole texts are used at most, which bounds the lexicon. Rows without a label are left
    out. Without toxic or without clean texts the lexicon is empty and every
    text scores the share of toxic ones, or 0 if there are none at all.
    """
    ship_library(spark)
    known = labelled.select("doc_id", "text", "toxic").where("toxic is not null")
    share = min(1.0, rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    sample = stored(spark, sample.select("text", "toxic").repartition(16), "toxicity")
    sizes = {bool(r["toxic"]): r["count"] for r in sample.groupBy(F.expr("toxic = 1").alias("toxic")).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        likely = 1 - 1e-6 if toxic else 1e-6
        return Lexicon({}, set(), np.zeros(2), math.log(likely / (1 - likely)))

    counts = _counts(sample, lambda: _entries).where(F.col("toxic") >= LEAST_TEXTS)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    heavy = counts.withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT)
    heavy = heavy.orderBy("entry").toPandas()
    lexicon = Lexicon(dict(zip(heavy["entry"], heavy["weight"].astype(float))), set(), np.zeros(2), 0.0)

    def beside_entries() -> Callable[[str], set[str]]:
        automaton = lexicon.automaton()

        def beside(text: str) -> set[str]:
            text = folded(text)
            return {phrase for start in matches(automaton, text) for phrase in phrases(text, start)}

        return beside

    harmless = _counts(sample, beside_entries).where(F.col("clean") >= LEAST_TEXTS)
    harmless = harmless.where(F.col("clean") / clean > 2 * F.col("toxic") / toxic)
    lexicon.exceptions = {r["entry"] for r in harmless.select("entry").collect()}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [features(lexicon, automaton, text) for text in batch["text"]]
            yield pd.DataFrame(found, columns=["total", "dense"]).assign(toxic=batch["toxic"].to_numpy() == 1)

    measured = sample.mapInPandas(measure, "total double, dense double, toxic boolean").toPandas()
    lexicon.slope, lexicon.intercept = _fit(measured[["total", "dense"]].to_numpy(), measured["toxic"].to_numpy(float))
    return lexicon


def _fit(rows: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, held back slightly so that a clean cut stays finite."""
    x = np.column_stack([rows, np.ones(len(rows))])
    w = np.zeros(x.shape[1])
    hold = np.diag([1e-2] * rows.shape[1] + [1e-4]) * len(rows) / 100
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (toxic - p) - hold @ w)
        w += np.clip(step, -2, 2)
    return w[:-1], float(w[-1])


def score_texts(spark: SparkSession, docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) of every document, from 0 to 1. Null, empty and wordless texts hold no entry."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = shared.value
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([features(lexicon, automaton, text) for text in batch["text"]]).reshape(-1, 2)
            logit = np.clip(found @ lexicon.slope + lexicon.intercept, -30, 30)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-logit))})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def _held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled documents not held out."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~_held_out())
    lexicon = learn(spark, docs.select("doc_id", "text").join(labels, "doc_id"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_texts(spark, docs, lexicon).select("doc_id", _held_out().alias("held_out"), "score", predicted)
