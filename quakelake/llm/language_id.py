"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit one binary classifier
tells the languages with a 1 from those with a 0 by the n-grams of a text.
A text takes the language whose codeword costs least, each bit's loss
weighted by how well its classifier separated the training languages, so one
or two classifiers that err do not decide. Texts for which two codewords are
almost equally near are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quakelake.llm.storage import ship_library
from quakelake.sources.tables import read_table

UNDETERMINED = "und"

# Expected number of training texts per language; the sample is drawn by a hash of doc_id.
TEXTS_PER_LANGUAGE = 5_000
# Lengths of n-grams in bytes, and hashed n-grams told apart.
NGRAM_BYTES = (2, 3, 4)
BUCKETS = 1 << 15
# Bits of a codeword beyond which no further column is drawn.
MAX_CODE_BITS = 31

# Steepness of the loss, and the probability lead below which a text is ambiguous.
SHARPNESS = 6.0
AMBIGUOUS_LEAD = 0.05

# Bytes of a text handled at a time.
_PIECE = 1 << 18

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)

# Bytes that are not part of a word become spaces; bytes over 127 belong to letters of UTF-8.
_WORD_BYTES = np.full(256, 32, np.uint8)
_WORD_BYTES[97:123] = np.arange(97, 123)
_WORD_BYTES[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # buckets x bits: log odds of an n-gram
    bit_weight: np.ndarray
    scale: np.ndarray  # typical size of each classifier's margin


def ngram_buckets(lowered: bytes) -> np.ndarray:
    """The hashed n-grams of a piece of lower-case text, each run of non-letters taken as one space."""
    text = _WORD_BYTES[np.frombuffer(b" " + lowered + b" ", np.uint8)]
    blank = text == 32
    text = text[~(blank & np.r_[False, blank[:-1]])].astype(np.uint32)
    found = []
    code = np.zeros(len(text), np.uint32)
    for n in range(max(NGRAM_BYTES)):
        code = code[: max(0, len(text) - n)] + text[n:] * _MULTIPLIERS[n]
        if n + 1 in NGRAM_BYTES:
            found.append((code ^ (code >> np.uint32(15))) & np.uint32(BUCKETS - 1))
    return np.concatenate(found)


def _pieces(lowered: bytes) -> Iterator[np.ndarray]:
    for start in range(0, len(lowered), _PIECE):
        yield ngram_buckets(lowered[start : start + _PIECE])


def _lowered(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def codewords(count: int, seed: int = 7) -> np.ndarray:
    """A codeword of +1 and -1 for each of ``count`` languages.

    Few languages get every possible split of the set; more get random balanced
    splits. No two columns are equal or opposite, so no classifier is repeated.
    """
    if count < 2:
        return np.ones((count, 1))
    if 2 ** (count - 1) - 1 <= MAX_CODE_BITS:
        bits = [[1] + [1 if (k >> i) & 1 else -1 for i in range(count - 1)] for k in range(2 ** (count - 1) - 1)]
        return np.array(bits, float).T
    rng = np.random.default_rng(seed)
    bits = max(MAX_CODE_BITS, int(8 * np.log2(count)))
    columns: dict[bytes, np.ndarray] = {}
    while len(columns) < bits:
        column = rng.permutation(np.where(np.arange(count) % 2, 1.0, -1.0))
        column *= column[0]
        columns[column.tobytes()] = column
    return np.stack(list(columns.values()), axis=1)


def train(spark: SparkSession, labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit one n-gram classifier for each bit on ``labelled`` (doc_id, text, lang).

    At most about ``texts_per_language`` whole texts of each language are
    used, picked by a hash of doc_id. Rows without text or lang are left out.
    """
    ship_library(spark)
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((BUCKETS, 1), np.float32), np.ones(1), np.ones(1))
    order = {language: i for i, language in enumerate(languages)}
    limits = {x: int(min(1.0, texts_per_language / n) * (1 << 30)) + 1 for x, n in counts.items()}
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    limit = F.create_map(*[F.lit(v) for pair in limits.items() for v in pair])[F.col("lang")]
    sample = rows.where(chosen < limit).select("text", "lang").repartition(16)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(order), BUCKETS), np.float64)
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"]):
                pieces = _pieces(_lowered(text))
                seen = sum((np.bincount(ids, minlength=BUCKETS) for ids in pieces), np.zeros(BUCKETS))
                sums[order[language]] += seen / max(1, seen.sum())
        rows = [(language, sums[i].astype("<f4").tobytes()) for language, i in order.items() if sums[i].any()]
        yield pd.DataFrame(rows, columns=["lang", "profile"])

    sums = np.zeros((len(languages), BUCKETS))
    for row in sample.mapInPandas(profile, "lang string, profile binary").toLocalIterator():
        sums[order[row["lang"]]] += np.frombuffer(row["profile"], "<f4")
    return _fit(languages, sums)


def _fit(languages: list[str], sums: np.ndarray) -> LanguageModel:
    means = sums / np.maximum(1e-12, sums.sum(axis=1, keepdims=True))
    code = codewords(len(languages))
    floor = 1e-6
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    if len(languages) > 1:
        for bit in range(code.shape[1]):
            yes, no = means[code[:, bit] > 0].mean(axis=0), means[code[:, bit] < 0].mean(axis=0)
            weights[:, bit] = np.log((yes + floor) / (no + floor))
    margins = means @ weights
    scale = np.maximum(1e-6, np.abs(margins).mean(axis=0))
    # A classifier counts by the smallest margin it keeps on any training language.
    bit_weight = np.clip((margins * code).min(axis=0) / scale, 0.05, None)
    return LanguageModel(languages, code, weights, bit_weight / bit_weight.sum(), scale)


def decode(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Probability of each language from the classifiers' margins, by weighted logistic loss."""
    signed = SHARPNESS * model.code * (margins / model.scale)
    cost = (np.logaddexp(0, -signed) * model.bit_weight).sum(axis=1)
    likely = np.exp(-SHARPNESS * (cost - cost.min()))
    return likely / likely.sum()


_NOTHING = (UNDETERMINED, 0.0, False)
_ADDED = ("lang_pred", "score", "ambiguous")


def judge(model: LanguageModel, text: str) -> tuple[str, float, bool]:
    """(language, its probability, whether another is about as likely) of a text with letters."""
    if not model.languages:
        return _NOTHING
    total, count = 0.0, 0
    for ids in _pieces(_lowered(text)):
        total = total + model.weights.take(ids, axis=0).sum(axis=0)
        count += len(ids)
    likely = decode(model, total / count)
    order = np.argsort(-likely, kind="stable")
    lead = likely[order[0]] - (likely[order[1]] if len(order) > 1 else 0.0)
    return model.languages[order[0]], float(likely[order[0]]), bool(lead < AMBIGUOUS_LEAD)


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns named in ``carry`` with lang_pred, score and ambiguous, for every document.

    ``score`` is the probability of the language. A text that is null or has
    no letter is ``und`` with score 0 and not ambiguous; so is every text when
    the model has learnt no language. Whole texts count, whatever their length.
    """
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("read_text")
            letters = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
            found = [judge(model, text) if letter else _NOTHING for text, letter in zip(texts.to_pylist(), letters)]
            languages, scores, flags = zip(*found) if found else ((), (), ())
            made = [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(flags, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], [*batch.schema.names[1:], *_ADDED])

    kept = docs.select(*carry)
    schema = StructType(kept.schema.fields + StructType.fromDDL("lang_pred string, score double, ambiguous boolean").fields)
    return docs.select(F.col("text").alias("read_text"), *carry).mapInArrow(predict, schema)


def _held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from the labels of the documents not held out."""
    docs = read_table(spark, root, "documents")
    model = train(spark, docs.where(~_held_out()))
    held_out = _held_out().alias("held_out")
    return identify(spark, docs, model).select("doc_id", held_out, "lang_pred", "score", "ambiguous")
