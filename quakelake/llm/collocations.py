"""Phrases whose words belong together, the best of each language, by best-first growth.

A phrase of a occurrences that is cut in two parts with l and r occurrences
scores a*a / (l*r), at its worst cut. A phrase of three words scores at most
f(first two words) / f(first word), as it occurs no more often than its first
two words do. So counts of prefixes bound what their continuations can reach.
Words and pairs are counted first. Then only continuations of the most
promising pairs are counted, together with what stands before good pairs, which
may belong to a longer phrase. The threshold sinks until enough phrases of
every language lie above it; whatever was not grown lies below.

Counting reads the texts once for each round. A fixed-size table of bits, dealt
by hashes, tells the workers which words or pairs are worth counting. It lets
some others through as well, whose counts are as exact, and are then not used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.llm.storage import StoredTable, ship_library
from quakelake.sources.tables import read_table

LEAST_COUNT = 10
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"

# A phrase is part of a longer one that has at least this share of its occurrences, in hundredths.
ABSORBED_AT = 50

# The unit of the scores, which are rounded down.
SCALE = 1_000_000

# Each round grows enough pairs for this many times the phrases of the round before.
WIDER = 4

# Bits of the table of worthwhile words or pairs: 8 MiB, whatever the corpus.
TABLE_BITS = 1 << 26

# Distinct words and counted places a worker holds before it hands on its counts.
_WORDS = 1 << 19
_PLACES = 1 << 21

_MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b".........")
_SEED = 42


def pieces_and_words(text: bytes) -> list[bytes]:
    """The words of ``text`` in order, A-Z in lower case, with ``.`` wherever a piece ends.

    Pieces end at ``. , ; : ! ?`` and line breaks; words at space and tab.
    """
    return text.lower().translate(_MARKS).replace(b".", b" . ").split()


class Numbers(dict):
    """Word -> its number from 1, or 0 for a mark or a word that ``worth`` rules out."""

    def __init__(self, worth: bytes | None):
        self.worth = worth
        self.words = [b""]
        self.hashes = np.zeros(1 << 12, np.uint64)
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word, _SEED)
        number, place = 0, value % TABLE_BITS
        if self.worth is None or self.worth[place >> 3] >> (place & 7) & 1:
            number = len(self.words)
            if number == len(self.hashes):
                self.hashes = np.concatenate([self.hashes, np.zeros_like(self.hashes)])
            self.words.append(word)
            self.hashes[number] = value
        self[word] = number
        return number


def holds(table: bytes, values: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``values`` have their bit set in the table."""
    places = values % np.uint64(TABLE_BITS)
    held = np.frombuffer(table, np.uint8)[(places >> np.uint64(3)).astype(np.int64)]
    return (held >> (places & np.uint64(7)).astype(np.uint8)) & 1 != 0


def pair_hash(first, second):
    """The hash of two neighbouring words from theirs, as unsigned 64-bit integers."""
    return (first << np.uint64(1)) ^ second


def bit_table(rows: DataFrame, value: Column) -> bytes:
    """The table of bits that holds all values of a long column: at most 2**20 rows reach the driver."""
    place = F.pmod(value, F.lit(TABLE_BITS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = rows.select(place.alias("place")).groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(bit).alias("bits"))
    found = words.toPandas()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table.astype("<i8").tobytes()


def count_phrases(
    spark: SparkSession, docs: DataFrame, width: int, worth: bytes | None = None, pairs: bytes | None = None
) -> DataFrame:
    """(lang, w1 .. w<width>, count) of all phrases of ``width`` words in (lang, text binary).

    ``worth`` restricts words to those in a table of bits, and ``pairs``, for
    three words, asks that the first two or the last two are in another.
    """
    ship_library(spark)
    shared = spark.sparkContext.broadcast((worth, pairs))
    names = [f"w{k + 1}" for k in range(width)]
    bits = _WORDS.bit_length()

    def counted(lang: str, numbers: Numbers, places: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(places), return_counts=True)
        words = pa.array(numbers.words, pa.binary())
        mask = (1 << bits) - 1
        parts = [words.take(pa.array(keys >> bits * (width - 1 - k) & mask)) for k in range(width)]
        langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(keys), np.int32)))
        return pa.RecordBatch.from_arrays([langs, *parts, pa.array(counts)], ["lang", *names, "count"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worth, pairs = shared.value
        numbers = Numbers(worth)
        held: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words = pieces_and_words(text or b"")
                # Blocks of a very long text overlap, so that no phrase is cut.
                for start in range(0, len(words), _WORDS // 2):
                    block = words[start : start + _WORDS // 2 + width - 1]
                    if len(block) < width:
                        continue
                    if size > _PLACES or len(numbers) + len(block) > _WORDS:
                        yield from (counted(name, numbers, places) for name, places in held.items())
                        numbers, held, size = Numbers(worth), {}, 0
                    line = np.fromiter(map(numbers.__getitem__, block), np.int64, len(block))
                    parts = [line[k : len(line) - width + 1 + k] for k in range(width)]
                    good = np.logical_and.reduce([part > 0 for part in parts])
                    if pairs is not None:
                        hashes = numbers.hashes[line]
                        grown = holds(pairs, pair_hash(hashes[:-1], hashes[1:]))
                        good &= grown[:-1] | grown[1:]
                    key = parts[0][good]
                    for part in parts[1:]:
                        key = key << bits | part[good]
                    if len(key):
                        held.setdefault(lang, []).append(key)
                        size += len(key)
        yield from (counted(name, numbers, places) for name, places in held.items())

    shape = ", ".join(["lang string", *(f"{name} binary" for name in names), "count long"])
    found = docs.mapInArrow(each, shape).groupBy("lang", *names).agg(F.sum("count").alias("count"))
    return found.select("lang", *(F.col(name).cast("string").alias(name) for name in names), "count")


def _cut_score(left: str, right: str) -> Column:
    """The score of a cut, exact: products of counts pass 64 bits."""
    whole = "cast(a as decimal(18,0))"
    return F.expr(f"({SCALE} * {whole} * {whole}) div (cast({left} as decimal(18,0)) * cast({right} as decimal(18,0)))")


def _scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with l, r, score and ``reach``, which no phrase that starts with the pair can pass."""
    known = pairs.join(words.select("lang", F.col("w1"), F.col("count").alias("l")), ["lang", "w1"])
    known = known.join(words.select("lang", F.col("w1").alias("w2"), F.col("count").alias("r")), ["lang", "w2"])
    known = known.withColumnRenamed("count", "a").withColumn("score", _cut_score("l", "r"))
    return known.withColumn("reach", F.expr(f"({SCALE} * cast(a as decimal(18,0))) div cast(l as decimal(18,0))"))


def _scored_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases of three words with l, r and score of their worst cut, the earlier one among equals."""
    end = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23"))
    known = triples.withColumnRenamed("count", "a")
    known = known.join(pairs.select("lang", "w1", "w2", F.col("a").alias("f12"), F.col("l").alias("f1")), ["lang", "w1", "w2"])
    known = known.join(end, ["lang", "w2", "w3"])
    known = known.join(words.select("lang", F.col("w1").alias("w3"), F.col("count").alias("f3")), ["lang", "w3"])
    known = known.withColumns({"early": _cut_score("f1", "f23"), "late": _cut_score("f12", "f3")})
    first = F.col("early") <= F.col("late")
    return known.select(
        "lang", "w1", "w2", "w3", "a",
        F.when(first, F.col("f1")).otherwise(F.col("f12")).alias("l"),
        F.when(first, F.col("f23")).otherwise(F.col("f3")).alias("r"),
        F.least("early", "late").alias("score"),
    )


def _thresholds(pairs: DataFrame, wanted: int) -> DataFrame:
    """(lang, threshold): the score that ``wanted`` pairs of a language reach, or 0 if it has fewer.

    Counts per score are summed up, never single phrases; there are few scores.
    """
    scores = pairs.groupBy("lang", "score").count()
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    reached = F.max(F.when(F.col("above") >= wanted, F.col("score")))
    return scores.withColumn("above", above).groupBy("lang").agg(F.coalesce(reached, F.lit(0)).alias("threshold"))


def _survivors(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """Phrases at or above their language's threshold that no longer phrase absorbs."""
    inner = [triples.select("lang", F.col(x).alias("w1"), F.col(y).alias("w2"), "a") for x, y in (("w1", "w2"), ("w2", "w3"))]
    longest = inner[0].unionByName(inner[1]).groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    good = pairs.where("score >= threshold").join(longest, ["lang", "w1", "w2"], "left")
    good = good.where(f"longer is null or 100 * longer < {ABSORBED_AT} * a")
    shape = ["lang", "phrase", "a", "l", "r", "score", "threshold"]
    two = good.withColumn("phrase", F.concat_ws(" ", "w1", "w2")).select(shape)
    three = triples.where("score >= threshold").withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3")).select(shape)
    return two.unionByName(three)


def _first(phrases: DataFrame, wanted: int) -> DataFrame:
    """The first ``wanted`` phrases of every language with their rank; parts of a language are ranked before the whole."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order))
    best = phrases.withColumn("rank", part).where(F.col("rank") <= wanted)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= wanted)


def collocations(
    spark: SparkSession, docs: DataFrame, wanted: int = PHRASES_PER_LANGUAGE, least: int = LEAST_COUNT
) -> DataFrame:
    """The ``wanted`` best phrases of two or three words in every language of ``docs``.

    Only ``lang`` and ``text`` are read. Returns lang, rank (from 1), phrase,
    its count a, the counts l and r of its parts at the worst cut, the number n
    of all words of the language, and score, by score, then count, then phrase.
    Counts cover every row, repeated ones too. Rows without a language form one
    of their own, ``und``. Null and empty texts have no words. An empty table
    gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    every = StoredTable(spark, count_phrases(spark, texts, 1), "collocations")
    totals = every.rows.groupBy("lang").agg(F.sum("count").alias("n"))
    words = every.rows.where(F.col("count") >= least)
    worth = bit_table(words, F.xxhash64("w1"))
    counted = count_phrases(spark, texts, 2, worth).where(F.col("count") >= least)
    pairs = StoredTable(spark, _scored_pairs(counted, words), "collocations")

    settled, reach, waiting = [], WIDER * wanted, None
    while True:
        limits = _thresholds(pairs.rows, reach)
        if waiting is not None:
            limits = limits.join(waiting, "lang", "left_semi")
        limits = StoredTable(spark, limits, "collocations")
        here = pairs.rows.join(limits.rows, "lang")
        both = F.expr("shiftleft(xxhash64(w1), 1) ^ xxhash64(w2)")
        grown = bit_table(here.where("reach >= threshold"), both)
        own = texts.join(limits.rows.select("lang"), "lang", "left_semi")
        triples = count_phrases(spark, own, 3, worth, grown).where(F.col("count") >= least)
        triples = StoredTable(spark, _scored_triples(triples, pairs.rows, words).join(limits.rows, "lang"), "collocations")
        found = StoredTable(spark, _survivors(here, triples.rows), "collocations")
        triples.drop()
        enough = limits.rows.join(found.rows.groupBy("lang").count(), "lang", "left")
        enough = enough.withColumn("done", F.coalesce(F.col("count") >= wanted, F.lit(False)) | (F.col("threshold") == 0))
        enough = StoredTable(spark, enough, "collocations").rows
        settled.append(found.rows.join(enough.where("done").select("lang"), "lang", "left_semi"))
        waiting = enough.where("not done").select("lang")
        if waiting.isEmpty():
            break
        reach *= WIDER
    phrases = settled[0]
    for more in settled[1:]:
        phrases = phrases.unionByName(more)
    return _first(phrases, wanted).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of every language in the stored documents."""
    found = collocations(spark, read_table(spark, root, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
