"""Benchmark passages in documents, allowing for edits.

If a document holds a test item with at most k edits, then of k + 1 pieces
into which the item is cut, one at least stands in the document unchanged. All
pieces are searched at once with an Aho-Corasick automaton; where one is
found, Myers' bit-parallel algorithm tells whether the whole item lies around
it within its budget.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from quakelake.llm.storage import ship_library
from quakelake.sources.tables import read_table

# Edits allowed for each character of an item.
ERROR_SHARE = 0.08
# Characters of test items searched for in one pass over the documents.
PASS_CHARS = 4_000_000


def folded(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").split()).lower()


class Item:
    """A test item ready for the search: its error budget and the masks of its characters."""

    def __init__(self, text: str, error_share: float):
        self.text = text
        self.budget = int(len(text) * error_share)
        self.masks: dict[str, int] = defaultdict(int)
        for i, character in enumerate(text):
            self.masks[character] |= 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """The item cut into budget + 1 pieces of nearly the same length, with their offsets."""
        count, length = self.budget + 1, len(self.text)
        for k in range(count):
            start, end = k * length // count, (k + 1) * length // count
            yield start, self.text[start:end]

    def best_end(self, text: str) -> tuple[int, int]:
        """(edits, end) of the substring of ``text`` nearest to the item; edits over the budget may be rough."""
        length = len(self.text)
        full, high = (1 << length) - 1, 1 << (length - 1)
        up, down, edits = full, 0, length
        best = (length, 0)
        masks = self.masks
        for end, character in enumerate(text, 1):
            equal = masks.get(character, 0)
            vertical = equal | down
            horizontal = (((equal & up) + up) ^ up) | equal
            plus, minus = down | (full & ~(horizontal | up)), up & horizontal
            if plus & high:
                edits += 1
            elif minus & high:
                edits -= 1
                if edits < best[0]:
                    best = (edits, end)
            plus, minus = (plus << 1) & full, (minus << 1) & full
            up, down = minus | (full & ~(vertical | plus)), plus & vertical
            if edits - (len(text) - end) > min(self.budget, best[0]):
                break
        return best


def _cuts_word(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` begins or ends within a word, as "yes" does in "yesterday"."""
    return any(text[i - 1 : i].isalnum() and text[i : i + 1].isalnum() for i in (start, end))


class Matcher:
    """Finds the items of one pass in a text."""

    def __init__(self, texts: list[str], error_share: float):
        self.items = [Item(text, error_share) for text in texts]
        places = defaultdict(list)
        for number, item in enumerate(self.items):
            for offset, piece in item.pieces():
                places[piece].append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()
        self.verified = lru_cache(maxsize=100_000)(lambda number, window: self.items[number].best_end(window))

    def find(self, text: str) -> dict[int, int]:
        """Item -> fewest edits, of the items that ``text`` holds within their budget."""
        found: dict[int, int] = {}
        tried = set()
        for end, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                item = self.items[number]
                start = end + 1 - length - offset
                if found.get(number) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                first = max(0, start - item.budget)
                edits, stop = self.verified(number, text[first : max(0, start + len(item.text) + item.budget)])
                if not edits and _cuts_word(text, first + stop - len(item.text), first + stop):
                    continue
                if edits <= item.budget and edits < found.get(number, item.budget + 1):
                    found[number] = edits
        return found


def _passes(benchmark: DataFrame) -> Iterator[dict[str, list[int]]]:
    """The benchmark's items by folded text, in portions of bounded size."""
    portion: dict[str, list[int]] = {}
    size = 0
    for row in benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator():
        text = folded(row["text"])
        if not text:
            continue
        portion.setdefault(text, []).append(row["item_id"])
        size += len(text)
        if size >= PASS_CHARS:
            yield portion
            portion, size = {}, 0
    if portion:
        yield portion


def _searches(
    spark: SparkSession, benchmark: DataFrame, error_share: float
) -> Iterator[tuple[Broadcast, Callable[[], Matcher]]]:
    """For each portion of the benchmark, its broadcast items and what makes their matcher in a task.

    A benchmark too large for one pass is searched for in several, so neither
    the driver nor a task holds more than one portion.
    """
    ship_library(spark)
    for portion in _passes(benchmark):
        shared = spark.sparkContext.broadcast(portion)
        yield shared, lambda shared=shared: Matcher(list(shared.value), error_share)


def contaminated(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE
) -> DataFrame:
    """(doc_id, item_id, edits) for every test item that a document holds.

    Case and white space are ignored; part of a longer word is no match. An item may differ in ``error_share`` of
    its characters. Null and blank texts and items match nothing; rows that
    repeat give one result each. A doc_id may be null.
    """
    schema = "doc_id long, item_id long, edits int"
    result = spark.createDataFrame([], schema)
    for shared, make_matcher in _searches(spark, benchmark, error_share):

        def search(batches: Iterator[pa.RecordBatch], shared=shared, make_matcher=make_matcher) -> Iterator[pa.RecordBatch]:
            items, matcher = list(shared.value.values()), make_matcher()
            for batch in batches:
                rows = [
                    (doc_id, item_id, edits)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for number, edits in matcher.find(folded(text)).items()
                    for item_id in items[number]
                ]
                kinds = (pa.int64(), pa.int64(), pa.int32())
                columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return result


def without_benchmark(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE
) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, with all their columns.

    Every row is judged where it is read, by its own text: ids are not looked
    at, and nothing is shuffled. See :func:`contaminated` for what matches.
    """
    for _, make_matcher in _searches(spark, benchmark, error_share):

        def keep(batches: Iterator[pa.RecordBatch], make_matcher=make_matcher) -> Iterator[pa.RecordBatch]:
            matcher = make_matcher()
            for batch in batches:
                clean = [not matcher.find(folded(text)) for text in batch.column("text").to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document holds, exactly or with a few edits."""
    return contaminated(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
