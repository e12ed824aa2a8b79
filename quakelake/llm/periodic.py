"""Passages of a text that repeat themselves: runs of words with a short period.

A run is a stretch of words in which words ``q`` apart are equal and which no
neighbouring word extends. Its repeats of one another start with a Lyndon word
(smaller than all its proper suffixes, in the order of words or in the reverse
order), so every run is found by extending, to both sides, the longest Lyndon
word that starts at each position. How far two positions agree is the depth of
the lowest common ancestor of two leaves in the suffix tree of the text, or of
its reversal for the way back. The trees are built online; a tour around each
turns ancestors into range minima, which are answered in constant time.

Only parts of a text where words recur soon enough to allow a run get trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.storage import ship_library

# A run counts from this many words and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

# Times that the search for parts without runs is repeated; what it leaves over is searched in full.
_ROUNDS = 64


class SuffixTree:
    """The suffix tree of ``text``, a list of numbers from 0, with its leaves in lexical order.

    An end mark greater than all numbers closes the text. ``rank[i]`` is the
    place of suffix i in lexical order.
    """

    def __init__(self, text: list[int]):
        mark = max(text, default=-1) + 1
        self.text = text + [mark]
        self.wide = mark + 1
        self._grow()
        self._tour()

    def _grow(self) -> None:
        """Ukkonen's construction: one symbol after another, from the place where the last step ended."""
        text, wide = self.text, self.wide
        size = len(text)
        starts, ends, links = [0], [0], [0]
        children: dict[int, int] = {}  # node * wide + first symbol -> node
        node = edge = along = 0  # active node, position of the edge's first symbol, symbols along it
        waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            above = 0
            while waiting:
                if not along:
                    edge = at
                key = node * wide + text[edge]
                child = children.get(key)
                if child is None:
                    children[key] = len(starts)
                    starts.append(at)
                    ends.append(size)
                    links.append(0)
                    if above:
                        links[above] = node
                        above = 0
                else:
                    start = starts[child]
                    length = min(ends[child], at + 1) - start
                    if along >= length:
                        edge += length
                        along -= length
                        node = child
                        continue
                    if text[start + along] == symbol:
                        along += 1
                        if above:
                            links[above] = node
                        break
                    split = len(starts)
                    starts += [start, at]
                    ends += [start + along, size]
                    links += [0, 0]
                    children[key] = split
                    children[split * wide + symbol] = split + 1
                    starts[child] = start + along
                    children[split * wide + text[start + along]] = child
                    if above:
                        links[above] = split
                    above = split
                waiting -= 1
                if node:
                    node = links[node]
                elif along:
                    along -= 1
                    edge = at - waiting + 1
        self.starts, self.ends, self.children = starts, ends, children

    def _tour(self) -> None:
        """Walk around the tree, noting the depth of each leaf and of the branching node between two leaves."""
        size = len(self.text)
        keys = np.fromiter(self.children.keys(), np.int64, len(self.children))
        below = np.fromiter(self.children.values(), np.int64, len(self.children))[np.argsort(keys)]
        parents = np.sort(keys) // self.wide
        first = np.searchsorted(parents, np.arange(len(self.starts) + 1)).tolist()
        below = below.tolist()
        lengths = [end - start for start, end in zip(self.starts, self.ends)]
        depths = [0] * len(lengths)
        tour: list[int] = []
        ahead = [0]
        while ahead:
            node = ahead.pop()
            if node < 0:  # between two children of a node
                tour.append(depths[~node])
                continue
            low, high = first[node], first[node + 1]
            depth = depths[node]
            if low == high:
                tour.append(depth)
                continue
            for k in range(high - 1, low - 1, -1):
                child = below[k]
                depths[child] = depth + lengths[child]
                ahead.append(child)
                if k > low:
                    ahead.append(~node)
        self.depths = np.array(tour, np.int64)
        suffix = size - self.depths[::2]
        self.rank = np.empty(size, np.int64)
        self.rank[suffix] = np.arange(size)

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from positions a[i] and b[i] on; the positions of a pair differ."""
        low, high = 2 * np.minimum(self.rank[a], self.rank[b]), 2 * np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        minima, width = self.depths, 1
        for power in range(int(level.max(initial=0)) + 1):
            asked = np.flatnonzero(level == power)
            found[asked] = np.minimum(minima[low[asked]], minima[high[asked] - width])
            minima = np.minimum(minima[:-width], minima[width:])
            width *= 2
        return found


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each position the next one with a smaller rank, or the end."""
    found = [len(ranks)] * len(ranks)
    open_: list[int] = []
    for at, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] > rank:
            found[open_.pop()] = at
        open_.append(at)
    return np.array(found, np.int64)


def all_runs(text: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``text``, by start, then period.

    ``least_periods`` is 2 at least.
    """
    size = len(text)
    ahead, back = SuffixTree(text), SuffixTree(text[::-1])
    found = []
    for ranks in (ahead.rank, -ahead.rank):
        root_end = _next_smaller(ranks.tolist())[:size]
        start = np.arange(size)
        period = root_end - start
        fits = (root_end < size) & (period * least_periods <= size)
        start, period = start[fits], period[fits]
        if not len(start):
            continue
        after = ahead.agreement(start, start + period)
        # Position i of the text is position size - 1 - i of its reversal; before the first word nothing agrees.
        before = np.zeros(len(start), np.int64)
        inner = np.flatnonzero(start > 0)
        before[inner] = back.agreement(size - start[inner], size - start[inner] - period[inner])
        length = before + period + after
        good = length >= np.maximum(least_words, least_periods * period)
        found.append(np.stack([start - before, length, period], axis=1)[good])
    rows = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    rows = np.unique(rows[:, [0, 2, 1]], axis=0)
    return rows[:, [0, 2, 1]]


def dense_parts(words: list[bytes], least_periods: int = LEAST_PERIODS) -> list[tuple[int, int]]:
    """Stretches [a, b) of positions outside which no run can have its first words.

    All words of a run but those of its last period recur within the period.
    So they form a stretch in which no word recurs later than after a
    ``least_periods - 1``-th of its length. Cutting at words that do leaves
    shorter stretches, which are cut again.
    """
    size = len(words)
    hashes = np.fromiter(map(hash, words), np.int64, size)
    order = np.argsort(hashes, kind="stable")
    again = np.full(size, size + 1, np.int64)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    again[order[same]] = order[same + 1] - order[same]
    alive = np.flatnonzero(again * (least_periods - 1) <= size)
    for _ in range(_ROUNDS):
        if not len(alive):
            return []
        borders = np.flatnonzero(np.diff(alive) > 1) + 1
        lengths = np.diff(np.concatenate([[0], borders, [len(alive)]]))
        kept = again[alive] * (least_periods - 1) <= np.repeat(lengths, lengths)
        if kept.all():
            break
        alive = alive[kept]
    if not len(alive):
        return []
    borders = np.flatnonzero(np.diff(alive) > 1) + 1
    first, last = np.concatenate([[0], borders]), np.concatenate([borders, [len(alive)]]) - 1
    return list(zip(alive[first].tolist(), (alive[last] + 1).tolist()))


def runs(words: list[bytes], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of the runs among ``words``, by start, then period."""
    found = [np.empty((0, 3), np.int64)]
    for a, b in dense_parts(words, least_periods) if len(words) >= least_words else ():
        # One more word on each side shows where a run ends.
        low, high = max(0, a - 1), min(len(words), b + (b - a) // (least_periods - 1) + 1)
        if high - low < least_words:
            continue
        numbers: dict[bytes, int] = {}
        part = all_runs([numbers.setdefault(w, len(numbers)) for w in words[low:high]], least_words, least_periods)
        part[:, 0] += low
        found.append(part[(part[:, 0] >= a) & (part[:, 0] < b)])
    return np.concatenate(found)


def collapse(words: list[bytes], found: np.ndarray) -> list[bytes]:
    """``words`` with only the first period of every run."""
    if not len(found):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(
    spark: SparkSession, docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``docs``; only ``doc_id`` and ``text`` are read.

    ``runs`` is an array of (start, length, period), by start, then period, in
    words from 0; ``collapsed`` is the text with one period of every run,
    its words joined by single spaces. Words are parted by space and U+0009 to
    U+000D. Null, empty and blank texts have no runs and an empty collapsed
    text. Repeated rows stay; doc_id may be null. An empty table gives no rows.
    """
    ship_library(spark)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["start", "length", "period"]
        for batch in batches:
            texts, found = [], []
            for text in batch.column("text").to_pylist():
                words = (text or b"").split()
                own = runs(words, least_words, least_periods)
                found.append(own)
                texts.append(b" ".join(collapse(words, own)))
            rows = np.concatenate(found) if found else np.empty((0, 3), np.int64)
            ends = pa.array(np.concatenate([[0], np.cumsum([len(own) for own in found])]), pa.int32())
            spans = pa.StructArray.from_arrays([pa.array(rows[:, k], pa.int64()) for k in range(3)], names)
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(ends, spans), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(each, shape)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(found: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.expr(
        "array_max(transform(runs, r -> struct(r.length as length, -r.start as place, -r.period as back)))"
    )
    line = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.place")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.back")).alias("period"),
        F.expr("(1000 * longest.length) div -longest.back").alias("exponent_milli"),
        F.sha2(line, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
