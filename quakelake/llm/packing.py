"""Packing tokenized documents into training sequences, with swap-based local search.

Pieces of documents are dealt into groups of bounded size. In each group a
best-fit pass fills sequences; then, while the free space left would make up a
whole sequence, the emptiest one gives its pieces away: it moves them, or
exchanges one for a smaller one or for two smaller ones of another underfull
sequence. Every exchange raises the sum of squared fills, so it ends, and
sequences empty. What stays half empty in the groups is dealt again in the
next pass, together, as long as a pass fills a good part of what it was dealt.
"""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.storage import ship_library, stored
from quakelake.llm.tokens import word_ids
from quakelake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0

# Pieces in one group, and the fill up to which a sequence is dealt again.
GROUP_PIECES = 20_000
OPEN_BELOW = 7 / 8

# Dealing ends once a pass leaves more than this share of its pieces in half-empty sequences.
STALLED = 3 / 4


def token_pieces(
    spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """The token ids of every document and an end id, cut into pieces of ``capacity`` at most.

    Returns doc_id, piece (from 0), start, length and ids_crc32, the checksum
    of the piece's ids as little-endian unsigned 32-bit integers; ``with_ids``
    adds those bytes as column ``ids``. Null and empty texts have the end id
    only. ``tokenizer`` is the path of the tokenizer's file; Spark sends it to
    the executors.
    """
    ship_library(spark)
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())[: len(columns)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(SparkFiles.get(name))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = known.ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], columns)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions by sequence: the longest piece first, each where it leaves the least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has r free tokens
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(i)
        room -= lengths[i]
        with_room[room].append(chosen)
        rooms |= 1 << room
    return bins


def _exchange(length: int, held: list[tuple[int, int]], room: int) -> tuple[int, list[int]]:
    """The exchange that fills another sequence most: (tokens gained, positions it gives back).

    ``held`` has (length, position) of the other's pieces, sorted.
    """
    best: tuple[int, list[int]] = (length, []) if length <= room else (0, [])
    least = length - room  # what it must give back at least
    for k, (size, i) in enumerate(held):
        if least <= size < length and length - size > best[0]:
            best = (length - size, [i])
        partner = bisect_right(held, (least - size, -1), lo=k + 1)
        if partner < len(held) and length - size - held[partner][0] > best[0]:
            best = (length - size - held[partner][0], [i, held[partner][1]])
    return best


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Exchange pieces among underfull sequences until none can be emptied."""
    fill = [sum(lengths[i] for i in one) for one in bins]
    underfull = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=fill.__getitem__)
    free = sum(capacity - fill[b] for b in underfull)
    for source in list(underfull):
        if free < capacity:
            break
        others = [b for b in underfull if b != source and fill[b]]
        moved = True
        while fill[source] and moved:
            moved = False
            for i in sorted(bins[source], key=lambda i: -lengths[i]):
                best, target = (0, []), -1
                for b in others:
                    if fill[source] <= fill[b] < capacity:
                        held = sorted((lengths[j], j) for j in bins[b])
                        found = _exchange(lengths[i], held, capacity - fill[b])
                        if found[0] > best[0]:
                            best, target = found, b
                if target < 0:
                    continue
                gained, back = best
                bins[source] = [j for j in bins[source] if j != i] + back
                bins[target] = [j for j in bins[target] if j not in back] + [i]
                fill[source] -= gained
                fill[target] += gained
                moved = True
                break
        if not fill[source]:
            free -= capacity
    return [one for one in bins if one]


def _filler(names: list[str], capacity: int, turn: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one group of pieces; unless the turn is the last, half-empty sequences are marked ``again``."""

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].tolist()
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        first = (turn << 56) + (int(rows["dealt"].iloc[0]) << 24)
        order, sequence, offset, again = [], [], [], []
        for number, one in enumerate(bins):
            at = 0
            for i in one:
                order.append(i)
                sequence.append(first + number)
                offset.append(at)
                at += lengths[i]
            again += [not last and at < OPEN_BELOW * capacity] * len(one)
        return rows.iloc[order][names].assign(sequence_id=sequence, offset=offset, again=again)

    return fill


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences of ``capacity`` tokens as found.

    ``pieces`` has doc_id, piece and length, from 1 to ``capacity``; all its
    columns are kept. Offsets in a sequence start at 0 without gaps. An empty
    table gives no rows.
    """
    ship_library(spark)
    names = pieces.columns
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    waiting, done, turn, before = stored(spark, pieces, "packing"), [], 0, math.inf
    while True:
        count = waiting.count()
        groups = max(1, -(-count // GROUP_PIECES))
        last = groups == 1 or count > STALLED * before
        dealt = waiting.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)))
        fill = _filler(names, capacity, turn, last)
        filled = dealt.groupBy("dealt").applyInPandas(fill, f"{shape}, sequence_id long, offset long, again boolean")
        filled = stored(spark, filled, "packing")
        done.append(filled.where("not again").drop("again"))
        if last:
            break
        waiting, turn, before = filled.where("again").select(names), turn + 1, count
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionByName(more)
    return packed


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences.

    ``tokenizer`` defaults to the word-level file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(spark, token_pieces(spark, read_table(spark, root, "documents"), tokenizer))
