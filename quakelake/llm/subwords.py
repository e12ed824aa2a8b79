"""Subword ids of whole texts and back, by a table over all prefixes of a word.

The vocabulary is of the merging kind: neighbouring pieces join while their
joined text is a piece, best piece first, leftmost first among equals. For
every prefix of a text only one piece can come last in its encoding. An
automaton finds all pieces that end at a position; the one that is compatible
with the last piece of what stands before it is stored. The pieces are then
read off backwards from the end, so no merging is ever carried out and the
time is linear in the text.

Two pieces are compatible if merging their joined text leaves the border
between them alone. That is tested by taking the later of the two apart, step
by step, and asking whether the halves at the border would have joined sooner.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quakelake.llm.storage import ship_library
from quakelake.sources.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"

# Chunks and pairs of pieces a worker remembers before it starts afresh.
REMEMBERED = 300_000

SPACE = "▁"  # stands for a space inside pieces
_CHUNK = re.compile(" *[^ ]+| +")
_NEVER = -1.0  # when a single character was formed
_OUTSIDE = (-1, 1)  # stands for a single character that is no piece


class Subwords(dict):
    """Chunk of text -> its ids as 32-bit integers; learns what it lacks.

    No piece holds a space after another character, so a text is encoded chunk
    by chunk, each with the spaces before it. A chunk that does not start with
    a space stands for a word with one space in front.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.byte_ids: dict[int, int] = {}
        self.ids: dict[str, int] = {}
        self.order: dict[str, float] = {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif model.is_unknown(i):
                self.unknown = i
            elif not model.is_control(i) and not model.is_unused(i):
                self.ids[piece], self.order[piece] = i, -model.get_score(i)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{path} has pieces that run across words")
        self.halves: dict[str, tuple[str, str]] = {}
        self.compatible: dict[int, bool] = {}
        self._take_apart()
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) == 1 or piece in self.halves:
                self.automaton.add_word(piece, (self.ids[piece], len(piece)))
        self.automaton.make_automaton()

    def _take_apart(self) -> None:
        """Find the two halves that each piece is merged from; a piece without any is never produced."""
        for piece in sorted((p for p in self.ids if len(p) > 1), key=lambda p: (self.order[p], len(p))):
            for cut in range(1, len(piece)):
                pair = piece[:cut], piece[cut:]
                if all(len(p) == 1 or p in self.halves for p in pair) and pair[0] in self.ids and pair[1] in self.ids:
                    if self.stay_apart(*pair, before=self.order[piece]):
                        self.halves[piece] = pair
                        break

    def stay_apart(self, left: str, right: str, before: float = float("inf")) -> bool:
        """Whether no merge crosses the border of two pieces sooner than ``before``."""
        formed = lambda piece: self.order[piece] if len(piece) > 1 else _NEVER
        equals_too = False
        while True:
            joined = self.order.get(left + right)
            if joined is not None and (joined < before or equals_too and joined == before):
                return False
            if len(left) == len(right) == 1:
                return True
            # Among equals the left merge comes first, so the right piece is the later one.
            if formed(left) > formed(right):
                before, equals_too, left = formed(left), False, self.halves[left][1]
            else:
                before, equals_too, right = formed(right), True, self.halves[right][0]

    def _fits(self, left: int, right: int) -> bool:
        if len(self.compatible) >= REMEMBERED:
            self.compatible.clear()
        found = self.compatible[left << 32 | right] = self.stay_apart(self.pieces[left], self.pieces[right])
        return found

    def __missing__(self, chunk: str) -> bytes:
        spelling = (chunk if chunk.startswith(" ") else " " + chunk).replace(" ", SPACE)
        # The last id and its length for every prefix. A character outside the vocabulary merges with nothing.
        last = [_OUTSIDE] * (len(spelling) + 1)
        known, none = self.compatible.get, _OUTSIDE
        for end, found in self.automaton.iter(spelling):
            if last[end + 1] is none:
                piece, length = found
                before = last[end + 1 - length]
                if before is not none:
                    fits = known(before[0] << 32 | piece)
                    if not (self._fits(before[0], piece) if fits is None else fits):
                        continue
                last[end + 1] = found
        backwards, end = array("i"), len(spelling)
        while end:
            piece, length = last[end]
            if piece >= 0:
                backwards.append(piece)
            else:
                spelled = reversed(spelling[end - 1].encode())
                backwards.extend([self.byte_ids[b] for b in spelled] if self.byte_ids else [self.unknown])
            end -= length
        found = backwards[::-1].tobytes()
        if len(chunk) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            chunks = _CHUNK.findall(" " + text)
        else:
            chunks = text.split(" ")
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=2)
def subwords(path: str) -> Subwords:
    """The worker's own instance for a vocabulary file."""
    return Subwords(path)


@lru_cache(maxsize=2)
def surfaces(path: str) -> pa.Array:
    """What every id of a vocabulary file adds to a text, in bytes."""
    model = SentencePieceProcessor(model_file=path)

    def surface(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        if model.is_unknown(i):
            return " ⁇ ".encode()
        return b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode()

    return pa.array([surface(i) for i in range(model.vocab_size())], pa.large_binary())


def joined(ids: pa.ListArray, surface: pa.Array) -> pa.Array:
    """The text of every list of ids, without the space that encoding puts in front."""
    starts = ids.offsets.to_numpy()
    parts = surface.take(ids.values.slice(starts[0], starts[-1] - starts[0]))
    # The parts lie one after another in memory, so a text is a slice of it.
    borders = np.frombuffer(parts.buffers()[1], np.int64)[starts - starts[0]].tolist()
    memory = memoryview(parts.buffers()[2] or b"")
    texts = [str(memory[a:b], "utf-8", "replace") for a, b in zip(borders, borders[1:])]
    return pa.array([text[1:] if text.startswith(" ") else text for text in texts], pa.string())


def _share(spark: SparkSession, vocabulary: str) -> str:
    ship_library(spark)
    spark.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def encode(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids array<int>) of every row of ``docs``; only ``doc_id`` and ``text`` are read.

    Null and empty texts have no ids. Repeated rows stay; doc_id may be null
    and of any type. An empty table gives no rows. ``vocabulary`` is the path
    of the model file; Spark sends it to the executors.
    """
    name = _share(spark, vocabulary)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = subwords(SparkFiles.get(name))
        for batch in batches:
            found = [known.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = pa.array([0, *accumulate(len(ids) // 4 for ids in found)], pa.int32())
            ids = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(found))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, ids)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, ids array<int>")


def decode(spark: SparkSession, encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with column ``text``, decoded from column ``ids``; null ids give an empty text."""
    name = _share(spark, vocabulary)
    columns = [c for c in encoded.columns if c != "text"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surface = surfaces(SparkFiles.get(name))
        for batch in batches:
            texts = joined(batch.column("ids"), surface)
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), texts], [*columns, "text"])

    chosen = encoded.select(*columns)
    return chosen.mapInArrow(each, chosen.withColumn("text", F.lit("")).schema)


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, for comparing tokenizer releases.

    ``vocabulary`` defaults to the subword file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    found = decode(spark, encode(spark, read_table(spark, root, "documents"), vocabulary), vocabulary)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
