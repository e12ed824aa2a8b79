"""A hierarchical Pitman-Yor language model over words.

Every context is a restaurant whose customers are the words that followed it.
A customer sits at a table that serves its word or opens a new one, and every
new table sends a customer to the parent restaurant. Contexts form three
levels: the previous word; the last byte of the previous word, shared by all
words that end alike; and the root, shared by all. The start of a text stands
beside the last bytes. Below the root every known word is as likely as one
more event that stands for all unknown words.

Seats are sampled by Gibbs: all customers of one word leave one restaurant and
take seats again, given everyone else. Pairs of words are dealt out to blocks,
a word in one middle restaurant to one block, with all contexts below it.
Blocks are sampled in parallel. What they share, the totals of every word and
of every restaurant, is added up after each sweep. A customer who is alone with
its word after a context always has one table. Probabilities use the seats
averaged over the last passes, and so add up to one.

Words get numbers first, and rows hold many of these as packed arrays, so that
a pair takes a few bytes. A number tells the restaurant of the word's last byte.
Blocks remember which texts met their pairs, so that scores need no second look
at the texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.storage import StoredTable, ship_library
from quakelake.sources.tables import read_table

# Discount and strength of each level, the root first.
DISCOUNTS = (0.6, 0.75, 0.8)
STRENGTHS = (10.0, 5.0, 5.0)
# Sweeps that renew the totals, and passes over each word in a sweep; the later half is averaged.
SWEEPS = 2
PASSES = 6

# The end of a text is a token without letters, which no word can be. As a context it stands for the start of the next.
END = b""
# Restaurants of the middle level: 0 to 255 are last bytes, then comes the start of a text.
START = 256
_MIDDLES = 257
# Tokens a task holds as numbers before it hands them on.
_HELD = 1_000_000
# Bytes of text, or so, that are split at once.
_SLICE = 1_000_000
# Characters of text for which there is one block of pairs.
_BLOCK = 8_000_000


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, with A-Z in lower case, and its end."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    found.append(END)
    return found


def _middle() -> Column:
    """The middle restaurant above ``context``."""
    last = F.conv(F.hex(F.substring("context", -1, 1)), 16, 10).cast("int")
    return F.when(F.length("context") == 0, START).otherwise(last)


@dataclass
class Totals:
    """Customers and tables of every middle restaurant, and of the root; all tokens and distinct words learnt."""

    customers: np.ndarray
    tables: np.ndarray
    root_customers: float
    root_tables: float
    tokens: int
    known: int

    def backoff(self) -> np.ndarray:
        """What each middle restaurant leaves to the root."""
        return (STRENGTHS[1] + DISCOUNTS[1] * self.tables) / (STRENGTHS[1] + self.customers)

    def new_word(self) -> float:
        """Weight of a new table for one word at the root."""
        return (STRENGTHS[0] + DISCOUNTS[0] * self.root_tables) / (self.known + 1)

    def at_root(self, taken: np.ndarray | float) -> np.ndarray | float:
        """Probability at the root of words whose customers there, less the discount of their tables, are ``taken``."""
        return (taken + self.new_word()) / (STRENGTHS[0] + self.root_customers)


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, integers in the narrowest type that holds them all. Bytes of the same weight stand together."""
    if values.dtype.kind in "iu":
        values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return values.dtype.char.encode() + len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_buffer()
    kind, length = np.dtype(chr(data[0])), int.from_bytes(data[1:9].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(data[9:], length * kind.itemsize, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, length).T).view(kind).ravel()


def _packed(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(map(pack, parts), pa.binary())


def _all(rows: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([unpack(part) for part in rows.column(name)])


def _numbers(row: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """All packed columns of one row."""
    return {name: unpack(row.column(name)[0]) for name in row.schema.names if row.schema.field(name).type == pa.binary()}


def _lists(values: pa.Array, lengths: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), values)


def _each(rows: DataFrame, kind: str, work: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """The rows that ``work`` makes of every single row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(work(batch.slice(number, 1)))

    return rows.mapInArrow(run, kind)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and the place of each value among them. Hashing beats sorting where values recur."""
    coded = pa.array(values).dictionary_encode()
    found = coded.dictionary.to_numpy()
    order = np.argsort(found)
    return found[order], _ranks(order)[coded.indices.to_numpy()]


def _ranks(order: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


def split_words(texts: pa.Array) -> pa.ListArray:
    """What ``tokens`` finds in each text, without the ends."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    # A text without words is split into one empty word.
    words, lengths = lists.flatten(), lists.value_lengths().to_numpy()
    full = pc.greater(pc.binary_length(words), 0)
    return _lists(words.filter(full), lengths - np.bincount(np.repeat(np.arange(len(texts)), lengths), ~full.to_numpy(False), len(texts)).astype(np.int64))


def split_texts(docs: DataFrame) -> DataFrame:
    """Texts in rows of a million tokens or so, with their distinct words, to which ``tokens`` point."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in itertools.chain.from_iterable(map(_slices, batches)):
            rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("learnt"), split_words(batch.column("text"))], ["doc_id", "learnt", "words"])
            upto = np.cumsum(rows.column("words").value_lengths().to_numpy().astype(np.int64) + 1)
            start = before = 0
            while start < len(upto):
                stop = min(len(upto), 1 + int(np.searchsorted(upto, _HELD - size + before, side="right")))
                held.append(rows.slice(start, stop - start))
                size, start, before = size + int(upto[stop - 1]) - before, stop, int(upto[stop - 1])
                if size > _HELD:
                    yield _row(pa.Table.from_batches(held).combine_chunks())
                    held, size = [], 0
        if held:
            yield _row(pa.Table.from_batches(held).combine_chunks())

    def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Splitting takes many times the room of a text, so it is done for some at a time."""
        step = 1 + batch.num_rows * _SLICE // max(1, batch.nbytes)
        return (batch.slice(start, step) for start in range(0, batch.num_rows, step))

    def _row(rows: pa.Table) -> pa.RecordBatch:
        lists, learnt = rows.column("words").combine_chunks(), rows.column("learnt").to_numpy().astype(np.int64)
        coded, lengths = lists.flatten().dictionary_encode(), lists.value_lengths().to_numpy().astype(np.int64)
        names = pa.concat_arrays([pa.array([END], pa.binary()), coded.dictionary.cast(pa.binary())])
        # The end of a text is word 0.
        found, lengths = np.insert(coded.indices.to_numpy().astype(np.int64) + 1, np.cumsum(lengths), 0), lengths + 1
        n = np.bincount(found, np.repeat(learnt, lengths), len(names)).astype(np.int64)
        columns = {"ids": _lists(rows.column("doc_id").combine_chunks(), [len(rows)]), "words": _lists(names, [len(names)])}
        numbers = {"n": n, "learnt": learnt, "lengths": lengths, "tokens": found}
        return pa.RecordBatch.from_pydict(columns | {name: _packed([values]) for name, values in numbers.items()})

    kind = "ids array<long>, words array<binary>, n binary, learnt binary, lengths binary, tokens binary"
    return docs.mapInArrow(work, kind).withColumn("part", F.monotonically_increasing_id())


def number_words(parts: DataFrame, slots: int) -> DataFrame:
    """Numbers for all words. Each of the slots numbers its own, the frequent ones first.

    A slot has a row with its ``words`` and their numbers, and one for every
    part with the numbers of that part's words in this slot, in turn, and with
    ``n``, how often each was learnt in all parts.
    """

    def send(row: pa.RecordBatch) -> dict:
        words, n = row.column("words")[0].values, unpack(row.column("n")[0])
        met, order, lengths = _by_slot(_slots(words, slots))
        columns = {"slot": pa.array(met.astype(np.int32)), "part": pa.array(np.full(len(met), row.column("part")[0].as_py()))}
        return columns | {"words": _lists(words.take(pa.array(order)), lengths), "n": _packed(np.split(n[order], np.cumsum(lengths)[:-1]))}

    def number(rows: pa.Table) -> pa.Table:
        slot, lists = rows.column("slot")[0].as_py(), rows.column("words").combine_chunks()
        coded = lists.flatten().dictionary_encode()
        words, among = coded.dictionary, coded.indices.to_numpy()
        n = np.bincount(among, _all(rows, "n"), len(words)).astype(np.int64)
        order = np.argsort(-n, kind="stable")
        middles = np.fromiter((word[-1] if word else START for word in words.to_numpy(zero_copy_only=False)), np.int64, len(words))
        numbers = (_ranks(order) * slots + slot) * _MIDDLES + middles
        parts, counts = (np.split(values[among], np.cumsum(lists.value_lengths().to_numpy())[:-1]) for values in (numbers, n))
        columns = {"slot": pa.array(np.full(len(parts) + 1, slot, np.int32)), "part": pa.array([None, *rows.column("part").to_pylist()], pa.int64())}
        lengths = np.append(len(words), np.zeros(len(parts)))
        return pa.table(columns | {"words": _lists(words, lengths), "numbers": _packed([numbers, *parts]), "n": _packed([n[:0], *counts])})

    sent = _each(parts.select("part", "words", "n"), "slot int, part long, words array<binary>, n binary", send)
    return sent.groupBy("slot").applyInArrow(number, "slot int, part long, words array<binary>, numbers binary, n binary")


def _slots(words: pa.Array, slots: int) -> np.ndarray:
    return np.fromiter(map(crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)) % slots


def _by_slot(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slots met, the order of elements by slot, and how many each slot has."""
    lengths = np.bincount(slots)
    met = np.flatnonzero(lengths)
    return met, np.argsort(slots, kind="stable"), lengths[met]


def numbered_texts(parts: DataFrame, numbers: DataFrame, slots: int) -> DataFrame:
    """Texts whose ``tokens`` point to the numbers of their part's words, which are in order.

    ``known`` is how many tokens of a text were learnt, and ``logs`` the sum of log10(n + 1) over its tokens.
    """

    def work(part: pa.Table, answers: pa.Table) -> pa.Table:
        words, answers = part.column("words")[0].values, answers.sort_by("slot")
        order = _by_slot(_slots(words, slots))[1]
        number_of, n = np.empty((2, len(words)), np.int64)
        number_of[order], n[order] = _all(answers, "numbers"), _all(answers, "n")
        found, lengths = unpack(part.column("tokens")[0]), unpack(part.column("lengths")[0]).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        known, logs = (np.add.reduceat(values[found], starts) for values in ((n > 0).astype(np.int64), np.log10(n + 1.0)))
        order = np.argsort(number_of)
        numbers = {"words": number_of[order], "tokens": _ranks(order)[found], "known": known, "logs": logs}
        kept = {name: part.column(name) for name in ("part", "ids", "learnt", "lengths")}
        return pa.table(kept | {name: _packed([values]) for name, values in numbers.items()})

    answers = numbers.where("part is not null").select("part", "slot", "numbers", "n")
    kind = "part long, ids array<long>, learnt binary, lengths binary, words binary, tokens binary, known binary, logs binary"
    return parts.drop("n").groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(work, kind)


def word_pairs(texts: DataFrame, blocks: int) -> DataFrame:
    """Words with the word before them, in a row for each block and part of the texts.

    ``n`` is how often a pair was learnt and ``times`` how often it occurs. ``text`` tells which of the part's texts
    each occurrence is from, pair by pair.
    """

    def work(row: pa.RecordBatch) -> dict:
        part = _numbers(row)
        words, word = (part[name].astype(np.int64) for name in ("words", "tokens"))
        size, context = len(words), np.append(np.flatnonzero(words % _MIDDLES == START), word[:-1])
        # A middle restaurant is spread over a quarter of the blocks, so that a context is met in few of them.
        block = ((words // _MIDDLES % max(1, blocks // 4))[word] + (7919 * (words % _MIDDLES))[context]) % blocks
        keys = (block * size + word) * size + context
        order = np.argsort(keys)
        keys, text = keys[order], np.repeat(np.arange(len(part["lengths"])), part["lengths"])[order]
        starts = _starts(keys)
        pairs, ends = keys[starts], np.append(starts, len(keys))
        block, word, context = pairs // size // size, words[pairs // size % size], words[pairs % size]
        edges = _starts(block)
        found = {"word": word, "context": context, "n": np.add.reduceat(part["learnt"].astype(np.int64)[text], starts), "times": np.diff(ends)}
        columns = {"block": pa.array(block[edges].astype(np.int32)), "part": pa.array(np.full(len(edges), row.column("part")[0].as_py()))}
        columns |= {name: _packed(np.split(values, edges[1:])) for name, values in found.items()}
        return columns | {"text": _packed(np.split(text, ends[edges[1:]]))}

    kind = "block int, part long, word binary, context binary, n binary, times binary, text binary"
    return _each(texts.select("part", "learnt", "lengths", "words", "tokens"), kind, work)


def take_seats(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken when ``customers`` of one dish sit down in turn.

    ``pull`` is the weight of a new table. From the eighth customer on they
    come in parties of an eighth of those seated, whose chances are set as the
    party arrives; this keeps the work logarithmic in the number of customers.
    """
    tables = (customers > 0).astype(float)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        party = max(1, seated // 8)
        free = pull[active]
        chance = free / np.maximum(seated - discount * tables[active] + free, 1e-12)
        coming = np.minimum(party, customers[active] - seated).astype(np.int64)
        tables[active] += rng.binomial(coming, np.minimum(chance, 1.0))
        seated += party
        active = active[customers[active] > seated]
    return tables


def sample_places(
    direct: np.ndarray, middle: np.ndarray, above: np.ndarray, place: np.ndarray, times: np.ndarray, tables: np.ndarray, totals: Totals, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gibbs passes over some places, each being a word in a middle restaurant.

    ``direct`` customers come to a place whatever the seats below, and ``above``
    is its word's probability at the root. Below it, a word is repeated
    ``times`` in a context of place number ``place`` that has ``tables``.
    Returns the average tables of each word below, and the average customers
    and tables of each place.
    """
    rng = np.random.default_rng(seed)
    (_, d1, d2), (_, s1, s2) = DISCOUNTS, STRENGTHS
    weight1, weight2 = s1 + d1 * totals.tables[middle], s2 + d2 * tables
    p1, sums = above, [0.0] * 3
    for turn in range(PASSES):
        seats = take_seats(times, weight2 * p1[place], d2, rng)
        customers = direct + np.bincount(place, seats, len(direct))
        shared = take_seats(customers, weight1 * above, d1, rng)
        p1 = (customers - d1 * shared + weight1 * above) / (s1 + totals.customers[middle])
        if turn >= PASSES // 2:
            sums = [a + b / (PASSES - PASSES // 2) for a, b in zip(sums, (seats, customers, shared))]
    return tuple(sums)


@dataclass
class Block:
    """Pairs of words with their seats, sorted. ``word`` and ``context`` point to numbers in ``words`` and ``contexts``.

    ``places`` are the block's words in its middle restaurants. Pairs that are
    only expected have n = 0, and neither customers nor tables.
    """

    number: int
    words: np.ndarray
    contexts: np.ndarray
    word: np.ndarray
    context: np.ndarray
    n: np.ndarray
    seats: np.ndarray | None = None
    customers: np.ndarray | None = None
    shared: np.ndarray | None = None

    PARTS = ("words", "contexts", "word", "context", "n", "seats", "customers", "shared")
    KIND = f"block int, {', '.join(f'{name} binary' for name in PARTS)}, middles array<struct<customers: double, tables: double>>"

    def __post_init__(self) -> None:
        self.words, self.contexts, self.word = (values.astype(np.int64) for values in (self.words, self.contexts, self.word))
        places, self.place = np.unique(self.word * _MIDDLES + (self.contexts % _MIDDLES)[self.context], return_inverse=True)
        self.place_word, self.place_middle = places // _MIDDLES, places % _MIDDLES
        # Whoever starts a text sits in a middle restaurant at once.
        self.below = (self.contexts % _MIDDLES != START)[self.context]

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> Block:
        return cls(row.column("block")[0].as_py(), **_numbers(row))

    def row(self) -> pa.Table:
        totals = [pa.array(np.bincount(self.place_middle, values, _MIDDLES)) for values in (self.customers, self.shared)]
        middles = _lists(pa.StructArray.from_arrays(totals, ["customers", "tables"]), [_MIDDLES])
        numbers = {name: _packed([getattr(self, name)]) for name in self.PARTS}
        return pa.table({"block": pa.array([self.number], pa.int32()), **numbers, "middles": middles})

    def seat(self, words: Known, contexts: Known, totals: Totals, seed: int) -> None:
        """One sweep: new seats, given the totals of all blocks."""
        # Seats must be sampled for a word met more than once after the same word.
        again = self.below & (self.n > 1)
        direct = np.bincount(self.place[~again], self.n[~again], len(self.place_word))
        above, tables = totals.at_root(words.taken)[self.place_word], contexts.tables[self.context[again]]
        times = self.n[again].astype(float)
        found = sample_places(direct, self.place_middle, above, self.place[again], times, tables, totals, seed)
        self.seats[again], self.customers, self.shared = found


@dataclass
class Known:
    """What all blocks together know of some words.

    ``n`` is how often each was met, ``taken`` its customers at the root less the discount of their tables, and
    ``tables`` those of its own restaurant.
    """

    n: np.ndarray
    taken: np.ndarray
    tables: np.ndarray


@dataclass
class Met:
    """Where the texts met the pairs of one block, part by part.

    A part met ``sizes`` different pairs, each so many ``times``. ``gaps`` lead from one to the next in the
    block's order, and ``text`` tells which of the part's texts each occurrence is from.
    """

    parts: np.ndarray
    sizes: np.ndarray
    gaps: np.ndarray
    times: np.ndarray
    text: np.ndarray

    PACKED = ("sizes", "gaps", "times", "text")
    KIND = f"parts array<long>, {', '.join(f'{name} binary' for name in PACKED)}"

    @classmethod
    def read(cls, row: pa.Table) -> Met:
        return cls(row.column("parts")[0].values.to_numpy(), *(unpack(row.column(name)[0]) for name in cls.PACKED))

    @classmethod
    def at(cls, rows: pa.Table, place: np.ndarray) -> Met:
        """From a block's rows of pairs, and the place of each pair in the block's order."""
        times = [unpack(part) for part in rows.column("times")]
        sizes = np.array([len(part) for part in times])
        gaps, firsts = np.diff(place, prepend=place[:1]), np.cumsum(sizes) - sizes
        gaps[firsts] = place[firsts]
        return cls(rows.column("part").to_numpy(), sizes, gaps, np.concatenate(times), _all(rows, "text"))

    def row(self) -> dict[str, pa.Array]:
        return {"parts": _lists(pa.array(self.parts), [len(self.parts)])} | {name: _packed([getattr(self, name)]) for name in self.PACKED}

    def sums(self, values: np.ndarray) -> pa.Table:
        """A row for each part: ``values`` of the pairs, summed for every text that met any; ``texts`` are gaps again."""
        texts, sums, pair, place = [], [], 0, 0
        for size in self.sizes.tolist():
            times = self.times[pair : pair + size]
            found = np.repeat(values[np.cumsum(self.gaps[pair : pair + size], dtype=np.int64)], times)
            total = np.bincount(self.text[place : place + len(found)], found)
            met = np.flatnonzero(total)
            texts.append(np.diff(met, prepend=0))
            sums.append(total[met])
            pair, place = pair + size, place + len(found)
        return pa.table({"part": pa.array(self.parts), "texts": _packed(texts), "score": _packed(sums)})


def first_seats(rows: pa.Table) -> pa.Table:
    """A block from all its rows of pairs: every word has one table in each restaurant. Its texts are in the same row."""
    (words, word), (contexts, context) = (_distinct(_all(rows, name)) for name in ("word", "context"))
    keys = word * len(contexts) + context
    del word, context
    order = np.argsort(keys)
    keys = keys[order]
    starts = _starts(keys)
    pairs, n = keys[starts], np.add.reduceat(_all(rows, "n").astype(np.int64)[order], starts)
    place = np.empty(len(order), np.int32)
    place[order] = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(np.append(starts, len(keys))))
    # A block's rows are large, so what is not needed any more goes at once.
    del keys, order, starts
    met = Met.at(rows, place).row()
    del place
    block = Block(rows.column("block")[0].as_py(), words, contexts, pairs // len(contexts), pairs % len(contexts), n)
    block.seats = (block.below & (n > 0)).astype(np.float32)
    block.customers = np.bincount(block.place, n > 0, len(block.place_word))
    block.shared = np.minimum(block.customers, 1.0)
    table = block.row()
    for name, column in met.items():
        table = table.append_column(name, column)
    return table


def add_up(spark: SparkSession, seated: DataFrame, slots: int, before: Totals | None) -> tuple[StoredTable, Totals]:
    """What all blocks know of each word, told to every block that has it, and the totals of the restaurants."""

    def tell(row: pa.RecordBatch) -> dict:
        block = Block.read(row)
        names, size, rest = np.append(block.words, block.contexts) // _MIDDLES, len(block.words), np.zeros(len(block.contexts))
        n, customers = np.bincount(block.word, block.n, size).astype(np.int64), np.bincount(block.place_word, block.shared, size)
        tables = np.bincount(block.context, block.seats, len(rest))
        told = {"names": names // slots, "n": np.append(n, rest.astype(np.int64)), "customers": np.append(customers, rest)}
        told["tables"] = np.append(np.zeros(size), tables)
        met, order, lengths = _by_slot(names % slots)
        columns = {"slot": pa.array(met.astype(np.int32)), "block": pa.array(np.full(len(met), block.number, np.int32))}
        return columns | {name: _packed(np.split(values[order], np.cumsum(lengths)[:-1])) for name, values in told.items()}

    def answer(rows: pa.Table) -> pa.Table:
        parts = [unpack(part) for part in rows.column("names")]
        names = np.concatenate(parts).astype(np.int64)
        n, customers, tables = (np.bincount(names, _all(rows, name)) for name in ("n", "customers", "tables"))
        shared = np.minimum(customers, 1.0)
        if before:
            rng, pull = np.random.default_rng(rows.column("slot")[0].as_py()), np.full(len(customers), before.new_word())
            shared = sum(take_seats(np.rint(customers), pull, DISCOUNTS[0], rng) for _ in range(PASSES)) / PASSES
        known = {"n": n.astype(np.int64), "taken": customers - DISCOUNTS[0] * shared, "tables": tables}
        ends = np.cumsum([len(part) for part in parts])[:-1]
        columns = {name: _packed(np.split(values[names], ends)) for name, values in known.items()}
        # The slot's own sums stand in its first row only.
        sums = {"all_n": n.sum(), "known": np.count_nonzero(n), "root_customers": customers.sum(), "root_tables": shared.sum()}
        sums = {name: pa.array(np.append(float(value), np.zeros(len(rows) - 1))) for name, value in sums.items()}
        return pa.table({"slot": rows.column("slot"), "block": rows.column("block"), **columns, **sums})

    told = _each(seated, "slot int, block int, names binary, n binary, customers binary, tables binary", tell)
    kind = "slot int, block int, n binary, taken binary, tables binary, all_n double, known double, root_customers double, root_tables double"
    answers = StoredTable(spark, told.groupBy("slot").applyInArrow(answer, kind), "pitman-yor")
    sums = answers.rows.agg(*[F.coalesce(F.sum(name), F.lit(0.0)) for name in ("root_customers", "root_tables", "all_n", "known")]).first()
    middles = seated.select(F.posexplode("middles").alias("middle", "has")).groupBy("middle")
    found = middles.agg(F.sum("has.customers").alias("customers"), F.sum("has.tables").alias("tables")).toPandas()
    customers, tables = np.zeros((2, _MIDDLES))
    customers[found["middle"]], tables[found["middle"]] = found["customers"], found["tables"]
    return answers, Totals(customers, tables, sums[0], sums[1], int(sums[2]), int(sums[3]))


def _with_answers(seated: DataFrame, answers: DataFrame, slots: int, work: Callable[..., pa.Table], kind: str, met: DataFrame | None = None) -> DataFrame:
    """``work`` on every block, given what all blocks know of its words and of its contexts, and its row of ``met`` if there is one."""

    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        told = found.column("slot").is_valid()
        block, known, columns = Block.read(rows), found.filter(told).sort_by("slot"), []
        order, size = _by_slot(np.append(block.words, block.contexts) // _MIDDLES % slots)[1], len(block.words)
        for name in ("n", "taken", "tables"):
            values = _all(known, name)
            columns.append(np.empty_like(values))
            columns[-1][order] = values
        rest = [found.filter(pc.invert(told))] if more else []
        return work(block, Known(*(values[:size] for values in columns)), Known(*(values[size:] for values in columns)), *rest)

    answers, more = answers.select("block", "slot", "n", "taken", "tables"), met is not None
    if more:
        answers = answers.unionByName(met, allowMissingColumns=True)
    return seated.drop("middles").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, kind)


def seat(seated: DataFrame, answers: DataFrame, slots: int, totals: Totals, sweep: int) -> DataFrame:
    """One sweep over all blocks."""

    def sample(block: Block, words: Known, contexts: Known) -> pa.Table:
        block.seat(words, contexts, totals, seed=block.number * SWEEPS + sweep)
        return block.row()

    return _with_answers(seated, answers, slots, sample, Block.KIND)


_JUDGED = ("words", "contexts", "word", "context", "own", "likely", "word_n", "root", "context_n", "context_tables")


def judge(block: Block, words: Known, contexts: Known, totals: Totals) -> dict[str, np.ndarray]:
    """Probabilities of a block's words at the root and in the middle restaurants, and what its pairs add."""
    root, middle = totals.at_root(words.taken), block.place_middle
    likely = (block.customers - DISCOUNTS[1] * block.shared) / (STRENGTHS[1] + totals.customers[middle]) + totals.backoff()[middle] * root[block.place_word]
    own = np.where(block.below, block.n - DISCOUNTS[2] * block.seats, 0).astype(np.float32)
    # The start of a text has no restaurant of its own.
    inner = block.contexts % _MIDDLES != START
    found = (block.words, block.contexts, block.word, block.context, own, likely, words.n, root, contexts.n * inner, contexts.tables * inner)
    return dict(zip(_JUDGED, found))


class Judged:
    """One block with all that the scores of its pairs need."""

    def __init__(self, numbers: dict[str, np.ndarray]):
        self.__dict__.update(numbers)
        self.word, self.words = self.word.astype(np.int64), self.words.astype(np.int64)
        places, self.place = np.unique(self.word * _MIDDLES + (self.contexts % _MIDDLES)[self.context], return_inverse=True)
        self.place_word, self.place_middle = places // _MIDDLES, places % _MIDDLES

    def scores(self) -> np.ndarray:
        """The log10 probability of each pair's word after its context."""
        d, s = DISCOUNTS[2], STRENGTHS[2]
        # A context without customers leaves all to the middle restaurant.
        likely = self.own + (s + d * self.context_tables)[self.context] * self.likely[self.place]
        return np.log10(likely / (s + self.context_n.astype(float))[self.context])

    def alone(self, room: float) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair's word is known, and its log10 probability whatever the context."""
        return (self.word_n > 0)[self.word], np.log10((self.word_n + 1.0) / room)[self.word]


@dataclass
class PitmanYor:
    """A trained model: stored tables of word numbers, of blocks of pairs with what all blocks know of their words, and
    of the texts and the pairs they met; the rest is small.

    ``words``, ``contexts`` and ``pairs`` show it row by row, with words as they are spelled.
    """

    spark: SparkSession
    numbers: DataFrame
    seated: DataFrame
    answers: DataFrame
    texts: DataFrame
    met: DataFrame
    blocks: int
    totals: Totals

    @cached_property
    def judged(self) -> DataFrame:
        """Blocks with all that the scores of their pairs need, stored when first asked for."""
        totals = self.totals

        def work(block: Block, words: Known, contexts: Known) -> pa.Table:
            found = judge(block, words, contexts, totals)
            return pa.table({"block": pa.array([block.number], pa.int32())} | {name: _packed([values]) for name, values in found.items()})

        kind = f"block int, {', '.join(f'{name} binary' for name in _JUDGED)}"
        return StoredTable(self.spark, _with_answers(self.seated, self.answers, self.blocks, work, kind), "pitman-yor").rows

    @property
    def train_tokens(self) -> int:
        return self.totals.tokens

    @property
    def known_words(self) -> int:
        return self.totals.known

    @property
    def room(self) -> float:
        """The sum of all words' counts with one added to each, and to that of unknown words."""
        return float(self.train_tokens + self.known_words + 1)

    def _spelled(self, rows: DataFrame, *names: str) -> DataFrame:
        """``rows`` with words in place of their numbers."""

        def work(row: pa.RecordBatch) -> dict:
            return {"number": pa.array(unpack(row.column("numbers")[0]).astype(np.int64)), "spelled": row.column("words")[0].values}

        spelled = _each(self.numbers, "number long, spelled binary", work)
        for name in names:
            rows = rows.withColumnRenamed(name, "number").join(spelled, "number").drop("number").withColumnRenamed("spelled", name)
        return rows

    @property
    def words(self) -> DataFrame:
        """(word, n, root, middles, likely): a word's probability at the root and in the middle restaurants it was in."""

        def work(row: pa.RecordBatch) -> dict:
            block = Judged(_numbers(row))
            word = block.place_word
            found = {"word": block.words[word], "n": block.word_n[word].astype(np.int64), "root": block.root[word]}
            return {name: pa.array(values) for name, values in (found | {"middle": block.place_middle.astype(np.int32), "likely": block.likely}).items()}

        rows = _each(self.judged, "word long, n long, root double, middle int, likely double", work).where("n > 0")
        here = F.collect_list(F.struct("middle", "likely")).alias("here")
        rows = rows.groupBy("word").agg(F.first("n").alias("n"), F.first("root").alias("root"), here)
        return self._spelled(rows, "word").selectExpr("word", "n", "root", "here.middle as middles", "here.likely as likely")

    @property
    def contexts(self) -> DataFrame:
        """(context, all_customers, all_tables), the totals of every previous word's restaurant."""

        def work(row: pa.RecordBatch) -> dict:
            block = _numbers(row)
            found = block["contexts"].astype(np.int64), block["context_n"].astype(np.int64), block["context_tables"]
            return dict(zip(("context", "all_customers", "all_tables"), map(pa.array, found)))

        rows = _each(self.judged, "context long, all_customers long, all_tables double", work)
        return self._spelled(rows.where("all_customers > 0").dropDuplicates(["context"]), "context")

    @property
    def pairs(self) -> DataFrame:
        """(word, context, known, base, score), log10 probabilities of every pair that was learnt or expected."""
        room = self.room

        def work(row: pa.RecordBatch) -> dict:
            block = Judged(_numbers(row))
            found = block.words[block.word], block.contexts.astype(np.int64)[block.context], *block.alone(room), block.scores()
            return dict(zip(("word", "context", "known", "base", "score"), map(pa.array, found)))

        return self._spelled(_each(self.judged, "word long, context long, known boolean, base double, score double", work), "word", "context")

    def scores(self, asked: DataFrame) -> DataFrame:
        """``asked`` with known, base and score: the log10 probabilities of ``word`` alone and after ``context``."""
        pairs = self.pairs
        met, new = asked.join(pairs, ["word", "context"]), asked.join(pairs, ["word", "context"], "left_anti")
        backoff, d, s = F.lit(self.totals.backoff().tolist()), DISCOUNTS[2], STRENGTHS[2]
        place = F.nullif(F.array_position("middles", _middle()), F.lit(0)).cast("int")
        root = F.coalesce("root", F.lit(float(self.totals.at_root(0.0))))
        up = F.coalesce(F.try_element_at("likely", place), F.element_at(backoff, _middle() + 1) * root)
        customers, tables = (F.coalesce(name, F.lit(0.0)) for name in ("all_customers", "all_tables"))
        base = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(self.room))
        score = F.log10((s + d * tables) * up / (s + customers))
        joined = new.join(self.words, "word", "left").join(self.contexts, "context", "left")
        return met.unionByName(joined.select(*new.columns, F.col("n").isNotNull().alias("known"), base.alias("base"), score.alias("score")))

    def block_sums(self) -> DataFrame:
        """What each block adds to the scores of the texts, in a row for each part of them however many texts it has."""
        totals = self.totals

        def add(block: Block, words: Known, contexts: Known, met: pa.Table) -> pa.Table:
            return Met.read(met).sums(Judged(judge(block, words, contexts, totals)).scores())

        return _with_answers(self.seated, self.answers, self.blocks, add, "part long, texts binary, score binary", self.met)

    def text_scores(self) -> DataFrame:
        """The columns of ``score`` for every text that training knew of, learnt or expected."""
        room = self.room

        def finish(part: pa.Table, sums: pa.Table) -> pa.Table:
            """The texts of one part, with their sums over all blocks."""
            lengths, known, logs = (unpack(part.column(name)[0]) for name in ("lengths", "known", "logs"))
            score = np.zeros(len(lengths))
            for texts, found in zip(sums.column("texts"), sums.column("score")):
                score[np.cumsum(unpack(texts), dtype=np.int64)] += unpack(found)
            found = lengths.astype(np.int64), known.astype(np.int64), logs - lengths * np.log10(room), score
            return pa.table([part.column("ids")[0].values, *map(pa.array, found)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

        scored = self.texts.groupBy("part").cogroup(self.block_sums().groupBy("part"))
        return _by_document(scored.applyInArrow(finish, "doc_id long, n_tokens long, n_known long, base_score double, score double"))


def _by_document(scored: DataFrame) -> DataFrame:
    return scored.groupBy("doc_id").agg(*[F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")])


def train(spark: SparkSession, docs: DataFrame, expected: DataFrame | None = None) -> PitmanYor:
    """Learn from all texts of ``docs``. A null text is an empty one: its only token is the end.

    Nothing is learnt from ``expected`` texts, but the model gets a place for
    their pairs, which saves later scoring from looking for their words.
    """
    ship_library(spark)
    texts = docs.select("doc_id", "text", F.lit(True).alias("learnt"))
    if expected is not None:
        texts = texts.union(expected.select("doc_id", "text", F.lit(False)))
    blocks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK
    parts = StoredTable(spark, split_texts(texts), "pitman-yor")
    numbers = StoredTable(spark, number_words(parts.rows, blocks), "pitman-yor")
    numbered = StoredTable(spark, numbered_texts(parts.rows, numbers.rows, blocks), "pitman-yor")
    parts.drop()
    # Of the larger tables, only what is still needed is kept.
    spelled = StoredTable(spark, numbers.rows.where("part is null").select("words", "numbers"), "pitman-yor").rows
    numbers.drop()
    kind = f"{Block.KIND}, {Met.KIND}"
    seated = StoredTable(spark, word_pairs(numbered.rows, blocks).groupBy("block").applyInArrow(first_seats, kind), "pitman-yor")
    texts = StoredTable(spark, numbered.rows.select("part", "ids", "lengths", "known", "logs"), "pitman-yor").rows
    numbered.drop()
    met = StoredTable(spark, seated.rows.select("block", "parts", *Met.PACKED), "pitman-yor").rows
    seated.rows = seated.rows.drop("parts", *Met.PACKED)
    answers, totals = add_up(spark, seated.rows, blocks, None)
    for sweep in range(SWEEPS):
        last = seated, answers
        seated = StoredTable(spark, seat(seated.rows, answers.rows, blocks, totals, sweep), "pitman-yor")
        for table in last:
            table.drop()
        answers, totals = add_up(spark, seated.rows, blocks, totals)
    return PitmanYor(spark, spelled, seated.rows, answers.rows, texts, met, blocks, totals)


def score(spark: SparkSession, docs: DataFrame, model: PitmanYor, all_expected: bool = False) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every text of ``docs``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single words with one added to each count; perplexity is 10 to the power
    of -score / n_tokens. Rows that repeat a doc_id are summed. ``all_expected``
    says that training knew of all these texts, under the same doc_id.
    """
    if all_expected:
        asked = docs.select(F.col("doc_id").alias("asked")).distinct()
        return model.text_scores().join(asked, F.col("doc_id").eqNullSafe(F.col("asked")), "left_semi")
    ship_library(spark)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = tokens(text.as_py())
                columns = [pa.array(words, pa.binary()), pa.array([END, *words[:-1]], pa.binary()), pa.repeat(doc_id, len(words))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "context", "doc_id"])

    asked = docs.select("doc_id", "text").mapInArrow(work, "word binary, context binary, doc_id long")
    return _by_document(model.scores(asked).selectExpr("doc_id", "1 as n_tokens", "int(known) as n_known", "base as base_score", "score"))


def _held_out() -> Column:
    """A seventh of the documents, by a checksum of their id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under a model of the documents not held out."""
    docs = read_table(spark, root, "documents")
    model = train(spark, docs.where(~_held_out()), expected=docs.where(_held_out()))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    names = ["n_tokens", "n_known", train_tokens, "base_score", "score"]
    return model.text_scores().select("doc_id", _held_out().alias("held_out"), *names)
