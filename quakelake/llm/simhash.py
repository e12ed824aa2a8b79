"""Near-duplicate documents: SimHash fingerprints linked through vantage-point trees.

A fingerprint has 64 bits; two texts are linked when their fingerprints
differ in at most ``radius`` bits, and linked texts form groups.

Distances to a vantage point bound distances between fingerprints: if x and y
differ in r bits, their distances to any third point differ by r at most. A
tree of vantage points, built from a bounded sample, cuts the fingerprints
into shards of similar size. A fingerprint lives in one shard and visits those
later ones that its radius may reach. Within a shard a deeper tree of the
same kind prunes the search, so every linked pair meets and few others do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.llm.components import connected_components
from quakelake.llm.storage import StoredTable, ship_library, stored
from quakelake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DIFFERENT_BITS = 3
HASH_SEED = 42

# Fingerprints that one shard should hold, and the most shards the tree makes.
SHARD_ROWS = 50_000
MAX_SHARDS = 4096
# Sampled fingerprints per shard from which vantage points and cuts are taken.
SAMPLE_PER_SHARD = 64

_LEAF = 512
_BLOCK = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text as a signed 64-bit integer; 0 without words.

    Bytes objects lower-case A-Z only and split at space and U+0009 to U+000D.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(width)))))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(shingles), _BLOCK):
        part = shingles[start : start + _BLOCK]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(HASH_SEED)), np.dtype("<u8"), len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    set_bits = np.packbits(2 * ones > len(shingles), bitorder="little")
    return int(set_bits.view("<i8")[0])


def fingerprints(
    spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The long columns named in ``carry``, and fingerprint long, of every document."""
    ship_library(spark)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(text, width) for text in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, carry), values], [*carry, "fingerprint"])

    schema = ", ".join(f"{name} long" for name in (*carry, "fingerprint"))
    return docs.select(*carry, "text").mapInArrow(each, schema)


def _distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def plant_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and cut distances of a complete tree with 2**depth shards.

    Node n has children 2n+1 (within the cut) and 2n+2. Of a few sampled
    points, the one whose distances spread most becomes the vantage point;
    the cut is their median.
    """
    points = np.zeros(2**depth - 1, np.uint64)
    cuts = np.full(2**depth - 1, 64, np.int16)
    inside = {0: sample}
    for node in range(2**depth - 1):
        own = inside.pop(node)
        left = right = own[:0]
        if len(own):
            tried = own[:: max(1, len(own) // 8)]
            points[node] = max(tried, key=lambda p: float(_distance(own, p).std()))
            away = _distance(own, points[node])
            cuts[node] = int(np.median(away))
            left, right = own[away <= cuts[node]], own[away > cuts[node]]
        inside[2 * node + 1], inside[2 * node + 2] = left, right
    return points, cuts


def route(values: np.ndarray, points: np.ndarray, cuts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shard, at home) for the home shard of every value and the later shards within its reach."""
    row = np.arange(len(values))
    node = np.zeros(len(values), np.int64)
    home = np.ones(len(values), bool)
    for _ in range(int(math.log2(len(points) + 1))):
        away = _distance(values[row], points[node])
        within = away <= cuts[node]
        left, right = away - radius <= cuts[node], away + radius > cuts[node]
        # What lives inside the cut may visit outside; the reverse pairs are found by the other side.
        left &= within | ~home
        row, node, home = (
            np.concatenate([row[left], row[right]]),
            np.concatenate([2 * node[left] + 1, 2 * node[right] + 2]),
            np.concatenate([(home & within)[left], (home & ~within)[right]]),
        )
    return row, node - len(points), home


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the groups of a[i] and b[i] together for every i; a label is a smaller member's position."""

    def top(x: np.ndarray) -> np.ndarray:
        x = label[x]
        while (label[x] != x).any():
            x = label[x]
        return x

    while True:
        one, two = top(a), top(b)
        apart = one != two
        if not apart.any():
            label[a] = label[b] = one
            return
        np.minimum.at(label, np.maximum(one, two)[apart], np.minimum(one, two)[apart])


def link_shard(values: np.ndarray, home: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(value, group's first value) for the distinct ``values`` that are linked to another.

    Every value is sought among those at home. Links are merged as they are
    found, so a dense group leaves one row for each member, not one for each pair.
    """
    label = np.arange(len(values))
    work = [(np.flatnonzero(home), np.arange(len(values)))]
    while work:
        own, seekers = work.pop()
        if not len(own) or not len(seekers):
            continue
        if len(own) > _LEAF:
            vantage = values[own[len(own) // 2]]
            away = _distance(values[own], vantage)
            cut = int(np.median(away))
            if (away > cut).any():
                sought = _distance(values[seekers], vantage)
                work.append((own[away <= cut], seekers[sought <= cut + radius]))
                work.append((own[away > cut], seekers[sought > cut - radius]))
                continue
        step = max(1, (1 << 20) // len(own))
        for start in range(0, len(seekers), step):
            some = seekers[start : start + step]
            a, b = np.nonzero(np.bitwise_count(values[some][:, None] ^ values[own][None, :]) <= radius)
            a, b = some[a], own[b]
            if (a != b).any():
                _merge(label, a, b)
    while (label[label] != label).any():
        label = label[label]
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def fingerprint_links(spark: SparkSession, distinct: DataFrame, radius: int = MAX_DIFFERENT_BITS) -> DataFrame:
    """Edges (u, v) that join all fingerprints within ``radius`` bits, directly or through others.

    ``distinct`` holds each fingerprint once, in column ``fingerprint``.
    """
    ship_library(spark)
    count = distinct.count()
    shards = min(MAX_SHARDS, 2 ** max(0, math.ceil(math.log2(max(1, count) / SHARD_ROWS))))
    wanted = shards * SAMPLE_PER_SHARD
    share = min(1.0, 2 * wanted / max(1, count))
    picked = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    sample = distinct.where(picked).limit(4 * wanted).toPandas()["fingerprint"].to_numpy(np.int64)
    points, cuts = plant_tree(np.sort(sample).view(np.uint64), int(math.log2(shards)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            row, shard, home = route(values.view(np.uint64), points, cuts, radius)
            yield pd.DataFrame({"shard": shard, "fingerprint": values[row], "home": home})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values = np.ascontiguousarray(group["fingerprint"].to_numpy(np.int64)).view(np.uint64)
        u, v = link_shard(values, group["home"].to_numpy(bool), radius)
        return pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    dealt = distinct.select("fingerprint").mapInPandas(deal, "shard long, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInPandas(link, "u long, v long")


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MAX_DIFFERENT_BITS
) -> DataFrame:
    """(doc_id, fingerprint long, component_id) of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    component is named by its smallest doc_id. Equal texts share a fingerprint
    and so a component. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. An empty table gives no rows.
    """
    marked = stored(spark, fingerprints(spark, docs, width), "simhash")
    known = _components(spark, marked, radius)
    lowest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = known.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _components(spark: SparkSession, marked: DataFrame, radius: int = MAX_DIFFERENT_BITS) -> DataFrame:
    """(fingerprint, first_id, component) of every fingerprint in ``marked``; first_id is its smallest doc_id."""
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = StoredTable(spark, first, "simhash").rows
    grouped = connected_components(spark, fingerprint_links(spark, distinct, radius))
    known = distinct.join(grouped.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return known.withColumn("component", F.coalesce("component", "fingerprint"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the smallest doc_id.

    A row is told by its doc_id and text together. So different texts that
    share a doc_id are judged apart, and a document without a doc_id stays
    unless its group has one with a doc_id or another without.
    """
    content = F.xxhash64("text")
    keyed = docs.select("doc_id", "text", content.alias("content"))
    marked = stored(spark, fingerprints(spark, keyed, carry=("doc_id", "content")), "simhash")
    groups = marked.join(_components(spark, marked).select("fingerprint", "component"), "fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "content")).alias("first")
    kept = groups.groupBy("component").agg(first).selectExpr("first.doc_id as kept_id", "first.content as kept_content")
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_content"])
    copy = F.row_number().over(Window.partitionBy("kept_id", "kept_content").orderBy("kept_id"))
    return docs.join(kept, same).withColumn("kept_id", copy).where("kept_id = 1").drop("kept_id", "kept_content")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint as 16 hex digits."""
    found = near_duplicate_groups(spark, read_table(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
