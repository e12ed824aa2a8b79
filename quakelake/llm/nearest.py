"""Approximate nearest neighbours over learned partitions.

A bounded sample of vectors is linked into a neighbour graph, and the graph is
cut into parts of equal size so that neighbours rarely part. A small linear
classifier learns the parts from the vectors. It deals every vector to one
partition and sends a query to its most probable ones: a clear case to one, a
doubtful one to several. How much less probable than the best a partition may
be, is set so that the sample's own neighbours are found. The vectors met there
are ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.llm.storage import ship_library, stored
from quakelake.sources.tables import read_table

NEIGHBOURS = 5
# Vectors sampled to learn the partitions, and neighbours each has in the graph.
SAMPLE_ROWS = 8_000
GRAPH_NEIGHBOURS = 10
# Partitions grow with the root of the table: a thousand vectors have 8, a million 250. Each needs this many
# vectors of the sample, so beyond 2.5 million vectors the partitions get larger instead of more.
PARTITIONS_PER_ROOT = 0.25
PART_SAMPLE = 20
# Vectors ranked in one task.
BLOCK_ROWS = 20_000
# Share of the sample's neighbours that the visited partitions must hold.
TARGET_RECALL = 0.97


@dataclass
class Router:
    """Linear classifier of unit vectors into partitions. A query visits those at most ``margin`` behind its best one."""

    weights: np.ndarray
    bias: np.ndarray
    margin: float

    def behind(self, unit: np.ndarray) -> np.ndarray:
        """How far each partition is behind the most probable one, in log probability."""
        logits = unit @ self.weights + self.bias
        return logits.max(axis=1, keepdims=True) - logits

    def home(self, unit: np.ndarray) -> np.ndarray:
        return self.behind(unit).argmin(axis=1)

    def visits(self, unit: np.ndarray) -> list[np.ndarray]:
        return [np.flatnonzero(row <= self.margin) for row in self.behind(unit)]


def partitions_for(vectors: int, sampled: int) -> int:
    """How many partitions a table of ``vectors`` gets."""
    return max(1, min(round(PARTITIONS_PER_ROOT * vectors**0.5), sampled // PART_SAMPLE))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(unit: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest others of every row."""
    count = min(count, len(unit) - 1)
    found = np.empty((len(unit), count), np.int64)
    for start in range(0, len(unit), 512):
        near = unit[start : start + 512] @ unit.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found[start : start + 512] = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return found


def cut_graph(graph: np.ndarray, parts: int, sweeps: int = 12, seed: int = 5) -> np.ndarray:
    """A part for every node: grown over links to equal size, then nodes move to where their neighbours are."""
    nodes = len(graph)
    room = -(-nodes // parts)
    part = np.full(nodes, -1)
    waiting = iter(np.random.default_rng(seed).permutation(nodes))
    for number in range(parts):
        size, front = 0, []
        while size < room:
            if not front:
                start = next((n for n in waiting if part[n] < 0), None)
                if start is None:
                    break
                front = [start]
            node = front.pop(0)
            if part[node] < 0:
                part[node] = number
                size += 1
                front.extend(n for n in graph[node] if part[n] < 0)
    linked = [list(row) for row in graph]
    for node, row in enumerate(graph):
        for other in row:
            linked[other].append(node)
    sizes, most = np.bincount(part, minlength=parts), int(1.1 * room) + 1
    for _ in range(sweeps):
        moved = 0
        for node, others in enumerate(linked):
            votes = np.bincount(part[others], minlength=parts)
            votes[(sizes >= most) & (np.arange(parts) != part[node])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[part[node]]:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node] = best
                moved += 1
        if not moved:
            break
    return part


def learn_router(sample: np.ndarray, parts: int, recall: float = TARGET_RECALL, steps: int = 300) -> Router:
    """Cut the sample's neighbour graph into ``parts`` and fit the classifier that tells them apart."""
    unit = _unit(sample)
    if parts == 1 or len(unit) <= parts:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), 0.0)
    graph = neighbour_graph(unit, GRAPH_NEIGHBOURS)
    wanted = np.eye(parts)[cut_graph(graph, parts)]
    weights, bias = np.zeros((unit.shape[1], parts)), np.zeros(parts)
    speed_w, speed_b = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        logits = unit @ weights + bias
        likely = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (likely / likely.sum(axis=1, keepdims=True) - wanted) / len(unit)
        speed_w = 0.9 * speed_w - 20.0 * (unit.T @ error)
        speed_b = 0.9 * speed_b - 2.0 * error.sum(axis=0)
        weights, bias = weights + speed_w, bias + speed_b
    router = Router(weights, bias, 0.0)
    needed = router.behind(unit)[np.arange(len(unit))[:, None], router.home(unit)[graph[:, :NEIGHBOURS]]]
    # A little more than measured, as rounding may differ from one batch to the next.
    router.margin = float(np.quantile(needed, recall, method="higher")) + 1e-9
    return router


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has a direction: not null, not zero, no null or non-finite component."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("embedding is not null").where(fine & F.exists("embedding", lambda x: x != 0))


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``count`` nearest vectors found for each query.

    Both tables have vec_id and embedding, all of one length; other columns
    are ignored. A query does not find itself. ``score`` is the cosine in
    double precision; ties go to the smaller vec_id. Rows without a direction
    take no part, and a repeated row counts once. Of equal vectors only the
    ``count`` + 1 with the smallest ids can be among a query's nearest, so only
    these are searched, and equal queries are searched once.
    """
    ship_library(spark)
    every = usable(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")))
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    every = every.distinct().withColumn("copy", copy).where(F.col("copy") <= count + 1)
    every = stored(spark, every, "nearest")
    total = every.count()
    asked = usable(queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))).distinct()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    hashed = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    some = every.where(hashed <= int(min(1.0, SAMPLE_ROWS / total) * (1 << 30))).limit(2 * SAMPLE_ROWS)
    sample = np.array(some.toPandas()["embedding"].tolist() or [every.first()["embedding"]])
    shared = spark.sparkContext.broadcast(learn_router(sample, partitions_for(total, len(sample))))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(part=shared.value.home(_unit(np.array(batch["embedding"].tolist()))))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                parts = shared.value.visits(_unit(np.array(batch["embedding"].tolist())))
                yield batch.assign(part=parts).explode("part").astype({"part": "int64"})

    row = "vec_id long, embedding array<double>"
    dealt = stored(spark, every.drop("copy").mapInPandas(deal, f"{row}, part long"), "nearest")
    blocks = dealt.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    first = asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding")
    visits = first.mapInPandas(visit, f"{row}, part long").join(blocks, "part")
    visits = visits.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    dealt = dealt.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")

    def rank(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asking):
            ids, own = held["vec_id"].to_numpy(), np.array(held["embedding"].tolist())
            length = np.sqrt((own * own).sum(axis=1))
            for query_id, vector in zip(asking["vec_id"], asking["embedding"]):
                near = own @ vector / length
                best = min(len(near), count + 1)
                close = np.flatnonzero(near >= np.partition(near, -best)[-best] - 1e-9 * np.abs(near).max())
                # Summed row by row, so that equal vectors get equal scores.
                score = (own[close] * vector).sum(axis=1) / (length[close] * np.sqrt((vector * vector).sum()))
                top = np.lexsort((ids[close], -score))[:best]
                found.append(pd.DataFrame({"asked_id": query_id, "vec_id": ids[close][top], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"asked_id": [], "vec_id": [], "score": []})

    found = dealt.groupBy("part", "block").cogroup(visits.groupBy("part", "block"))
    found = found.applyInPandas(rank, "asked_id long, vec_id long, score double")
    nearest_first = [F.desc("score"), "vec_id"]
    place = F.row_number().over(Window.partitionBy("asked_id").orderBy(*nearest_first))
    found = found.withColumn("place", place).where(F.col("place") <= count + 1).drop("place")

    same = first.select("embedding", F.col("vec_id").alias("asked_id"))
    found = asked.withColumnRenamed("vec_id", "query_id").join(same, "embedding").drop("embedding").join(found, "asked_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*nearest_first))
    found = found.where("vec_id != query_id").withColumn("rank", place).where(F.col("rank") <= count)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by its id."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(spark, vectors, vectors.where("vec_id % 50 = 0"))
