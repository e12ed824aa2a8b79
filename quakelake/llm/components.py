"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.storage import StoredTable


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge; component is the smallest node reached.

    ``edges`` holds two integer columns ``u`` and ``v``. Every round links each
    node's larger neighbours to the smallest node it knows, then each node and
    its smaller neighbours likewise, until all edges point at the smallest node
    of their component. A round is two aggregates with partial sums and two
    joins, so a node with very many neighbours is never gathered in one task.
    Self-loops and repeated edges are allowed; no edges give no rows.
    """
    ordered = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    table = StoredTable(spark, ordered.where("u > v").distinct(), "components")
    seen = _signature(table.rows)
    while seen[0]:
        known = table.rows
        both = known.unionByName(known.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        after = StoredTable(spark, small.unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "components")
        now = _signature(after.rows)
        table.drop()
        table = after
        if now == seen:
            break
        seen = now
    roots = table.rows.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return table.rows.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
