"""Readers for the raw tables of a feed service, stored as Parquet.

Each table lives at ``{root}/{name}.parquet``. Reads declare nothing beyond
the file's own schema; Catalyst prunes columns and pushes filters into the
scan for every query built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_RESPONSES = "feed_responses"
DELIVERY_RESPONSES = "delivery_responses"
LANDING_LINES = "landing_lines"
RUN_EVENTS = "run_events"
ALARM_RULES = "alarm_rules"
WAREHOUSE_CURRENT = "warehouse_current"
CATALOG_PARTITIONS = "catalog_partitions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def feed_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per fetch attempt of a feed window, with the response body."""
    return read_table(spark, root, FEED_RESPONSES)


def delivery_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per recorded answer of the delivery service, with the records it refused."""
    return read_table(spark, root, DELIVERY_RESPONSES)


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed JSON line, with its folder levels and file."""
    return read_table(spark, root, LANDING_LINES)


def run_events(spark: SparkSession, root: str) -> DataFrame:
    """Run-state changes and per-minute metric points of functions, jobs and crawlers."""
    return read_table(spark, root, RUN_EVENTS)


def alarm_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ALARM_RULES)


def warehouse_current(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WAREHOUSE_CURRENT)


def catalog_partitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG_PARTITIONS)
