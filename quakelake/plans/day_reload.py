"""Reload single days of the warehouse.

The table is kept by day: every day has a folder of its own, and a small list
names the folder that holds each day now, with its number of rows. A reload
writes new folders for the days it touches and publishes a new list, which is
one atomic step: readers see all touched days change together, or none. Folders
of other days are neither read nor written.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.time_parts import ingest_date, utc_instant
from quakelake.operators.landing import load_result
from quakelake.plans.warehouse import WAREHOUSE_SCHEMA, from_storage, to_storage
from quakelake.session import scratch_dir
from quakelake.sinks import files
from quakelake.sources.tables import landing_lines, warehouse_current

# Lines that arrived from here on are new to the default run.
SINCE = "2026-04-25T00:00:00Z"
# Folder of the rows whose arrival date is unknown.
NO_DAY = "none"
_LIST = "day string, folder string, rows long"


def _day(date: Column) -> Column:
    return F.coalesce(date.cast("string"), F.lit(NO_DAY)).alias("day")


def _write_days(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write warehouse rows into one folder a day; returns the list of these folders."""
    # Rebalancing gives a day few files, and splits the days that are too large for one task.
    by_day = to_storage(rows).withColumn("day", _day(F.col("ingest_date"))).hint("rebalance", "day")
    by_day.write.partitionBy("day").parquet(folder)
    written = spark.read.schema("day string").option("basePath", folder).parquet(folder)
    listed = written.groupBy("day").agg(F.count("*").alias("rows"))
    return listed.select("day", F.concat(F.lit(f"{folder}/day="), "day").alias("folder"), "rows")


def _current(spark: SparkSession, destination: str) -> DataFrame:
    path = files.published(spark, destination)
    return spark.read.schema(_LIST).parquet(path) if path else spark.createDataFrame([], _LIST)


def _publish(spark: SparkSession, days: DataFrame, destination: str) -> None:
    staged = files.staging_path(destination)
    days.coalesce(1).write.parquet(staged)
    files.publish(spark, staged, destination)


def create(spark: SparkSession, rows: DataFrame, destination: str) -> None:
    """Start a table by day at ``destination`` from warehouse rows; repeats stay."""
    _publish(spark, _write_days(spark, from_storage(rows), f"{destination}/days/{uuid.uuid4().hex}"), destination)


def read_days(spark: SparkSession, destination: str) -> DataFrame:
    """The rows of all days as last published."""
    folders = [row["folder"] for row in _current(spark, destination).select("folder").collect()]
    if not folders:
        return spark.createDataFrame([], WAREHOUSE_SCHEMA)
    return from_storage(spark.read.parquet(*folders))


def reload_days(spark: SparkSession, lines: DataFrame, destination: str, since: str | datetime) -> DataFrame:
    """Load the days anew that lines arriving at or after ``since`` belong to.

    A day is loaded from all its lines, earlier arrivals included, and is empty
    afterwards when none of them is a record. Returns (day, removed, added) of
    the touched days: the rows that left and the rows that came. Runs of one
    destination exclude each other.
    """
    day = _day(ingest_date(F.col("partition_0"), F.col("partition_1"), F.col("partition_2")))
    dated = lines.withColumn("day", day)
    days = [row["day"] for row in dated.where(F.col("arrival_ts") >= utc_instant(since)).select("day").distinct().collect()]
    report = "day string, removed long, added long"
    if not days:
        return spark.createDataFrame([], report)
    with files.run_lock(spark, destination):
        touched = F.col("day").isin(days)
        folder = f"{destination}/days/{uuid.uuid4().hex}"
        try:
            added = _write_days(spark, load_result(dated.where(touched).drop("day")), folder)
            before = _current(spark, destination)
            changes = before.where(touched).select("day", F.col("rows").alias("removed"), F.lit(0).alias("added"))
            changes = changes.unionByName(added.select("day", F.lit(0).alias("removed"), F.col("rows").alias("added")))
            changes = changes.unionByName(spark.createDataFrame([(d, 0, 0) for d in days], report))
            changed = changes.groupBy("day").agg(F.sum("removed").alias("removed"), F.sum("added").alias("added")).collect()
            _publish(spark, before.where(~touched).unionByName(added), destination)
        except Exception:
            files.discard(spark, folder)
            raise
    return spark.createDataFrame(changed, report)


def warehouse_day_reload(spark: SparkSession, root: str, since: str = SINCE) -> DataFrame:
    """The warehouse after reloading only the days that lines arriving since then touch."""
    destination = f"{scratch_dir(spark, 'warehouse_day_reload')}/warehouse"
    create(spark, warehouse_current(spark, root), destination)
    for row in reload_days(spark, landing_lines(spark, root), destination, since).collect():
        logging.getLogger(__name__).info("day %s: %d rows removed, %d added", *row)
    return read_days(spark, destination)
