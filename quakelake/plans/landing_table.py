"""The landing folders as a table of Spark's catalog, kept up to date by crawls.

A crawl reads the lines that landed since the last one, widens the stored
schema by what they hold and registers the folders that exist. It builds a new
version of the table beside the old one; a view under the table's own name
then switches to it in one step, with the schema, the partitions and the
progress of the crawl together. A crawl that fails before that step changes
nothing. Queries on the view read only the folders that their filters select.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quakelake.operators.landing import PARTITIONS
from quakelake.plans.catalog import field_kinds, widest_type
from quakelake.sources.landing_files import read_keyed

# Column types of top-level fields; what has no fixed shape is read as a variant.
_TYPES = {"long": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN", "string": "STRING"}

# Files may get their times from another clock than the last crawl's, so each crawl looks back this far.
OVERLAP_SECONDS = 3600

_FIELDS = "field_path string, kinds array<string>"


def _state(spark: SparkSession, table: str) -> dict[str, str]:
    """What the last crawl noted on the view; empty before the first one."""
    if not spark.catalog.tableExists(table):
        return {}
    return {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def table_fields(spark: SparkSession, table: str) -> DataFrame:
    """(field_path, json_type) of every field that crawls have found."""
    return _typed(_stored_fields(spark, _state(spark, table)))


def _stored_fields(spark: SparkSession, state: dict[str, str]) -> DataFrame:
    return spark.read.parquet(state["crawl.fields"]) if state else spark.createDataFrame([], _FIELDS)


def _typed(fields: DataFrame) -> DataFrame:
    return fields.select("field_path", widest_type(F.col("kinds")).alias("json_type"))


def partitions(spark: SparkSession, version: str | None) -> DataFrame:
    """The complete folder tuples that a version of the table registers, as text."""
    if version is None:
        return spark.createDataFrame([], "partition string")
    return spark.sql(f"SHOW PARTITIONS {version}").where("partition not like '%__HIVE_DEFAULT_PARTITION__%'")


def crawl_folders(
    spark: SparkSession, landing_path: str, table: str, store: str, crawl_at: datetime, overlap: int = OVERLAP_SECONDS
) -> None:
    """Bring ``table`` in line with the folders under ``landing_path``.

    ``store`` is a folder for the list of fields and the log of crawls, which
    gets one row per crawl that found new lines; :func:`crawl_log` reads it.
    """
    state = _state(spark, table)
    changed = F.col("_metadata.file_modification_time")
    lines = read_keyed(spark, landing_path, changed.alias("changed"))
    if state:
        lines = lines.where(F.unix_millis("changed") >= int(state["crawl.until"]) - 1000 * overlap)
    times = Observation("times")
    lines = lines.observe(times, F.max(F.unix_millis("changed")).alias("newest"))
    known = _stored_fields(spark, state)
    found = field_kinds(lines).groupBy("field_path").agg(F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"))
    merged = known.unionByName(found).groupBy("field_path").agg(F.array_distinct(F.flatten(F.collect_list("kinds"))).alias("kinds"))
    name = f"{table}_{uuid.uuid4().hex}"
    fields_path = f"{store.rstrip('/')}/fields/{name}"
    merged.write.parquet(fields_path)
    fields = spark.read.parquet(fields_path)
    until = times.get["newest"] or int(state.get("crawl.until", 0))

    top = _typed(fields).where(~F.contains("field_path", F.lit("."))).orderBy("field_path").collect()
    columns = {row.field_path.lower(): f"`{row.field_path.replace('`', '``')}` {_TYPES.get(row.json_type, 'VARIANT')}" for row in top}
    levels = ", ".join(f"{p} STRING" for p in PARTITIONS)
    location = landing_path.replace("'", "\\'")
    try:
        spark.sql(
            f"CREATE TABLE {name} ({', '.join([*columns.values(), levels])}) USING json "
            f"PARTITIONED BY ({', '.join(PARTITIONS)}) LOCATION '{location}'"
        )
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        _log(spark, store, crawl_at, known, fields, partitions(spark, state.get("crawl.version")), partitions(spark, name))
        noted = {"crawl.version": name, "crawl.fields": fields_path, "crawl.until": until}
        properties = ", ".join(f"'{key}' = '{value}'" for key, value in noted.items())
        spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ({properties}) AS SELECT * FROM {name}")
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        raise
    if state:
        spark.sql(f"DROP TABLE IF EXISTS {state['crawl.version']}")


def _log(
    spark: SparkSession, store: str, crawl_at: datetime, known: DataFrame, fields: DataFrame, before: DataFrame, after: DataFrame
) -> None:
    old = _typed(known).withColumnRenamed("json_type", "old_type")
    compared = _typed(fields).join(old, "field_path", "left")
    change = F.when(~F.col("json_type").eqNullSafe(F.col("old_type")), F.struct("field_path", "json_type"))
    changes = F.transform(F.array_sort(F.collect_list(change)), lambda c: F.concat_ws(":", c["field_path"], c["json_type"]))
    columns = compared.agg(F.count("*").cast("int").alias("columns"), F.nullif(F.array_join(changes, ","), F.lit("")).alias("changes"))
    new = before.withColumn("old", F.lit(True))
    counts = after.join(new, "partition", "left").agg(F.count("*").alias("partitions"), F.count_if(F.col("old").isNull()).alias("new_partitions"))
    row = counts.crossJoin(columns).select(F.lit(crawl_at).alias("crawl_at"), "partitions", "new_partitions", "columns", "changes")
    row.coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/log")


def crawl_log(spark: SparkSession, store: str) -> DataFrame:
    """One row per crawl: the partitions and columns it found, and what was new."""
    return spark.read.parquet(f"{store.rstrip('/')}/log")
