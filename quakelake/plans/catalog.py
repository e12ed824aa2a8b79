"""Crawling the landing folders: schema inference and partition sync.

A crawl infers one schema over every landed line (nested ``properties``
included), then brings the catalog's partition list in line with the folders
that exist: new folders are registered, vanished ones removed, and every
partition inherits the table schema. The catalog here is a table of
partitions (folder levels, location, registration time and field count)
that the crawl replaces whole through a staged publish.

The daily workflow runs the crawl and, only when it succeeds, the warehouse
load; a failure of either step yields an alert row instead of a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.json_values import field, is_object, kind
from quakelake.operators.documents import materialize
from quakelake.operators.landing import PARTITIONS, decode_lines
from quakelake.operators.run_log import alert_text
from quakelake.plans import warehouse
from quakelake.session import scratch_dir
from quakelake.sinks import files
from quakelake.sources.tables import catalog_partitions, landing_lines, warehouse_current


def _as_map(v: F.Column) -> F.Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def field_kinds(lines: DataFrame) -> DataFrame:
    """One row per (line, field path): each top-level key and each
    ``properties.<key>``, with the JSON kind of its value."""
    value = F.col("value")
    props = field(value, "properties")
    nested = F.transform_keys(F.when(is_object(props), _as_map(props)), lambda key, _: F.concat(F.lit("properties."), key))
    entries = F.concat(F.map_entries(_as_map(value)), F.coalesce(F.map_entries(nested), F.array()))
    decoded = materialize(decode_lines(lines).select("value"), F.col("value").isNotNull())
    rows = decoded.select(F.inline(entries).alias("field_path", "v"))
    return rows.select("field_path", kind(F.col("v")).alias("kind"))


def widest_type(kinds: F.Column) -> F.Column:
    """Widest JSON type of a set of non-null kinds, as JSON inference widens."""

    def only(*allowed: str) -> F.Column:
        return F.forall(kinds, lambda k: k.isin(*allowed))

    return (
        F.when(F.size(kinds) == 0, F.lit("null"))
        .when(F.array_contains(kinds, "string"), F.lit("string"))
        .when(only("integer"), F.lit("long"))
        .when(only("integer", "fraction"), F.lit("double"))
        .when(only("boolean"), F.lit("boolean"))
        .when(only("array"), F.lit("array"))
        .when(only("object"), F.lit("object"))
        .otherwise(F.lit("string"))
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Field path, widest JSON type, lines where present and where not null."""
    grouped = field_kinds(lines).groupBy("field_path").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("kind") != "null", 1)).alias("non_null"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"),
    )
    return grouped.select("field_path", widest_type(F.col("kinds")).alias("json_type"), "present", "non_null")


def schema_infer(spark: SparkSession, root: str) -> DataFrame:
    """One schema over every landed line, as a table of field paths and types."""
    return infer_schema(landing_lines(spark, root))


def partition_actions(lines: DataFrame, known: DataFrame) -> DataFrame:
    """'add', 'drop' or 'keep' for every partition present in the lines or known to the catalog."""
    complete = F.lit(True)
    for p in PARTITIONS:
        complete = complete & F.col(p).isNotNull()
    present = lines.filter(complete).groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    registered = known.select(*PARTITIONS).distinct().withColumn("known", F.lit(True))
    joined = present.join(registered, list(PARTITIONS), "full_outer")
    action = (
        F.when(F.col("rows").isNull(), F.lit("drop"))
        .when(F.col("known").isNull(), F.lit("add"))
        .otherwise(F.lit("keep"))
    )
    return joined.select(*PARTITIONS, action.alias("action"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def refreshed_catalog(
    actions: DataFrame, known: DataFrame, location_root: str, column_count: int, keyed: bool = False
) -> DataFrame:
    """The partition list after a crawl: kept and added partitions, all with
    the table's current field count (partitions inherit the table schema).
    ``keyed`` says that folders are named ``partition_0=2026`` and so on, as
    the ingest job writes them, not just ``2026``."""
    live = actions.filter(F.col("action") != "drop")
    previous = known.dropDuplicates(list(PARTITIONS)).select(*PARTITIONS, "location", "registered_at")
    merged = live.join(previous, list(PARTITIONS), "left")
    folders = [F.concat(F.lit(f"{p}="), F.col(p)) if keyed else F.col(p) for p in PARTITIONS]
    location = F.concat_ws("/", F.lit(location_root.rstrip("/")), *folders)
    return merged.select(
        *PARTITIONS,
        F.coalesce(F.col("location"), F.concat(location, F.lit("/"))).alias("location"),
        F.coalesce(F.col("registered_at"), F.current_timestamp()).alias("registered_at"),
        F.lit(column_count).cast("int").alias("column_count"),
    )


def crawl(
    spark: SparkSession, lines: DataFrame, known: DataFrame, catalog_path: str, location_root: str, keyed: bool = False
) -> DataFrame:
    """Infer the schema, then replace the catalog at ``catalog_path`` with the
    refreshed partition list. Returns the partition actions."""
    # Kept, so that the lines are decoded once for the count and the stored schema.
    schema = infer_schema(lines).persist()
    try:
        column_count = schema.count()
        actions = partition_actions(lines, known)
        staged = files.staging_path(catalog_path)
        refreshed_catalog(actions, known, location_root, column_count, keyed).write.parquet(staged)
        files.publish(spark, staged, catalog_path)
        schema.write.mode("overwrite").parquet(f"{catalog_path}.schema")
    finally:
        schema.unpersist()
    return actions


def crawl_landing_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Crawl the landing folders and report the partition changes it made."""
    folder = scratch_dir(spark, "crawl_landing_catalog")
    catalog_path = f"{folder}/catalog"
    crawl(spark, landing_lines(spark, root), catalog_partitions(spark, root), catalog_path, "landing")
    # Report the actions against the catalog as it was before the crawl.
    return partition_actions(landing_lines(spark, root), catalog_partitions(spark, root))


def daily_run(
    spark: SparkSession,
    lines: DataFrame,
    known: DataFrame,
    catalog_path: str,
    destination: str,
    alerts_path: str,
    job_name: str = "feed-processing-job",
    environment: str = "prod",
) -> bool:
    """Crawl, then load only after a successful crawl; on failure of either
    step append an alert row. One run per destination at a time."""
    with files.run_lock(spark, destination):
        for step, action in (
            ("crawl", lambda: crawl(spark, lines, known, catalog_path, "landing")),
            ("load", lambda: warehouse.load(spark, lines, destination)),
        ):
            try:
                action()
            except Exception as exc:
                subject, message = alert_text(F.lit(f"{job_name}-{step}"), F.lit(environment))
                alert = spark.range(1).select(
                    subject.alias("subject"), message.alias("message"), F.lit(str(exc)).alias("error")
                )
                alert.write.mode("append").parquet(alerts_path)
                return False
    return True


def daily_crawl_then_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily workflow into fresh folders; return the destination table after the run."""
    folder = scratch_dir(spark, "daily_crawl_then_load")
    destination = f"{folder}/warehouse"
    warehouse.seed_destination(spark, warehouse_current(spark, root), destination)
    daily_run(
        spark,
        landing_lines(spark, root),
        catalog_partitions(spark, root),
        f"{folder}/catalog",
        destination,
        f"{folder}/alerts",
    )
    return warehouse.read_warehouse(spark, destination)
