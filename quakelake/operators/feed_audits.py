"""Fetch outcomes and data-quality reports over fetched feed documents.

All are aggregations with partial (map-side) combine, keyed by fetch run,
window, feed and day or event id; the hot feed adds rows to its groups but
never a whole task's worth of raw data, since only counters cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.json_values import canonical_json, field, is_object, kind, lax_text
from quakelake.functions.time_parts import epoch_millis, period_start, seconds_between, utc_date, utc_instant
from quakelake.operators.documents import (
    OK_STATUS,
    checked_documents,
    materialize,
    rejects_of,
    with_header,
)
from quakelake.operators.validate import record_coordinates
from quakelake.sources.tables import feed_responses

# A fetch counts as late when its document came more than this long after the window closed.
LATE_FETCH_SECONDS = 3_600


def _ok(status: Column) -> Column:
    return F.coalesce(status == OK_STATUS, F.lit(False))


def fetch_runs(responses: DataFrame) -> DataFrame:
    """One row per fetch run: attempts, final status, whether and when a document came."""
    ok = _ok(F.col("status"))
    return responses.groupBy("fetch_run_id").agg(
        F.first("feed").alias("feed"),
        F.first("window_start").alias("window_start"),
        F.first("window_end").alias("window_end"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by("status", "attempt").alias("final_status"),
        F.max(ok).alias("ok"),
        F.min_by("response_id", F.when(ok, F.col("attempt"))).alias("ok_response_id"),
        F.min_by("requested_at", F.when(ok, F.col("attempt"))).alias("ok_requested_at"),
    ).withColumn("ok_response_id", F.when(F.col("ok"), F.col("ok_response_id"))).withColumn(
        "ok_requested_at", F.when(F.col("ok"), F.col("ok_requested_at"))
    )


def feed_window_scan(spark: SparkSession, root: str) -> DataFrame:
    """Each fetch of a feed window: attempts, final status, and whether a document arrived."""
    return fetch_runs(feed_responses(spark, root)).drop("ok_requested_at")


def fetch_failure_windows(spark: SparkSession, root: str) -> DataFrame:
    """Feed windows for which no attempt of any fetch run returned a document."""
    r = feed_responses(spark, root)
    latest = F.struct("requested_at", "response_id")
    grouped = r.groupBy("feed", "window_start", "window_end").agg(
        F.max(_ok(F.col("status"))).alias("any_ok"),
        F.count_distinct("fetch_run_id").alias("fetch_runs"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", latest).alias("last_status"),
        F.max_by("requested_at", latest).alias("last_requested_at"),
    )
    return grouped.filter(~F.col("any_ok")).drop("any_ok")


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day of window end: how long after the window closed its document came."""
    runs = fetch_runs(feed_responses(spark, root)).filter("ok")
    runs = runs.withColumn("delay_s", seconds_between(F.col("ok_requested_at"), F.col("window_end")))
    return runs.groupBy("feed", utc_date(F.col("window_end")).alias("window_date")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max("delay_s").alias("max_delay_s"),
        F.count(F.when(F.col("delay_s") > LATE_FETCH_SECONDS, 1)).alias("late"),
    )


def records_per_feed_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily documents accepted and rejected per feed, with the records they yield."""
    docs = checked_documents(feed_responses(spark, root))
    return docs.groupBy("feed", utc_date(F.col("window_start")).alias("window_date")).agg(
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.size("features"))), F.lit(0)).cast("bigint").alias("records"),
    )


def reject_reasons_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rejected documents per day, stage and reason."""
    rejects = rejects_of(feed_responses(spark, root))
    return rejects.groupBy(utc_date(F.col("window_start")).alias("window_date"), "stage", "reason").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("feed").alias("feeds"),
    )


def accepted_feature_rows(responses: DataFrame) -> DataFrame:
    """Features of accepted documents with the fields the reports need:
    id as text, the properties object, header generated and window start."""
    docs = with_header(checked_documents(responses))
    feats = docs.select(
        "response_id",
        "generated",
        "window_start",
        F.posexplode(F.when(F.col("accepted"), F.col("features"))).alias("position", "feature"),
    )
    props = field(F.col("feature"), "properties")
    return materialize(
        feats.select(
            "response_id",
            "position",
            "generated",
            "window_start",
            lax_text(field(F.col("feature"), "id")).alias("feature_id"),
            F.when(is_object(props), props).alias("properties"),
            F.col("feature"),
        )
    )


def _number_as_long(x: Column) -> Column:
    return F.when(kind(x).isin("integer", "fraction"), F.try_variant_get(x, "$", "bigint"))


def repeated_event_codes(spark: SparkSession, root: str) -> DataFrame:
    """Events found in more than one accepted document, with the span of header times and versions."""
    feats = accepted_feature_rows(feed_responses(spark, root)).filter(F.col("feature_id").isNotNull())
    updated = field(F.col("properties"), "updated")
    feats = feats.withColumn("updated_key", F.when(~F.is_variant_null(updated), canonical_json(updated)))
    grouped = feats.groupBy("feature_id").agg(
        F.count_distinct("response_id").alias("documents"),
        F.min("generated").alias("first_generated"),
        F.max("generated").alias("last_generated"),
        F.count_distinct("updated_key").alias("versions"),
    )
    return grouped.filter(F.col("documents") > 1)


def event_current_version(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each event across accepted documents."""
    feats = accepted_feature_rows(feed_responses(spark, root)).filter(F.col("feature_id").isNotNull())
    props = F.col("properties")
    mag, status = field(props, "mag"), field(props, "status")
    feats = feats.select(
        "feature_id",
        "response_id",
        "position",
        "generated",
        _number_as_long(field(props, "updated")).alias("updated_ms"),
        F.when(kind(mag).isin("integer", "fraction"), F.try_variant_get(mag, "$", "double")).alias("mag"),
        F.when(kind(status) == "string", F.try_variant_get(status, "$", "string")).alias("status"),
    )
    rank = F.struct(
        F.col("updated_ms").isNotNull(),
        F.coalesce("updated_ms", F.lit(0)),
        F.coalesce("generated", F.lit(-(2**63))),
        F.col("response_id"),
        -F.col("position"),
    )
    chosen = feats.groupBy("feature_id").agg(
        F.max_by(F.struct("response_id", "position", "updated_ms", "mag", "status"), rank).alias("v")
    )
    return chosen.select("feature_id", "v.response_id", "v.position", "v.updated_ms", "v.mag", "v.status")


def property_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Each properties key of accepted features: how often, with which kinds, since when."""
    feats = accepted_feature_rows(feed_responses(spark, root)).filter(F.col("properties").isNotNull())
    pairs = feats.select(
        "window_start",
        F.explode(F.try_variant_get(F.col("properties"), "$", "map<string,variant>")).alias("key", "value"),
    ).withColumn("kind", kind(F.col("value")))
    grouped = pairs.groupBy("key").agg(
        F.count(F.lit(1)).alias("features"),
        F.count(F.when(F.col("kind") != "null", 1)).alias("non_null"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"),
        F.min("window_start").alias("first_window"),
    )
    return grouped.withColumn("kinds", F.array_join(F.array_sort("kinds"), ","))


def metadata_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Accepted documents whose declared feature count is missing or wrong."""
    docs = with_header(checked_documents(feed_responses(spark, root)))
    docs = materialize(
        docs.select("response_id", F.col("count").alias("declared_count"), F.size("features").cast("int").alias("actual_count"), "accepted"),
        F.col("accepted"),
    )
    bad = F.col("declared_count").isNull() | (F.col("declared_count") != F.col("actual_count"))
    return docs.filter(bad).drop("accepted")


def coordinate_range_audit(spark: SparkSession, root: str) -> DataFrame:
    """Accepted features whose coordinates have the wrong length or lie out of range."""
    feats = accepted_feature_rows(feed_responses(spark, root))
    coords = feats.select("response_id", "position", record_coordinates(F.col("feature")).alias("c"))
    n = F.size("c")
    lon, lat = F.try_element_at("c", F.lit(1)), F.try_element_at("c", F.lit(2))
    problem = (
        F.when(n != 3, F.lit("count"))
        .when((lon < -180) | (lon > 180), F.lit("longitude"))
        .when((lat < -90) | (lat > 90), F.lit("latitude"))
    )
    out = coords.select("response_id", "position", n.cast("int").alias("n_coords"), problem.alias("problem"))
    return out.filter(F.col("problem").isNotNull())


def late_published_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted features whose origin time is earlier than their response's window."""
    feats = accepted_feature_rows(feed_responses(spark, root)).filter(F.col("properties").isNotNull())
    feats = feats.withColumn("event_time_ms", _number_as_long(field(F.col("properties"), "time")))
    feats = feats.withColumn("window_ms", epoch_millis(F.col("window_start")))
    late = feats.filter(F.col("event_time_ms") < F.col("window_ms"))
    return late.select(
        "response_id",
        "position",
        "feature_id",
        "event_time_ms",
        "window_start",
        (F.col("window_ms") - F.col("event_time_ms")).alias("lag_ms"),
    )


# Span whose hours feed_coverage_gaps checks by default.
COVERAGE_SPAN = ("2026-04-01T00:00:00Z", "2026-05-01T00:00:00Z")


# The span over which feed_fetch_plan expects one fetch of every feed an hour.
FETCH_PLAN_SPAN = ("2026-04-01T00:00:00Z", "2026-05-01T00:00:00Z")


def fetch_plan(responses: DataFrame, start: str, end: str) -> DataFrame:
    """Every whole hour of [start, end) for each feed, with the fetch runs of
    exactly that window and those of wider windows that contain it."""
    hour = F.expr("interval 1 hour")
    first, last = utc_instant(start), utc_instant(end) - hour
    runs = responses.groupBy("feed", "fetch_run_id", "window_start", "window_end").agg(F.min("requested_at").alias("requested_at"))
    # Whole hours inside the window and the span.
    start_hour = F.greatest(period_start(F.col("window_start") + F.expr("interval 1 hour - interval 1 microsecond"), 3_600), first)
    last_hour = F.least(period_start(F.col("window_end"), 3_600) - hour, last)
    hours = F.when(start_hour <= last_hour, F.sequence(start_hour, last_hour, hour))
    fetched = runs.select("*", F.explode(hours).alias("hour"))
    exact = (F.col("window_start") == F.col("hour")) & (F.col("window_end") == F.col("hour") + hour)
    fetched = fetched.select(
        "feed",
        "hour",
        F.when(exact, F.col("fetch_run_id")).alias("own_run"),
        F.when(exact, F.col("requested_at")).alias("requested_at"),
        F.when(~exact, F.col("fetch_run_id")).alias("wider_run"),
    )
    planned = responses.select("feed").distinct().select("feed", F.explode(F.sequence(first, last, hour)).alias("hour"))
    return fetched.unionByName(planned, allowMissingColumns=True).groupBy("feed", F.col("hour").alias("window_start")).agg(
        (F.first("hour") + hour).alias("window_end"),
        F.count_distinct("own_run").alias("fetch_runs"),
        F.min("requested_at").alias("first_requested_at"),
        F.count_distinct("wider_run").alias("wider_runs"),
    )


def feed_fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every window an hourly schedule should have requested, to find missed and repeated fetches."""
    return fetch_plan(feed_responses(spark, root), *FETCH_PLAN_SPAN)


def feed_coverage_gaps(
    spark: SparkSession, root: str, span_start: str = COVERAGE_SPAN[0], span_end: str = COVERAGE_SPAN[1]
) -> DataFrame:
    """Hours of each feed in the span that no accepted document covers."""
    responses = feed_responses(spark, root)
    start, end = utc_instant(span_start), utc_instant(span_end)
    hour = F.expr("INTERVAL 1 HOUR")
    grid = (
        responses.select("feed")
        .distinct()
        .select("feed", F.explode(F.sequence(start, end - hour, hour)).alias("hour_start"))
    )
    docs = checked_documents(responses)
    docs = materialize(docs.select("feed", "window_start", "window_end", "accepted"), F.col("accepted"))
    # A window covers the hours that lie in it whole: its first is the next to start on the hour.
    seconds = F.unix_seconds("window_start")
    first = F.timestamp_seconds(F.ceil((seconds + F.when(F.timestamp_seconds(seconds) < F.col("window_start"), 1).otherwise(0)) / 3600) * 3600)
    docs = docs.withColumn("first_hour", first).filter(F.col("window_end") - hour >= F.col("first_hour"))
    covered = docs.select("feed", F.explode(F.sequence("first_hour", F.col("window_end") - hour, hour)).alias("hour_start"))
    return grid.join(covered, ["feed", "hour_start"], "left_anti")


# DuckDB statement of the rows: One row per fetch run: attempts, final status, and the first answered attempt.
FETCH_RUN_SUMMARY_SQL = """
SELECT fetch_run_id, any_value(feed) AS feed, any_value(window_start) AS window_start,
       any_value(window_end) AS window_end, CAST(count(*) AS INTEGER) AS attempts,
       arg_max_null(status, attempt) AS final_status,
       coalesce(bool_or(status = 200), false) AS ok,
       arg_min(response_id, attempt) FILTER (WHERE status = 200) AS ok_response_id
FROM feed_responses GROUP BY fetch_run_id
"""


# DuckDB statement of the rows: Feed windows with no answered attempt at all.
UNANSWERED_WINDOWS_SQL = """
SELECT feed, window_start, window_end, count(DISTINCT fetch_run_id) AS fetch_runs, count(*) AS attempts,
       arg_max_null(status, (requested_at, response_id)) AS last_status, max(requested_at) AS last_requested_at
FROM feed_responses GROUP BY feed, window_start, window_end
HAVING NOT coalesce(bool_or(status = 200), false)
"""


# DuckDB statement of the rows: Delay between the end of a window and its first document, per feed and day.
FETCH_DELAY_BY_DAY_SQL = """
WITH runs AS (
  SELECT fetch_run_id, any_value(feed) AS feed, any_value(window_end) AS window_end,
         arg_min(requested_at, attempt) FILTER (WHERE status = 200) AS got
  FROM feed_responses GROUP BY fetch_run_id HAVING bool_or(status = 200))
SELECT feed, CAST(timezone('UTC', window_end) AS DATE) AS window_date, count(*) AS fetches,
       max(epoch_us(got - window_end) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE epoch_us(got - window_end) / 1e6 > 3600) AS late
FROM runs GROUP BY ALL
"""
