"""Why runs of the ingest function failed, and whether their data arrived after all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.operators.documents import OK_STATUS
from quakelake.plans.ingest import run_report
from quakelake.session import scratch_dir
from quakelake.sources.tables import delivery_responses, feed_responses, read_table, run_events

# Windows are sorted into classes by length: up to 1, 2, 4, ... hours. The last class spans all timestamps.
_CLASSES = 28
_HOUR = 3600


def run_windows(responses: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per fetch run: its ``outcome``, the window it ``asked`` for, and
    the answer it took, if any, as ``got`` with the time of the request."""
    answered = F.when(F.col("status") == OK_STATUS, F.struct("attempt", "response_id", "feed", "window_start", "window_end", "requested_at"))
    windows = responses.groupBy("fetch_run_id").agg(
        F.min(F.struct("attempt", "response_id", "feed", "window_start", "window_end")).alias("asked"), F.min(answered).alias("got")
    )
    return windows.join(run_report(responses, answers).select("fetch_run_id", "outcome"), "fetch_run_id")


def first_cover(windows: DataFrame, obtained: DataFrame) -> DataFrame:
    """``windows`` (feed, window_start, window_end) that a window of ``obtained``
    contains, with ``covered_at``: the earliest time that one was requested.

    They meet in cells of time. An obtained window is no longer than a cell of
    its class, so it touches two cells at most; a window looks into the cell of
    its start in every class.
    """
    length = F.greatest(F.unix_timestamp("window_end") - F.unix_timestamp("window_start") + 1, F.lit(_HOUR)) / _HOUR
    wide = F.pow(F.lit(2.0), F.col("class")) * _HOUR
    cell = F.floor(F.unix_timestamp("window_start") / wide)
    had = obtained.groupBy("feed", "window_start", "window_end").agg(F.min("requested_at").alias("requested_at"))
    had = had.withColumn("class", F.ceil(F.log2(length)).cast("int")).withColumn("cell", F.explode(F.array(cell, cell + 1)))
    had = had.withColumnsRenamed({"window_start": "had_start", "window_end": "had_end"})
    asked = windows.distinct().withColumn("class", F.explode(F.sequence(F.lit(0), F.lit(_CLASSES - 1)))).withColumn("cell", cell)
    met = asked.join(had, ["feed", "class", "cell"]).where("had_start <= window_start and had_end >= window_end")
    return met.groupBy("feed", "window_start", "window_end").agg(F.min("requested_at").alias("covered_at"))


def explain_failures(failed: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Each failed invocation with its feed window, the step that broke, and when the window's data was obtained.

    ``runs`` are the rows of :func:`run_windows`. An invocation without a fetch
    run broke before its first request.
    """
    window = ["feed", "window_start", "window_end"]
    names = events.groupBy("event_id").agg(F.max("resource_name").alias("resource_name"))
    cause = F.when(F.col("outcome").isNull(), "before_fetch").when(F.col("outcome") == "succeeded", "unknown").otherwise(F.col("outcome"))
    rows = failed.join(names, "event_id", "left").join(runs, "fetch_run_id", "left")
    rows = rows.select("invocation_id", "failed_at", "resource_name", "fetch_run_id", *[f"asked.{name}" for name in window], cause.alias("cause"))
    covers = first_cover(rows.where("feed is not null").select(*window), runs.where("outcome = 'succeeded'").select("got.*"))
    return rows.join(covers, window, "left").select(
        "invocation_id", "failed_at", "resource_name", "fetch_run_id", *window, "cause", "covered_at"
    )


def ingest_error_causes(spark: SparkSession, root: str) -> DataFrame:
    """Every failure of the ingest function explained by the fetch run it belongs to."""
    path = f"{scratch_dir(spark, 'ingest_error_causes')}/runs"
    # Written once, as both the causes and the covers come from it.
    run_windows(feed_responses(spark, root), delivery_responses(spark, root)).write.parquet(path)
    return explain_failures(read_table(spark, root, "failed_invocations"), run_events(spark, root), spark.read.parquet(path))
