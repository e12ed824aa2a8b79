"""Structured Streaming jobs over arriving raw files.

Every job reads a folder where Parquet files of one raw table arrive, keeps
its progress (processed files, operator state) in a checkpoint, and writes
to a sink that survives restarts:

* append-only outputs go to Spark's file sink, whose commit log makes each
  micro-batch land exactly once;
* running aggregates add only the rows that a micro-batch changed, in a folder
  named for the stream and the batch, so a replayed micro-batch adds nothing
  twice; ``latest_rows`` reads the current state.

The transformations are the batch ones, unchanged, applied to the stream.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quakelake.functions.time_parts import hour_folders
from quakelake.operators import feed_audits, landing, run_log
from quakelake.plans import ingest
from quakelake.sinks import files
from quakelake.streaming import polling

FEED_RESPONSES_SCHEMA = (
    "response_id bigint, fetch_run_id bigint, feed string, window_start timestamp, window_end timestamp, "
    "attempt int, requested_at timestamp, status int, request_url string, body string"
)
LANDING_LINES_SCHEMA = (
    "line string, partition_0 string, partition_1 string, partition_2 string, partition_3 string, "
    "file_path string, line_no int, arrival_ts timestamp"
)
RUN_EVENTS_SCHEMA = (
    "event_id bigint, event_time timestamp, received_time timestamp, source string, resource_name string, "
    "environment string, run_id string, state string, metric string, metric_value double, message string"
)

# How long after an event a late copy may still arrive and count.
LATE_EVENT_DELAY = "30 hours"

# Landed lines are flushed at least this often when a job runs continuously.
FLUSH_INTERVAL = "60 seconds"
# For jobs that hand rows from one stream to another.
HALF_FLUSH = "25 seconds"


def read_arrivals(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files as they arrive in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, interval: str = FLUSH_INTERVAL):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def changes_sink(destination: str, checkpoint: str):
    """``foreachBatch`` function that adds the changed rows of each micro-batch to ``destination``.

    Rows appear once their folder is complete. The folder is named for the
    stream's id and the batch: a replayed batch finds it and adds nothing, and a
    stream with a new checkpoint has a new id, so its batches are never skipped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()["value"])["id"]
        target = f"{destination.rstrip('/')}/stream={stream}/batch={batch_id}"
        if files.exists(spark, target):
            return
        staged = f"{destination.rstrip('/')}.staging/{uuid.uuid4().hex}"
        batch.withColumn("changed_at", F.current_timestamp()).write.parquet(staged)
        files.move(spark, staged, target)

    return write


def latest_rows(spark: SparkSession, destination: str, *keys: str) -> DataFrame:
    """The current row of every key in a table that ``changes_sink`` writes.

    Within a stream the last batch counts, whatever the clocks say; the clock
    only tells streams apart.
    """
    rows = spark.read.parquet(destination)
    values = [c for c in rows.columns if c not in (*keys, "stream", "batch")]
    newest = rows.groupBy(*keys, "stream").agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    latest = newest.groupBy(*keys).agg(F.max_by("newest", "newest.changed_at").alias("newest"))
    return latest.select(*keys, "newest.*").drop("changed_at")


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    landing_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Continuous ingest of arriving fetch responses; see :func:`start_ingest`."""
    responses = read_arrivals(spark, source, FEED_RESPONSES_SCHEMA, files_per_batch)
    return start_ingest(spark, responses, landing_path, quarantine_path, checkpoint, available_now)


def processed_path(landing_path: str) -> str:
    """Where an ingest into ``landing_path`` keeps one row per response."""
    return f"{landing_path.rstrip('/')}.processed"


def start_ingest(
    spark: SparkSession,
    responses: DataFrame,
    landing_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    carry: tuple[str, ...] = (),
) -> list[StreamingQuery]:
    """Fetch responses in, landed lines by arrival hour out, rejected documents to quarantine.

    Each response is read and checked once, into a table of its own beside the
    landing folders. From there its lines land and its reject goes to
    quarantine; both only follow files that are complete. ``carry`` names more
    columns of the responses to keep in that table.
    """
    processed = ingest.processed_responses(responses, *carry)
    path = processed_path(landing_path)
    check = _trigger(
        processed.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/processed"),
        available_now,
        HALF_FLUSH,
    ).start()
    if available_now:
        run_until_done(check)
    done = spark.readStream.schema(processed.schema).parquet(path)
    lines = done.select(F.explode("lines").alias("value"), *hour_folders(F.col("requested_at")))
    land = _trigger(
        lines.writeStream.format("text")
        .partitionBy(*ingest.PARTITIONS)
        .option("path", landing_path)
        .option("checkpointLocation", f"{checkpoint}/landing"),
        available_now,
        HALF_FLUSH,
    ).start()
    rejects = done.where("answered and not accepted")
    quarantine = _trigger(
        rejects.select("response_id", "feed", "window_start", "stage", "reason", "position")
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine"),
        available_now,
        HALF_FLUSH,
    ).start()
    return [check, land, quarantine]


def start_polling(
    spark: SparkSession,
    windows: DataFrame,
    ask: polling.Ask,
    landing_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Continuous ingest from the request on: ask for each of the due ``windows``
    (see ``sources.feed_schedule``) and land what comes back. The checkpoint holds
    the windows that are done; :func:`window_outcomes` tells how each ended."""
    answers = polling.answered_windows(windows, ask)
    # Windows without a good answer count as not answered.
    responses = answers.withColumns({"fetch_run_id": F.col("response_id"), "status": F.when(F.col("good"), F.col("status"))})
    return start_ingest(spark, responses, landing_path, quarantine_path, checkpoint, available_now, ("requests",))


def window_outcomes(spark: SparkSession, landing_path: str) -> DataFrame:
    """How every window that was asked for ended: landed, rejected or failed."""
    rows = spark.read.parquet(processed_path(landing_path))
    outcome = F.when(~F.col("answered"), "failed").when(F.col("accepted"), "landed").otherwise("rejected")
    good = F.when(F.col("answered"), F.col("response_id")).alias("response_id")
    return rows.select("feed", "window_start", "window_end", "requests", good, outcome.alias("outcome"), "records")


TOTALS_SCHEMA = "responses bigint, failed bigint, accepted bigint, rejected bigint, records bigint, last_window_end timestamp"


def start_ingest_totals(
    spark: SparkSession, processed: str, destination: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Totals of a running ingest, published after every micro-batch; read them with :func:`ingest_totals`.

    ``processed`` is the ingest's table of responses. The sums live in the
    checkpoint, so they go on after a restart and do not depend on how the
    stream is cut.
    """
    shape = "window_end timestamp, answered boolean, accepted boolean, records bigint"
    accepted = F.col("answered") & F.col("accepted")
    totals = spark.readStream.schema(shape).parquet(processed).agg(
        F.count("*").alias("responses"),
        F.count_if(~F.col("answered")).alias("failed"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(F.col("answered") & ~F.col("accepted")).alias("rejected"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.max(F.when(accepted, F.col("window_end"))).alias("last_window_end"),
    )
    return _trigger(
        totals.writeStream.outputMode("update")
        .foreachBatch(changes_sink(destination, checkpoint))
        .option("checkpointLocation", checkpoint),
        available_now,
    ).start()


def ingest_totals(spark: SparkSession, destination: str) -> DataFrame:
    """The totals so far, as one row; zeros before the first micro-batch."""
    if not files.exists(spark, destination):
        return spark.createDataFrame([(0, 0, 0, 0, 0, None)], TOTALS_SCHEMA)
    return latest_rows(spark, destination)


def start_landing_dedup(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Continuous per-hour deduplication of landed lines with copy counts.

    No watermark: a late line still joins its hour's row, so the state holds
    one entry per distinct record and hour (use a RocksDB state store at scale).
    Rows are keyed by ``record_key``, a hash of the record, and the folder levels;
    of the record itself, the state holds only the columns of the result.
    """
    lines = read_arrivals(spark, source, LANDING_LINES_SCHEMA, files_per_batch)
    records = landing.parse_landing(lines).select(
        landing.record_key().alias("record_key"),
        "generated",
        landing.event_code(F.col("properties")).alias("event_code"),
        "geometry_type",
        *landing.PARTITIONS,
    )
    result = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))
    return _trigger(
        result.writeStream.outputMode("update")
        .foreachBatch(changes_sink(destination, checkpoint))
        .option("checkpointLocation", checkpoint),
        available_now,
    ).start()


def start_error_alarm(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Continuous per-minute error alarm, keyed by ``resource_name`` and
    ``window_start``. Copies of an event are dropped and late points counted
    within the late-arrival delay, which bounds the state."""
    events = read_arrivals(spark, source, RUN_EVENTS_SCHEMA, files_per_batch)
    points = events.filter((F.col("source") == "function") & (F.col("metric") == run_log.ERRORS_METRIC))
    points = points.withWatermark("event_time", LATE_EVENT_DELAY).dropDuplicates(["event_id", "event_time"])
    grouped = points.groupBy("resource_name", F.window("event_time", "60 seconds").alias("w")).agg(
        F.sum("metric_value").alias("errors")
    )
    result = grouped.select(
        "resource_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors"
    )
    return _trigger(
        result.writeStream.outputMode("update")
        .foreachBatch(changes_sink(destination, checkpoint))
        .option("checkpointLocation", checkpoint),
        available_now,
    ).start()


def start_failure_alerts(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    destination: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Continuous job-failure alerts, each emitted once: only events that match
    a rule are remembered in the checkpoint's state, for good, so a failure
    reported days late still alerts and a late copy does not alert again."""
    events = read_arrivals(spark, source, RUN_EVENTS_SCHEMA, files_per_batch)
    alerts = run_log.job_alerts(events, rules)
    return _trigger(
        alerts.writeStream.format("parquet")
        .option("path", destination)
        .option("checkpointLocation", checkpoint),
        available_now,
    ).start()


def start_window_status(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Continuous outcome of each fetch run, keyed by ``fetch_run_id``, updated as attempts arrive."""
    responses = read_arrivals(spark, source, FEED_RESPONSES_SCHEMA, files_per_batch)
    status = feed_audits.fetch_runs(responses).drop("ok_requested_at")
    return _trigger(
        status.writeStream.outputMode("update")
        .foreachBatch(changes_sink(destination, checkpoint))
        .option("checkpointLocation", checkpoint),
        available_now,
    ).start()


def start_incremental_load(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Load only landing files not processed before; the file source's
    checkpoint is the bookmark of processed files.

    Records already loaded for their arrival hour are known from the
    checkpoint's state, which holds a hash of each, so an increment never reads
    the destination (use a RocksDB state store at scale).
    """
    lines = read_arrivals(spark, source, LANDING_LINES_SCHEMA, files_per_batch)
    keyed = landing.parse_landing(lines).withColumn("record_key", F.unhex(landing.record_key(*landing.PARTITIONS)))
    records = keyed.dropDuplicates(["record_key"]).select(*landing.RECORD_FIELDS, *landing.PARTITIONS)
    return _trigger(
        records.writeStream.format("parquet").option("path", destination).option("checkpointLocation", checkpoint),
        available_now,
    ).start()


def read_increments(spark: SparkSession, destination: str) -> DataFrame:
    """The incrementally loaded warehouse rows, folder levels dropped after ``ingest_date``."""
    from quakelake.functions.time_parts import ingest_date

    rows = spark.read.parquet(destination)
    return rows.select(
        *landing.RECORD_FIELDS,
        ingest_date(F.col("partition_0"), F.col("partition_1"), F.col("partition_2")).alias("ingest_date"),
    )


def run_until_done(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their input, raising any failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
