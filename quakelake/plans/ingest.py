"""The ingest job: fetched feed documents to landed JSON lines.

No shuffle on the main path:

1. decode each status-200 body and validate the document whole;
2. flatten accepted documents to one record per feature, encode each as one
   JSON line (nulls kept) and assign delivery batches under the record and
   byte caps;
3. append the lines under year/month/day/hour folders of the arrival time;
4. write rejected documents, with stage and reason, to a quarantine table,
   and the number of records submitted per response.

The same transformation serves batch and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.json_values import one_object
from quakelake.functions.time_parts import hour_folders
from quakelake.operators.delivery import with_deliveries
from quakelake.operators.documents import (
    OK_STATUS,
    RESPONSE_COLUMNS,
    check,
    checked_documents,
    materialize,
    record_columns,
    with_header,
)
from quakelake.operators.encode import MAX_BATCH_BYTES, MAX_BATCH_RECORDS, batch_rows, encode_line, encoded_documents
from quakelake.session import scratch_dir
from quakelake.sources import landing_files
from quakelake.sources.tables import delivery_responses, feed_responses

PARTITIONS = landing_files.PARTITIONS
RECORD_FIELDS = ("generated", "properties", "geometry_type", "geometry_coordinates", "bbox")


def landed_line(payload: Column, response_id: Column, position: Column) -> Column:
    """The landed JSON line: the encoded record's five fields, then the lineage
    keys ``response_id`` and ``position`` that trace it to its fetch, spliced in
    before the closing brace (the record encoding always ends with '}')."""
    return F.concat(
        F.left(payload, F.length(payload) - 1),
        F.lit(',"response_id":'),
        response_id.cast("string"),
        F.lit(',"position":'),
        position.cast("string"),
        F.lit("}"),
    )


def landing_records(
    responses: DataFrame,
    max_records: int = MAX_BATCH_RECORDS,
    max_bytes: int = MAX_BATCH_BYTES,
    answers: DataFrame | None = None,
) -> DataFrame:
    """One row per record of accepted documents: lineage, landed line, delivery
    batch and the four arrival folders. Built on the encoded documents, so each
    record is serialised once. With the delivery service's ``answers``, only
    records that it took are kept."""
    docs = encoded_documents(responses, max_records=max_records, max_bytes=max_bytes)
    carried = ["response_id", "requested_at"]
    if answers is not None:
        docs = with_deliveries(docs, answers)
        carried += ["sent", "refused"]
    rows = batch_rows(docs, *carried).select(*carried, "batch_no", "first", F.posexplode("lines").alias("k", "payload"))
    rows = rows.withColumn("position", F.col("first") + F.col("k"))
    if answers is not None:
        rows = rows.filter((F.col("position") < F.col("sent")) & ~F.array_contains("refused", F.col("position")))
    return rows.select(
        "response_id",
        "position",
        landed_line(F.col("payload"), F.col("response_id"), F.col("position")).alias("line"),
        "batch_no",
        *hour_folders(F.col("requested_at")),
    )


def write_landing(records: DataFrame, landing_path: str) -> None:
    """Append landed lines under partition_0..3 folders; existing folders keep their files.

    An hourly run lands one folder, written by every task in parallel with no
    shuffle; a backfill spanning many hours leaves small files per task and
    folder, which ``plans.compaction`` rewrites into a few large ones.
    """
    lines = records.select(F.col("line").alias("value"), *PARTITIONS)
    lines.write.mode("append").partitionBy(*PARTITIONS).text(landing_path)


def document_outcomes(responses: DataFrame) -> DataFrame:
    """One small row per status-200 response: its verdict and the records it submits."""
    docs = checked_documents(responses).select(
        "response_id",
        "feed",
        "window_start",
        "stage",
        "reason",
        "position",
        "accepted",
        F.when(F.col("accepted"), F.size("features")).cast("bigint").alias("records"),
    )
    return materialize(docs)


def processed_responses(responses: DataFrame, *carry: str) -> DataFrame:
    """One row per response, answered or not, from one pass over its document:
    the verdict, the number of ``records`` and their ``lines`` when accepted."""
    answered = F.coalesce(F.col("status") == OK_STATUS, F.lit(False))
    decoded = responses.select(
        *RESPONSE_COLUMNS, *carry, answered.alias("answered"), one_object(F.when(answered, F.col("body"))).alias("doc")
    )
    docs = with_header(check(decoded.withColumn("parsed", F.col("doc").isNotNull())))
    record = lambda f: encode_line(F.struct(*record_columns(f, F.col("generated"), F.col("bbox"))))
    line = lambda f, i: landed_line(record(f), F.col("response_id"), i)
    features = F.when(F.col("accepted"), F.col("features"))
    rejected = [F.when(F.col("answered"), F.col(name)).alias(name) for name in ("stage", "reason", "position")]
    return materialize(
        docs.select(
            *RESPONSE_COLUMNS, *carry, "answered", "accepted", *rejected,
            F.coalesce(F.size(features), F.lit(0)).cast("bigint").alias("records"),
            F.transform(features, line).alias("lines"),
        )
    )


def ingest(
    spark: SparkSession,
    responses: DataFrame,
    landing_path: str,
    quarantine_path: str,
    report_path: str,
    answers: DataFrame | None = None,
) -> None:
    """Run the ingest job over ``responses`` into the three given folders; with
    the delivery service's ``answers``, land only what it took.

    Two passes over the documents: one lands the lines, one writes the small
    per-document outcomes, from which the quarantine rows and the submitted
    counts are then split without touching the documents again.
    """
    write_landing(landing_records(responses, answers=answers), landing_path)
    outcomes_path = f"{report_path.rstrip('/')}.outcomes"
    document_outcomes(responses).write.mode("overwrite").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    outcomes.filter(~F.col("accepted")).select(
        "response_id", "feed", "window_start", "stage", "reason", "position"
    ).write.mode("append").parquet(quarantine_path)
    outcomes.filter("accepted").select("response_id", "feed", "window_start", "records").write.mode(
        "append"
    ).parquet(report_path)


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """Landed lines read back with their lineage and typed record fields."""
    from quakelake.operators.landing import decode_lines, record_of
    from quakelake.functions.json_values import field, lax_long

    lines = decode_lines(landing_files.read_keyed(spark, landing_path))
    value = F.col("value")
    return lines.filter("parsed").select(
        lax_long(field(value, "response_id")).alias("response_id"),
        lax_long(field(value, "position")).cast("int").alias("position"),
        *record_of(value),
        *PARTITIONS,
    )


def ingest_feed_to_landing(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job into fresh folders and return the landed records read back."""
    folder = scratch_dir(spark, "ingest_feed_to_landing")
    ingest(spark, feed_responses(spark, root), f"{folder}/landing", f"{folder}/rejects", f"{folder}/delivered")
    return read_landed(spark, f"{folder}/landing")


def landing_write(spark: SparkSession, root: str) -> DataFrame:
    """Append the records of accepted documents under arrival-hour folders and
    report, per folder read back, the lines and distinct responses."""
    folder = scratch_dir(spark, "landing_write")
    write_landing(landing_records(feed_responses(spark, root)), f"{folder}/landing")
    back = read_landed(spark, f"{folder}/landing")
    return back.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("response_id").alias("responses")
    )


def run_report(responses: DataFrame, answers: DataFrame) -> DataFrame:
    """How each ingest run ended, with its batches and records sent and delivered.

    Batches are counted on the row that holds the document, so its records are
    never spread out.
    """
    answered = F.when(F.col("status") == OK_STATUS, F.struct("attempt", "response_id"))
    runs = responses.groupBy("fetch_run_id").agg(F.min(answered)["response_id"].alias("response_id"))
    sent = F.col("sent")
    docs = with_deliveries(encoded_documents(responses), answers).select(
        "response_id",
        F.when(sent > 0, F.size(F.filter("starts", lambda start: start < sent))).otherwise(0).alias("batches"),
        sent.cast("bigint").alias("submitted"),
        (sent - F.size("refused")).cast("bigint").alias("delivered"),
    )
    outcome = (
        F.when(F.col("response_id").isNull(), "fetch_failed")
        .when(F.col("submitted").isNull(), "rejected")
        .when(F.col("delivered") < F.col("submitted"), "delivery_failed")
        .otherwise("succeeded")
    )
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("batches", "submitted", "delivered")]
    return runs.join(docs, "response_id", "left").select("fetch_run_id", "response_id", outcome.alias("outcome"), *counts)


def ingest_run_report(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every ingest run, from fetch through validation to delivery."""
    return run_report(feed_responses(spark, root), delivery_responses(spark, root))
