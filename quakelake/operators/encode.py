"""Encoding flat records as JSON lines and packing them into delivery batches.

Packing is sequential within a document: a record joins the open batch unless
that batch already holds ``max_records`` records or the record's bytes would
push it past ``max_bytes``. Because the running size resets at every flush,
no window function can express it; instead each document's line sizes are
folded with the ``aggregate`` higher-order function on the row that already
holds the document, so packing runs in the JVM with no shuffle and never
gathers more than one document anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.operators.documents import checked_documents, materialize, record_columns, with_header
from quakelake.sources.tables import feed_responses

# Delivery caps of the record stream: records and bytes per batch.
MAX_BATCH_RECORDS = 498
MAX_BATCH_BYTES = 4_000_000

# JSON writer option that keeps null fields as explicit nulls.
KEEP_NULLS = {"ignoreNullFields": "false"}

RECORD_FIELDS = ("generated", "properties", "geometry_type", "geometry_coordinates", "bbox")


def encode_line(record: Column) -> Column:
    """One JSON object per record struct, nulls written as null."""
    return F.to_json(record, KEEP_NULLS)


def line_bytes(line: Column) -> Column:
    """UTF-8 size of a line plus its newline."""
    return (F.octet_length(line) + 1).cast("int")


def batch_starts(sizes: Column, max_records: int = MAX_BATCH_RECORDS, max_bytes: int = MAX_BATCH_BYTES) -> Column:
    """Positions (from 0) at which each batch starts, for records of ``sizes``
    bytes taken in order. A batch closes before a record when it already has
    ``max_records`` records or the record would take it past ``max_bytes``;
    an oversized record therefore travels alone, and no batch is empty."""
    init = F.struct(
        F.lit(0).alias("i"),
        F.lit(0).alias("n"),
        F.lit(0).cast("bigint").alias("size"),
        F.array(F.lit(0)).alias("starts"),
    )

    def step(acc: Column, x: Column) -> Column:
        flush = (acc["n"] > 0) & ((acc["n"] >= max_records) | (acc["size"] + x > max_bytes))
        return F.struct(
            (acc["i"] + 1).alias("i"),
            F.when(flush, F.lit(1)).otherwise(acc["n"] + 1).alias("n"),
            F.when(flush, x.cast("bigint")).otherwise(acc["size"] + x).alias("size"),
            F.when(flush, F.array_append(acc["starts"], acc["i"])).otherwise(acc["starts"]).alias("starts"),
        )

    return F.when(F.size(sizes) > 0, F.aggregate(sizes, init, step, lambda acc: acc["starts"]))


def batch_rows(docs: DataFrame, *carry: str) -> DataFrame:
    """One row per delivery batch of encoded documents: ``batch_no``, the position
    ``first`` of its first record, its ``lines`` and their ``line_bytes``."""

    def one_batch(start: Column, k: Column) -> Column:
        count = F.coalesce(F.try_element_at("starts", k + 2), F.size("lines")) - start
        parts = [F.slice(name, start + 1, count).alias(name) for name in ("lines", "line_bytes")]
        return F.struct(k.alias("batch_no"), start.alias("first"), *parts)

    return docs.select(*carry, F.inline(F.transform("starts", one_batch)))


def encoded_documents(
    responses: DataFrame, max_records: int = MAX_BATCH_RECORDS, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """One row per accepted document with its encoded ``lines``, their
    ``line_bytes`` and the batch ``starts``; carries feed, window and arrival."""
    docs = with_header(checked_documents(responses))
    docs = materialize(
        docs.select(
            "response_id",
            "feed",
            "window_start",
            "requested_at",
            F.transform(
                F.when(F.col("accepted"), F.col("features")),
                lambda f: encode_line(F.struct(*record_columns(f, F.col("generated"), F.col("bbox")))),
            ).alias("lines"),
        ),
        F.col("lines").isNotNull(),
    )
    docs = docs.withColumn("line_bytes", F.transform("lines", line_bytes))
    return materialize(docs.withColumn("starts", batch_starts(F.col("line_bytes"), max_records, max_bytes)))


def encoded_lines(responses: DataFrame, **caps) -> DataFrame:
    """One row per record: response, ``position``, ``line``, ``line_bytes`` and ``batch_no``."""
    carried = ("response_id", "feed", "window_start", "requested_at")
    rows = batch_rows(encoded_documents(responses, **caps), *carried).select(
        *carried, "batch_no", "first", F.posexplode(F.arrays_zip("lines", "line_bytes")).alias("k", "rec")
    )
    return rows.select(
        *carried,
        (F.col("first") + F.col("k")).alias("position"),
        F.col("rec.lines").alias("line"),
        F.col("rec.line_bytes").alias("line_bytes"),
        "batch_no",
    )


def batch_summary(docs: DataFrame) -> DataFrame:
    """Per document: records, batches, and the largest batch by records and bytes,
    computed from the start positions without regrouping the records."""
    n = F.size("line_bytes")

    def one_batch(start: Column, k: Column) -> Column:
        end = F.coalesce(F.try_element_at(F.col("starts"), k + 2), n)
        count = end - start
        size = F.aggregate(
            F.slice(F.col("line_bytes"), start + 1, count), F.lit(0).cast("bigint"), lambda a, b: a + b
        )
        return F.struct(count.alias("records"), size.alias("bytes"))

    batches = F.transform("starts", one_batch)
    return docs.filter(n > 0).select(
        "response_id",
        n.cast("bigint").alias("records"),
        F.size("starts").cast("int").alias("batches"),
        F.array_max(F.transform(batches, lambda b: b["records"])).cast("int").alias("max_batch_records"),
        F.array_max(F.transform(batches, lambda b: b["bytes"])).alias("max_batch_bytes"),
    )


def ndjson_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each flat record of accepted documents as one JSON line with its byte size."""
    return encoded_lines(feed_responses(spark, root)).select("response_id", "position", "line", "line_bytes")


def batch_pack(spark: SparkSession, root: str) -> DataFrame:
    """Delivery batch of every encoded record under the record and byte caps."""
    return encoded_lines(feed_responses(spark, root)).select("response_id", "position", "line_bytes", "batch_no")


def batch_size_report(spark: SparkSession, root: str) -> DataFrame:
    """How each accepted document's records split into delivery batches."""
    return batch_summary(encoded_documents(feed_responses(spark, root)))
