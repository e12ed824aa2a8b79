"""Feed documents: decode, validate whole, explode and flatten.

A fetched body is decoded once into a ``VARIANT``. Every verdict about the
document (envelope, each feature, each flat record) is computed on that one
row with array higher-order functions, so validation needs no shuffle and no
Python: a document is accepted or rejected whole in the task that read it.
Accepted documents are then exploded to one row per feature, in array order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.json_values import as_array, field, is_object, kind, lax_double_array, lax_long, lax_text, number_text, one_object
from quakelake.operators import validate as V
from quakelake.sources.tables import feed_responses

# Response columns carried along with each document.
RESPONSE_COLUMNS = ("response_id", "fetch_run_id", "feed", "window_start", "window_end", "requested_at")

OK_STATUS = 200

# Pieces per task slot when a small input is spread over the cluster; more
# pieces even out very large documents but add task overhead.
SPREAD_FACTOR = 1


def fetched_bodies(responses: DataFrame) -> DataFrame:
    """Answered attempts (status 200) whose body should hold a document."""
    return responses.filter(F.col("status") == OK_STATUS)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has task
    slots (a single small file), so decoding runs on every core. Large inputs
    already arrive in many splits and pass through untouched."""
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots * SPREAD_FACTOR)
    return df


def decode(responses: DataFrame) -> DataFrame:
    """One row per status-200 response: ``doc`` is the body as a JSON object
    (null when the body is not exactly one valid object) and ``parsed`` says so."""
    return spread(fetched_bodies(responses)).select(
        *RESPONSE_COLUMNS,
        one_object(F.col("body")).alias("doc"),
    ).withColumn("parsed", F.col("doc").isNotNull())


VERDICT_FIELDS = (
    "envelope_reason",
    "features",
    "generated",
    "feature_reasons",
    "feature_fail",
    "record_reasons",
    "record_fail",
    "stage",
    "reason",
    "position",
    "accepted",
)


def check(decoded: DataFrame) -> DataFrame:
    """Add every verdict of :func:`validate.document_verdict` as columns."""
    v = decoded.withColumn("verdict", V.document_verdict(F.col("doc")))
    return materialize(v.select(*decoded.columns, *[F.col("verdict")[name].alias(name) for name in VERDICT_FIELDS]))


def materialize(df: DataFrame, keep: Column | None = None) -> DataFrame:
    """Rows of ``df`` (those where ``keep`` holds, when given), passed through a
    generator. Catalyst neither pushes predicates below a generator nor
    splits its input, so every column of ``df`` is computed exactly once per
    row instead of being re-derived for each field or pushed-down filter."""
    row = F.array(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.inline(row if keep is None else F.when(keep, row)))


def checked_documents(responses: DataFrame) -> DataFrame:
    """Decode and check every status-200 response."""
    return check(decode(responses))


def accepted_documents(responses: DataFrame) -> DataFrame:
    return materialize(checked_documents(responses), F.col("accepted"))


def record_columns(feature: Column, generated: Column, bbox: Column) -> list[Column]:
    """The flat five-field record of a feature: header ``generated``, the
    feature's ``properties``, its geometry type and coordinates, and the
    document's ``bbox``. Properties stay a variant (null when absent or null)."""
    props = field(feature, "properties")
    return [
        generated.alias("generated"),
        F.when(is_object(props), props).alias("properties"),
        V.record_geometry_type(feature).alias("geometry_type"),
        V.record_coordinates(feature).alias("geometry_coordinates"),
        bbox.alias("bbox"),
    ]


def with_header(docs: DataFrame) -> DataFrame:
    """Document-level values that every record of a document shares, taken
    before the explode so the (possibly large) document is never copied onto
    its feature rows: ``bbox`` as doubles and ``count`` as an integer."""
    doc = F.col("doc")
    return docs.withColumn("bbox", lax_double_array(field(doc, "bbox"))).withColumn(
        "count", lax_long(field(field(doc, "metadata"), "count"))
    )


def flat_records(responses: DataFrame, *carry: str) -> DataFrame:
    """Flat records of accepted documents, one per feature, properties as a variant."""
    docs = with_header(checked_documents(responses))
    feats = docs.select(
        "response_id",
        "generated",
        "bbox",
        *carry,
        F.posexplode(F.when(F.col("accepted"), F.col("features"))).alias("position", "feature"),
    )
    return feats.select(
        "response_id",
        "position",
        *carry,
        *record_columns(F.col("feature"), F.col("generated"), F.col("bbox")),
    )


def with_properties_text(records: DataFrame) -> DataFrame:
    return records.withColumn("properties", F.to_json("properties"))


# ---------------------------------------------------------------------------
# Queries over the feed_responses table
# ---------------------------------------------------------------------------


def geojson_parse(spark: SparkSession, root: str) -> DataFrame:
    """Top-level shape of each status-200 body: parsed, type, feature count, bbox."""
    docs = decode(feed_responses(spark, root))
    doc = F.col("doc")
    doc_type = field(doc, "type")
    feats = as_array(field(doc, "features"))
    return docs.select(
        "response_id",
        "parsed",
        F.when(F.col("parsed") & (kind(doc_type) == "string"), F.try_variant_get(doc_type, "$", "string")).alias(
            "doc_type"
        ),
        F.when(F.col("parsed"), F.size(feats)).cast("int").alias("feature_count"),
        F.when(F.col("parsed"), as_array(field(doc, "bbox")).isNotNull()).alias("has_bbox"),
    ).withColumn("feature_count", F.when(F.col("feature_count") >= 0, F.col("feature_count")))


def envelope_validate(spark: SparkSession, root: str) -> DataFrame:
    """Envelope verdict of each status-200 body with the first failing check."""
    docs = decode(feed_responses(spark, root)).withColumn("reason", V.envelope_reason(F.col("doc")))
    return docs.select("response_id", F.col("reason").isNull().alias("ok"), "reason")


def feature_validate(spark: SparkSession, root: str) -> DataFrame:
    """Per-feature verdicts of documents whose envelope passes; ``doc_ok`` when all pass."""
    docs = checked_documents(feed_responses(spark, root))
    docs = docs.withColumn("doc_ok", F.col("feature_fail").isNull())
    return docs.select(
        "response_id",
        F.posexplode(F.when(F.col("envelope_reason").isNull(), F.col("feature_reasons"))).alias("position", "reason"),
        "doc_ok",
    ).select("response_id", "position", F.col("reason").isNull().alias("ok"), "reason", "doc_ok")


def record_validate(spark: SparkSession, root: str) -> DataFrame:
    """Required-field verdicts of the flat records of fully valid documents."""
    docs = checked_documents(feed_responses(spark, root))
    return docs.select("response_id", F.posexplode("record_reasons").alias("position", "reason")).select(
        "response_id", "position", F.col("reason").isNull().alias("ok"), "reason"
    )


def lax_coerce(spark: SparkSession, root: str) -> DataFrame:
    """Header integers and coordinates of accepted documents read to their declared types."""
    docs = with_header(checked_documents(feed_responses(spark, root)))
    feats = docs.select(
        "response_id",
        "generated",
        "count",
        F.posexplode(F.when(F.col("accepted"), F.col("features"))).alias("position", "feature"),
    )
    return feats.select(
        "response_id",
        "position",
        "generated",
        "count",
        V.record_coordinates(F.col("feature")).alias("geometry_coordinates"),
    )


def metadata_extract(spark: SparkSession, root: str) -> DataFrame:
    """The six typed header fields of each document with an object header,
    plus its other header keys, sorted and comma-joined."""
    docs = decode(feed_responses(spark, root)).filter("parsed")
    meta = field(F.col("doc"), "metadata")
    docs = docs.withColumn("meta", meta).filter(is_object(F.col("meta")))
    m = F.col("meta")
    keys = F.map_keys(F.try_variant_get(m, "$", "map<string,variant>"))
    extra = F.array_sort(F.filter(keys, lambda k: ~k.isin(*V.HEADER_FIELDS)))
    return docs.select(
        "response_id",
        lax_long(field(m, "generated")).alias("generated"),
        number_text(field(m, "url")).alias("url"),
        number_text(field(m, "title")).alias("title"),
        lax_long(field(m, "status")).alias("status"),
        number_text(field(m, "api")).alias("api"),
        lax_long(field(m, "count")).alias("count"),
        F.when(F.size(extra) > 0, F.array_join(extra, ",")).alias("extra_keys"),
    )


def explode_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per feature of each accepted document, in document order."""
    docs = checked_documents(feed_responses(spark, root)).withColumn("feature_count", F.size("features"))
    feats = docs.select(
        "response_id",
        "feature_count",
        F.posexplode(F.when(F.col("accepted"), F.col("features"))).alias("position", "feature"),
    )
    return feats.select(
        "response_id",
        "position",
        lax_text(field(F.col("feature"), "id")).alias("feature_id"),
        lax_text(field(F.col("feature"), "type")).alias("feature_type"),
        F.col("feature_count").cast("int").alias("feature_count"),
    )


def flatten_record(spark: SparkSession, root: str) -> DataFrame:
    """The flat five-field record of each feature of accepted documents."""
    return with_properties_text(flat_records(feed_responses(spark, root)))


def document_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows: each rejected status-200 document with stage, reason and position."""
    return rejects_of(feed_responses(spark, root))


def rejects_of(responses: DataFrame) -> DataFrame:
    docs = checked_documents(responses).select(
        "response_id", "feed", "window_start", "stage", "reason", "position", "accepted"
    )
    return materialize(docs, ~F.col("accepted")).drop("accepted")


def delivery_count(spark: SparkSession, root: str) -> DataFrame:
    """Records submitted per accepted document (counted when enqueued)."""
    return delivery_counts_of(feed_responses(spark, root))


def delivery_counts_of(responses: DataFrame) -> DataFrame:
    docs = accepted_documents(responses)
    return docs.select("response_id", "feed", "window_start", F.size("features").cast("bigint").alias("records"))
