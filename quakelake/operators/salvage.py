"""Events lost with a rejected document: one bad feature rejects all features beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.json_values import field, is_number, lax_text
from quakelake.operators.documents import checked_documents, materialize, record_columns, with_header, with_properties_text
from quakelake.sources.tables import feed_responses


def salvaged_events(responses: DataFrame) -> DataFrame:
    """The latest flat record of every event that only rejected documents hold.

    Counts features that are valid themselves, from documents with a valid
    envelope that another feature spoilt. Features without an id give no row,
    as nothing tells whether an accepted document has them. Each document is
    read once: features of accepted ones only mark their ids as held.
    """
    spoilt = F.col("feature_fail").isNotNull() & F.col("generated").isNotNull()
    docs = with_header(checked_documents(responses)).where(F.col("accepted") | spoilt)
    rows = docs.select(
        "response_id", "generated", "bbox", "accepted", "feature_reasons", F.posexplode("features").alias("position", "feature")
    )
    rows = materialize(rows.where(F.col("accepted") | F.get("feature_reasons", F.col("position")).isNull()).drop("feature_reasons"))
    feature = F.col("feature")
    updated = field(field(feature, "properties"), "updated")
    rows = rows.select(
        lax_text(field(feature, "id")).alias("feature_id"),
        "accepted",
        "response_id",
        "position",
        F.when(is_number(updated), F.try_variant_get(updated, "$", "double")).alias("updated"),
        *record_columns(feature, F.col("generated"), F.col("bbox")),
    )
    rows = with_properties_text(materialize(rows, F.col("feature_id").isNotNull()))
    record = ["response_id", "position", "generated", "properties", "geometry_type", "geometry_coordinates", "bbox"]
    order = F.struct("updated", "generated", "response_id", -F.col("position"))
    latest = F.max_by(F.struct(*record), F.when(~F.col("accepted"), order)).alias("latest")
    events = rows.groupBy("feature_id").agg(F.bool_or("accepted").alias("held"), latest)
    return events.where(~F.col("held")).select("feature_id", "latest.*")


def salvage_rejected_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of rejected documents that no accepted document brought, ready to land."""
    return salvaged_events(feed_responses(spark, root))
