"""Structural validation of feed documents, features and flat records.

Each check is a column expression that yields the first failing reason, or
null when the value passes, so a table of documents splits into accepted rows
and rejects with a reason without leaving the JVM. The rules are lax in the
same way as the feed model: numbers may arrive as numeric strings, unknown
keys are allowed, and type names, coordinate counts and ranges are not
checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakelake.functions.json_values import (
    all_numeric,
    as_array,
    field,
    is_absent_or_null,
    is_array,
    is_lax_integer,
    is_object,
    is_string_or_number,
    lax_double_array,
    lax_long,
    lax_text,
)

# Reasons, in the order the checks run.
ENVELOPE_REASONS = ("unparseable", "type", "metadata", "features", "bbox")
FEATURE_REASONS = ("feature", "type", "geometry", "geometry_type", "coordinates", "properties", "id")
RECORD_REASONS = ("generated", "geometry_type", "coordinates")

# Header fields typed as integers, and those typed as text.
INTEGER_HEADER_FIELDS = ("generated", "status", "count")
TEXT_HEADER_FIELDS = ("url", "title", "api")
HEADER_FIELDS = ("generated", "url", "title", "status", "api", "count")


def _optional(x: Column, check: Column) -> Column:
    return is_absent_or_null(x) | check


def metadata_ok(meta: Column) -> Column:
    """The header is an object whose known fields, when given, have usable types."""
    ok = is_object(meta)
    for name in INTEGER_HEADER_FIELDS:
        value = field(meta, name)
        ok = ok & _optional(value, is_lax_integer(value))
    for name in TEXT_HEADER_FIELDS:
        value = field(meta, name)
        ok = ok & _optional(value, is_string_or_number(value))
    return F.coalesce(ok, F.lit(False))


def envelope_reason(doc: Column) -> Column:
    """First failing envelope check of a parsed body, or null when it passes."""
    bbox = field(doc, "bbox")
    return (
        F.when(doc.isNull() | ~is_object(doc), F.lit("unparseable"))
        .when(~is_string_or_number(field(doc, "type")), F.lit("type"))
        .when(~metadata_ok(field(doc, "metadata")), F.lit("metadata"))
        .when(~F.coalesce(is_array(field(doc, "features")), F.lit(False)), F.lit("features"))
        .when(~F.coalesce(_optional(bbox, all_numeric(bbox)), F.lit(False)), F.lit("bbox"))
    )


def feature_reason(f: Column) -> Column:
    """First failing check of one element of ``features``, or null."""
    geometry = field(f, "geometry")
    properties = field(f, "properties")
    feature_id = field(f, "id")
    return (
        F.when(~is_object(f), F.lit("feature"))
        .when(~is_string_or_number(field(f, "type")), F.lit("type"))
        .when(~is_object(geometry), F.lit("geometry"))
        .when(~is_string_or_number(field(geometry, "type")), F.lit("geometry_type"))
        .when(~all_numeric(field(geometry, "coordinates")), F.lit("coordinates"))
        .when(~F.coalesce(_optional(properties, is_object(properties)), F.lit(False)), F.lit("properties"))
        .when(~F.coalesce(_optional(feature_id, is_string_or_number(feature_id)), F.lit(False)), F.lit("id"))
    )


def record_generated(doc: Column) -> Column:
    """``metadata.generated`` read as an integer."""
    return lax_long(field(field(doc, "metadata"), "generated"))


def record_geometry_type(f: Column) -> Column:
    return lax_text(field(field(f, "geometry"), "type"))


def record_coordinates(f: Column) -> Column:
    return lax_double_array(field(field(f, "geometry"), "coordinates"))


def record_reason(generated: Column, f: Column) -> Column:
    """First missing required field of the flat record built from ``f``, or null."""
    return (
        F.when(generated.isNull(), F.lit("generated"))
        .when(record_geometry_type(f).isNull(), F.lit("geometry_type"))
        .when(record_coordinates(f).isNull(), F.lit("coordinates"))
    )


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst inlines a derived column into every expression that refers to
    it, so a chain of verdicts that each use the previous one twice grows
    exponentially. Binding through a one-element ``transform`` keeps every
    step evaluated once per row.
    """
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


def first_failure(reasons: Column) -> Column:
    """``struct(pos, reason)`` of the first non-null entry of ``reasons``
    (position from 0), or null when every entry is null or the array is null."""
    tagged = F.transform(reasons, lambda r, i: F.struct(i.cast("int").alias("pos"), r.alias("reason")))
    return F.try_element_at(F.filter(tagged, lambda t: t["reason"].isNotNull()), F.lit(1))


def document_verdict(doc: Column) -> Column:
    """Every verdict about one decoded document, as a struct.

    Fields: ``envelope_reason``; ``features`` (array of variants, when the
    envelope passes); ``generated`` (header field as an integer);
    ``feature_reasons`` (first failure per element); ``feature_fail`` and
    ``record_fail`` (struct of pos and reason of the first failure);
    ``record_reasons``; ``stage``, ``reason`` and ``position`` of the
    rejection; ``accepted``.
    """

    def with_records(s: Column) -> Column:
        ffail = s["feature_fail"]
        rreasons = F.when(
            s["envelope_reason"].isNull() & ffail.isNull(),
            F.transform(s["features"], lambda f: record_reason(s["generated"], f)),
        )
        return let(
            F.struct(
                s["envelope_reason"].alias("envelope_reason"),
                s["features"].alias("features"),
                s["generated"].alias("generated"),
                s["feature_reasons"].alias("feature_reasons"),
                ffail.alias("feature_fail"),
                rreasons.alias("record_reasons"),
            ),
            finish,
        )

    def finish(s: Column) -> Column:
        return let(
            F.struct(
                s["envelope_reason"].alias("envelope_reason"),
                s["features"].alias("features"),
                s["generated"].alias("generated"),
                s["feature_reasons"].alias("feature_reasons"),
                s["feature_fail"].alias("feature_fail"),
                s["record_reasons"].alias("record_reasons"),
                first_failure(s["record_reasons"]).alias("record_fail"),
            ),
            outcome,
        )

    def outcome(s: Column) -> Column:
        env, ffail, rfail = s["envelope_reason"], s["feature_fail"], s["record_fail"]
        stage = (
            F.when(env.isNotNull(), F.lit("envelope"))
            .when(ffail.isNotNull(), F.lit("feature"))
            .when(rfail.isNotNull(), F.lit("record"))
        )
        return F.struct(
            env.alias("envelope_reason"),
            s["features"].alias("features"),
            s["generated"].alias("generated"),
            s["feature_reasons"].alias("feature_reasons"),
            ffail.alias("feature_fail"),
            s["record_reasons"].alias("record_reasons"),
            rfail.alias("record_fail"),
            stage.alias("stage"),
            F.coalesce(env, ffail["reason"], rfail["reason"]).alias("reason"),
            F.coalesce(ffail["pos"], rfail["pos"]).alias("position"),
            (env.isNull() & ffail.isNull() & rfail.isNull()).alias("accepted"),
        )

    def with_features(s: Column) -> Column:
        return let(
            F.struct(
                s["envelope_reason"].alias("envelope_reason"),
                s["features"].alias("features"),
                s["generated"].alias("generated"),
                s["feature_reasons"].alias("feature_reasons"),
                first_failure(s["feature_reasons"]).alias("feature_fail"),
            ),
            with_records,
        )

    def with_envelope(s: Column) -> Column:
        ok = s["envelope_reason"].isNull()
        return let(
            F.struct(
                s["envelope_reason"].alias("envelope_reason"),
                F.when(ok, as_array(field(s["doc"], "features"))).alias("features"),
                F.when(ok, record_generated(s["doc"])).alias("generated"),
            ),
            lambda t: with_features(
                F.struct(
                    t["envelope_reason"].alias("envelope_reason"),
                    t["features"].alias("features"),
                    t["generated"].alias("generated"),
                    F.transform(t["features"], feature_reason).alias("feature_reasons"),
                )
            ),
        )

    return let(F.struct(doc.alias("doc"), envelope_reason(doc).alias("envelope_reason")), with_envelope)
