"""Time expressions that do not depend on the session time zone.

All folder levels, dates and period starts are defined in UTC. Spark's
``date_format`` and date casts follow ``spark.sql.session.timeZone``, so these
helpers work from epoch microseconds instead and give the same answer in any
session.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def hour_folders(ts: Column) -> list[Column]:
    """Zero-padded UTC year, month, day and hour of ``ts`` as four strings,
    aliased partition_0 to partition_3."""
    d = utc_date(ts)
    return [
        F.lpad(F.year(d).cast("string"), 4, "0").alias("partition_0"),
        F.lpad(F.month(d).cast("string"), 2, "0").alias("partition_1"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0").alias("partition_2"),
        F.lpad(utc_hour(ts).cast("string"), 2, "0").alias("partition_3"),
    ]


def period_start(ts: Column, period_seconds: Column | int) -> Column:
    """Start of the epoch-aligned tumbling period of ``period_seconds`` holding ``ts``."""
    period = F.lit(period_seconds) if isinstance(period_seconds, int) else period_seconds
    width = period.cast("bigint") * _MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_SECOND))


def utc_instant(text: str | datetime) -> Column:
    """A timestamp literal for an ISO-8601 instant ('2026-04-01T00:00:00Z'); a
    value without an offset is read as UTC."""
    if isinstance(text, datetime):
        moment = text
    else:
        moment = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * _MICROS_PER_SECOND + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def ingest_date(p0: Column, p1: Column, p2: Column) -> Column:
    """Integer yyyyMMdd from three folder levels when their concatenation is
    exactly eight ASCII digits; null otherwise (any null part included)."""
    joined = F.concat(p0, p1, p2)
    return F.when(F.regexp_like(joined, F.lit(r"^[0-9]{8}\z")), joined.cast("int"))
