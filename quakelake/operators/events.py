"""Seismic events rebuilt from landed lines and from the warehouse table.

An event is a distinct pair of the text properties ``net`` and ``code``. Its
rows are reduced by aggregates that combine before the shuffle, so an event
revised very often never gathers in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.functions.json_values import DECIMAL_TEXT, field, is_number, is_string, lax_long
from quakelake.operators.documents import materialize
from quakelake.operators.landing import decode_lines
from quakelake.sources.tables import landing_lines, warehouse_current

EARTH_RADIUS_KM = 6371.0
DAY_MS = 86_400_000

# Epoch milliseconds from which on a timestamp no longer fits in microseconds.
_MS_LIMIT = 9.2e15


def _text(props: Column, name: str) -> Column:
    value = field(props, name)
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def _number(props: Column, name: str, as_type: str = "double") -> Column:
    value = field(props, name)
    return F.when(is_number(value), F.try_variant_get(value, "$", as_type))


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def _lax_number(props: Column, name: str) -> Column:
    """A number, or text that holds a decimal number between white space."""
    text = _trimmed(_text(props, name))
    return F.coalesce(_number(props, name), F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def _label(props: Column, name: str) -> Column:
    """Text in lower case without outer white space; 'none' and empty text are missing."""
    text = F.lower(_trimmed(_text(props, name)))
    return F.when(~text.isin("", "none"), text)


def _warehouse_events(table: DataFrame) -> DataFrame:
    """Warehouse rows that name an event, with their properties decoded."""
    props = F.col("props")
    decoded = materialize(table.select("generated", "geometry_coordinates", F.try_parse_json("properties").alias("props")))
    named = decoded.select(_text(props, "net").alias("net"), _text(props, "code").alias("code"), *decoded.columns)
    return materialize(named, F.col("net").isNotNull() & F.col("code").isNotNull())


def typed_events(table: DataFrame) -> DataFrame:
    """One typed row per event of a warehouse table.

    Only an event's rows with the greatest ``updated``, then ``generated``
    count; each column takes its greatest value among them.
    """
    props = F.col("props")
    time = _lax_number(props, "time")
    values = {
        "event_time": F.when(F.abs(time) < _MS_LIMIT, F.timestamp_millis(time.try_cast("bigint"))),
        **{name: F.get("geometry_coordinates", F.lit(k)) for k, name in enumerate(("longitude", "latitude", "depth"))},
        **{name: _lax_number(props, name) for name in ("mag", "felt", "nst")},
        "mag_type": _label(props, "magType"),
        "event_type": _label(props, "type"),
        "status": _label(props, "status"),
        "alert": _label(props, "alert"),
    }
    rows = _warehouse_events(table).select(
        "net", "code", _lax_number(props, "updated").alias("updated"), "generated", *[v.alias(k) for k, v in values.items()]
    )
    versions = rows.groupBy("net", "code", "updated", "generated").agg(*[F.max(name).alias(name) for name in values])
    latest = F.max_by(F.struct(*values), F.struct("updated", "generated")).alias("latest")
    return versions.groupBy("net", "code").agg(latest).select("net", "code", "latest.*")


def event_analysis_table(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse table as one typed row per event, ready for analysis."""
    return typed_events(warehouse_current(spark, root))


def event_versions(lines: DataFrame) -> DataFrame:
    """Every version of every landed event: which magnitude and status held from when to when."""
    props = F.col("props")
    order = ("generated", "arrival_ts", "file_path", "line_no")
    decoded = decode_lines(lines).select(
        lax_long(field(F.col("value"), "generated")).alias("generated"), field(F.col("value"), "properties").alias("props"), *order[1:]
    )
    rows = materialize(decoded).select(
        _text(props, "net").alias("net"),
        _text(props, "code").alias("code"),
        _number(props, "updated", "bigint").alias("valid_from_ms"),
        F.struct(_number(props, "mag").alias("mag"), _text(props, "status").alias("status")).alias("held"),
        *order,
    )
    named = materialize(rows, F.col("net").isNotNull() & F.col("code").isNotNull() & F.col("valid_from_ms").isNotNull())
    versions = named.groupBy("net", "code", "valid_from_ms").agg(F.max_by("held", F.struct(*order)).alias("held"))
    history = Window.partitionBy("net", "code").orderBy("valid_from_ms")
    return versions.select(
        "net",
        "code",
        F.row_number().over(history).alias("version"),
        "valid_from_ms",
        F.lead("valid_from_ms").over(history).alias("valid_to_ms"),
        "held.mag",
        "held.status",
    )


def event_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Each event's revision history, rebuilt from everything landed."""
    return event_versions(landing_lines(spark, root))


# ---------------------------------------------------------------------------
# Aftershocks: windows in space and time that widen with the mainshock's magnitude
# ---------------------------------------------------------------------------


def reach_km(mag: Column) -> Column:
    """How far from a mainshock its aftershocks lie."""
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    """How long after a mainshock its aftershocks come."""
    return F.pow(F.lit(10.0), F.when(mag < 6.5, 0.5409 * mag - 0.547).otherwise(0.032 * mag + 2.7389))


# Mainshocks are sorted into classes by magnitude, rounded up: 0 and below, 1, ..., 10, and all above.
# Class k has cells as high as the reach at magnitude k, and as long as its longest time.
_TOP = 11
_CELL_DEGREES = [math.degrees(10 ** (0.1238 * k + 0.983) / EARTH_RADIUS_KM) * 1.001 for k in range(_TOP)] + [180.0]
_CELL_DAYS = [
    1.001 * max(10 ** (0.5409 * min(k, 6.5) - 0.547), 10 ** (0.032 * k + 2.7389) if k > 6.5 else 0) for k in range(_TOP)
] + [1e12]


def _class_of(mag: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(_TOP), F.ceil(mag))).cast("int")


def _of_class(values: list[float], k: Column) -> Column:
    return F.element_at(F.lit(values), k + 1)


def _row(latitude: Column, k: Column) -> Column:
    return F.floor((latitude + 90) / _of_class(_CELL_DEGREES, k))


def _columns(row: Column, k: Column) -> Column:
    """Number of cells around the globe in a row: each is as wide as the reach at
    the row's far neighbour, where degrees of longitude are shortest."""
    high = _of_class(_CELL_DEGREES, k)
    farthest = F.greatest(F.abs((row - 1) * high - 90), F.abs((row + 2) * high - 90))
    sine = F.sin(F.radians(F.least(high, F.lit(90.0)))) / F.cos(F.radians(F.least(farthest, F.lit(89.9))))
    wide = F.degrees(F.asin(F.least(sine, F.lit(1.0))))
    return F.when((farthest >= 89.9) | (sine >= 1), F.lit(1)).otherwise(F.floor(360 / wide)).cast("long")


def _column(longitude: Column, columns: Column) -> Column:
    return F.pmod(F.floor((longitude + 180) / 360 * columns), columns)


def _distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def located_events(table: DataFrame) -> DataFrame:
    """(net, code, mag, time, lon, lat) of each event with a magnitude, a time and a valid place, from its latest row."""
    props = F.col("props")
    order = ("generated", "time", "mag", "lon", "lat")
    rows = _warehouse_events(table).select(
        "net",
        "code",
        "generated",
        _number(props, "time").alias("time"),
        _number(props, "mag").alias("mag"),
        F.get("geometry_coordinates", F.lit(0)).alias("lon"),
        F.get("geometry_coordinates", F.lit(1)).alias("lat"),
    )
    complete = F.col("time").isNotNull() & F.col("mag").isNotNull() & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    latest = materialize(rows, complete).groupBy("net", "code").agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select("net", "code", *[f"latest.{name}" for name in order[1:]])


def with_mainshocks(events: DataFrame) -> DataFrame:
    """Located events with ``main``: the strongest event that reaches each, then the earliest; null if none does.

    Events meet in cells of space and time. A mainshock goes to the cells around
    its own, in the grid of its class; an event looks into one cell of each class
    that holds a mainshock and may hold a stronger one.
    """
    k, row = F.col("class"), F.col("row")
    main = events.select(*[F.col(name).alias(f"main_{name}") for name in events.columns], _class_of(F.col("mag")).alias("class"))
    near = F.sequence(F.lit(-1), F.lit(1))
    main = main.select("*", F.explode(near).alias("step")).withColumn("row", _row(F.col("main_lat"), k) + F.col("step"))
    main = main.withColumn("columns", _columns(row, k))
    around = F.transform(near, lambda step: F.pmod(_column(F.col("main_lon"), F.col("columns")) + step, F.col("columns")))
    main = main.withColumn("column", F.explode(F.array_distinct(around)))
    period = F.floor(F.col("main_time") / DAY_MS / _of_class(_CELL_DAYS, k))
    main = main.withColumn("period", F.explode(F.array(period, period + 1))).drop("step", "columns")

    # At most one row for each of the twelve classes.
    held = F.broadcast(events.select(_class_of(F.col("mag")).alias("class")).distinct())
    looking = events.withColumn("class", F.explode(F.sequence(_class_of(F.col("mag")), F.lit(_TOP)))).join(held, "class")
    looking = looking.withColumn("row", _row(F.col("lat"), k))
    looking = looking.withColumn("column", _column(F.col("lon"), _columns(row, k)))
    looking = looking.withColumn("period", F.floor(F.col("time") / DAY_MS / _of_class(_CELL_DAYS, k)))

    later = F.col("time") - F.col("main_time")
    apart = _distance_km(F.col("lon"), F.col("lat"), F.col("main_lon"), F.col("main_lat"))
    met = looking.join(main, ["class", "row", "column", "period"]).where(
        (F.col("main_mag") > F.col("mag"))
        & (later > 0)
        & (later <= reach_days(F.col("main_mag")) * DAY_MS)
        & (apart <= reach_km(F.col("main_mag")))
    )
    # The least of these is the strongest mainshock, then the earliest.
    choice = F.struct((-F.col("main_mag")).alias("weak"), "main_time", "main_net", "main_code")
    links = met.select(*events.columns, choice.alias("main"))
    alone = events.withColumn("main", F.lit(None).cast(links.schema["main"].dataType))
    return links.unionByName(alone).groupBy(*events.columns).agg(F.min("main").alias("main"))


def link_aftershocks(events: DataFrame) -> DataFrame:
    """Each located event with the names of its mainshock, if any."""
    return with_mainshocks(events).select("net", "code", "mag", "main.main_net", "main.main_code")


def aftershock_links(spark: SparkSession, root: str) -> DataFrame:
    """Independent earthquakes of the warehouse told apart from aftershocks, which name their mainshock."""
    return link_aftershocks(located_events(warehouse_current(spark, root)))
