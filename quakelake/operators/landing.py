"""Landed JSON lines: parse, deduplicate per arrival hour, and report.

A landed line is one flat record. It is decoded with ``try_parse_json``; a
line that is not exactly one JSON object (cut short, empty) is quarantined,
never guessed at. The record's ``properties`` travel as canonical JSON text
(``to_json`` of the variant sorts keys and normalises numbers), so records
that are equal as JSON values compare equal, and the whole record can be a
grouping key.

Deduplication is per arrival hour: the folder levels partition_0..3 are part
of the key, so a record landed twice in one hour gives one row and a record
landed in two hours gives two, as the downstream load expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.json_values import (
    canonical_json,
    field,
    is_absent_or_null,
    is_object,
    kind,
    lax_double_array,
    lax_long,
    lax_text,
    one_object,
)
from quakelake.functions.time_parts import ingest_date as ingest_date_of
from quakelake.functions.time_parts import utc_date
from quakelake.operators.documents import materialize, spread
from quakelake.sources.tables import landing_lines

PARTITIONS = ("partition_0", "partition_1", "partition_2", "partition_3")
RECORD_FIELDS = ("generated", "properties", "geometry_type", "geometry_coordinates", "bbox")
WAREHOUSE_COLUMNS = (*RECORD_FIELDS, "ingest_date")

# Lines landed this long after their event count as late arrivals.
LATE_ARRIVAL_HOURS = 24


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``value`` (the line as a JSON object, null when it is not one) and ``parsed``."""
    return spread(lines).withColumn("value", one_object(F.col("line"))).withColumn(
        "parsed", F.col("value").isNotNull()
    )


def record_of(value: Column) -> list[Column]:
    """The five typed record fields of a parsed line; properties as JSON text."""
    props = field(value, "properties")
    return [
        lax_long(field(value, "generated")).alias("generated"),
        F.when(~is_absent_or_null(props), canonical_json(props)).alias("properties"),
        lax_text(field(value, "geometry_type")).alias("geometry_type"),
        lax_double_array(field(value, "geometry_coordinates")).alias("geometry_coordinates"),
        lax_double_array(field(value, "bbox")).alias("bbox"),
    ]


def event_code(properties_json: Column) -> Column:
    """``properties.code`` as text, from the properties JSON text."""
    return lax_text(field(F.try_parse_json(properties_json), "code"))


def record_key(*also: str) -> Column:
    """A SHA-256 hash of the record and the columns ``also``: equal for equal values, with null equal to null."""
    # Adding zero turns -0.0 into 0.0, which counts as equal to it.
    doubles = [F.transform(c, lambda x: x + F.lit(0.0)).alias(c) for c in ("geometry_coordinates", "bbox")]
    return F.sha2(F.to_json(F.struct("generated", "properties", "geometry_type", *doubles, *also)), 256)


def parse_landing(lines: DataFrame, *carry: str) -> DataFrame:
    """Typed records of the lines that parse, with folder levels and ``carry`` columns."""
    decoded = decode_lines(lines)
    rows = decoded.select(
        *record_of(F.col("value")),
        *PARTITIONS,
        *carry,
        F.col("parsed"),
    )
    return materialize(rows, F.col("parsed")).drop("parsed")


def unparseable_lines(lines: DataFrame) -> DataFrame:
    """Landed rows whose line is not a JSON object: the quarantine of a load."""
    decoded = decode_lines(lines)
    return materialize(decoded.drop("value"), ~F.col("parsed")).drop("parsed")


def distinct_records(records: DataFrame) -> DataFrame:
    """Exact repeats removed over the record and its arrival hour, with ``copies``."""
    return records.groupBy(*RECORD_FIELDS, *PARTITIONS).agg(F.count(F.lit(1)).alias("copies"))


def warehouse_rows(records: DataFrame) -> DataFrame:
    """The load result: distinct per arrival hour, then ``ingest_date``, then
    the folder levels dropped (so rows may repeat)."""
    deduped = records.select(*RECORD_FIELDS, *PARTITIONS).distinct()
    return deduped.select(
        *RECORD_FIELDS, ingest_date_of(F.col("partition_0"), F.col("partition_1"), F.col("partition_2")).alias("ingest_date")
    )


def load_result(lines: DataFrame) -> DataFrame:
    return warehouse_rows(parse_landing(lines))


# ---------------------------------------------------------------------------
# Queries over the landing_lines table
# ---------------------------------------------------------------------------


def landing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line that parses, as a typed record with its folder levels as text."""
    return parse_landing(landing_lines(spark, root), "file_path", "line_no")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records made distinct within each arrival hour, with how many copies each had."""
    grouped = distinct_records(parse_landing(landing_lines(spark, root)))
    return grouped.select(
        "generated", event_code(F.col("properties")).alias("event_code"), "geometry_type", *PARTITIONS, "copies"
    )


def ingest_date(spark: SparkSession, root: str) -> DataFrame:
    """The integer arrival date of every landed folder combination, with its row count."""
    grouped = landing_lines(spark, root).groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    return grouped.select(
        *PARTITIONS,
        ingest_date_of(F.col("partition_0"), F.col("partition_1"), F.col("partition_2")).alias("ingest_date"),
        "rows",
    )


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, rows that parse and rows the load keeps, in one row."""
    decoded = materialize(
        decode_lines(landing_lines(spark, root)).select(*record_of(F.col("value")), *PARTITIONS, "parsed")
    )
    per_record = decoded.groupBy(*RECORD_FIELDS, *PARTITIONS, "parsed").agg(F.count(F.lit(1)).alias("n"))
    return per_record.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("source_rows"),
        F.coalesce(F.sum(F.when(F.col("parsed"), F.col("n"))), F.lit(0)).alias("parsed_rows"),
        F.count(F.when(F.col("parsed"), 1)).alias("output_rows"),
    )


def warehouse_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed landed record fitted to the six warehouse columns, repeats kept."""
    records = parse_landing(landing_lines(spark, root))
    return records.select(
        *RECORD_FIELDS,
        ingest_date_of(F.col("partition_0"), F.col("partition_1"), F.col("partition_2")).alias("ingest_date"),
    )


def rows_per_ingest_date(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows and distinct events a load produces per arrival date."""
    rows = load_result(landing_lines(spark, root)).withColumn("event_code", event_code(F.col("properties")))
    return rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_code").alias("events")
    )


def landing_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files, lines, bytes and arrival span of each landing folder combination."""
    lines = landing_lines(spark, root)
    return lines.groupBy(*PARTITIONS).agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def invalid_partition_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines whose folder levels give no arrival date."""
    lines = landing_lines(spark, root)
    bad = lines.filter(ingest_date_of(F.col("partition_0"), F.col("partition_1"), F.col("partition_2")).isNull())
    return bad.select("file_path", "line_no", *PARTITIONS).dropDuplicates(["file_path", "line_no"])


def duplicate_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per folder combination: lines landed, unparseable, kept by the load and removed."""
    decoded = materialize(
        decode_lines(landing_lines(spark, root)).select(*record_of(F.col("value")), *PARTITIONS, "parsed")
    )
    per_record = decoded.groupBy(*RECORD_FIELDS, *PARTITIONS, "parsed").agg(F.count(F.lit(1)).alias("n"))
    out = per_record.groupBy(*PARTITIONS).agg(
        F.sum("n").alias("landed"),
        F.coalesce(F.sum(F.when(~F.col("parsed"), F.col("n"))), F.lit(0)).alias("unparseable"),
        F.count(F.when(F.col("parsed"), 1)).alias("kept"),
    )
    return out.withColumn("removed", F.col("landed") - F.col("unparseable") - F.col("kept"))


def cross_hour_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Records kept more than once by the load because they landed in several hours of one day."""
    records = parse_landing(landing_lines(spark, root)).withColumn(
        "ingest_date", ingest_date_of(F.col("partition_0"), F.col("partition_1"), F.col("partition_2"))
    )
    records = records.filter(F.col("ingest_date").isNotNull())
    per_hour = records.select(*RECORD_FIELDS, "ingest_date", "partition_3").distinct()
    grouped = per_hour.groupBy(*RECORD_FIELDS, "ingest_date").agg(F.count(F.lit(1)).cast("int").alias("hours"))
    return grouped.filter(F.col("hours") > 1).select(
        "generated", event_code(F.col("properties")).alias("event_code"), "ingest_date", "hours"
    )


def late_arrival_report(spark: SparkSession, root: str, lag_hours: float = LATE_ARRIVAL_HOURS) -> DataFrame:
    """Per arrival day: lines, lines without an event time, late lines and the largest lag."""
    decoded = decode_lines(landing_lines(spark, root))
    props = field(F.col("value"), "properties")
    time_v = field(props, "time")
    rows = materialize(
        decoded.select(
            "arrival_ts",
            "parsed",
            F.when(is_object(props) & kind(time_v).isin("integer", "fraction"), F.try_variant_get(time_v, "$", "double")).alias(
                "time_ms"
            ),
        ),
        F.col("parsed"),
    )
    lag_h = (F.unix_micros("arrival_ts") / 1000.0 - F.col("time_ms")) / 3_600_000.0
    return rows.groupBy(utc_date(F.col("arrival_ts")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("time_ms").isNull(), 1)).alias("no_time"),
        F.count(F.when(lag_h > lag_hours, 1)).alias("late"),
        F.max(lag_h).alias("max_lag_hours"),
    )


def approx_distinct_events_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Landed lines and an estimate of distinct event codes per arrival date (HyperLogLog++)."""
    records = parse_landing(landing_lines(spark, root))
    records = records.withColumn(
        "ingest_date", ingest_date_of(F.col("partition_0"), F.col("partition_1"), F.col("partition_2"))
    ).filter(F.col("ingest_date").isNotNull())
    records = records.withColumn("event_code", event_code(F.col("properties")))
    return records.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("exact_lines"),
        F.approx_count_distinct("event_code", rsd).cast("double").alias("approx_events"),
    )


def approx_magnitude_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile magnitude per arrival date of the load result."""
    rows = load_result(landing_lines(spark, root)).filter(F.col("ingest_date").isNotNull())
    mag = field(F.try_parse_json(F.col("properties")), "mag")
    rows = rows.select(
        "ingest_date",
        F.when(kind(mag).isin("integer", "fraction"), F.try_variant_get(mag, "$", "double")).alias("mag"),
    ).filter(F.col("mag").isNotNull())
    return rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("mag", 0.5, accuracy).alias("p50"),
        F.percentile_approx("mag", 0.9, accuracy).alias("p90"),
    )


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per properties key, value kind and arrival day: how many landed lines carried it."""
    decoded = decode_lines(landing_lines(spark, root))
    props = field(F.col("value"), "properties")
    rows = decoded.select(
        "arrival_ts", F.explode(F.try_variant_get(props, "$", "map<string,variant>")).alias("key", "v")
    )
    return rows.groupBy("key", kind(F.col("v")).alias("kind"), utc_date(F.col("arrival_ts")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# DuckDB statement of the rows: Integer arrival date per folder combination.
ARRIVAL_DATE_BY_FOLDER_SQL = """
SELECT partition_0, partition_1, partition_2, partition_3,
       CASE WHEN regexp_full_match(partition_0 || partition_1 || partition_2, '[0-9]{8}')
            THEN CAST(partition_0 || partition_1 || partition_2 AS INTEGER) END AS ingest_date,
       count(*) AS rows
FROM landing_lines GROUP BY ALL
"""


# DuckDB statement of the rows: Files, lines, bytes and arrival span per folder combination.
FOLDER_SUMMARY_SQL = """
SELECT partition_0, partition_1, partition_2, partition_3, count(DISTINCT file_path) AS files,
       count(*) AS lines, sum(octet_length(encode(line)) + 1) AS bytes,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM landing_lines GROUP BY ALL
"""


# DuckDB statement of the rows: Lines whose folder levels give no arrival date.
UNDATED_LINES_SQL = """
SELECT DISTINCT ON (file_path, line_no) file_path, line_no, partition_0, partition_1, partition_2, partition_3
FROM landing_lines
WHERE partition_0 IS NULL OR partition_1 IS NULL OR partition_2 IS NULL
   OR NOT regexp_full_match(partition_0 || partition_1 || partition_2, '[0-9]{8}')
"""


# DuckDB statement of the rows: JSON kind of each properties value of landed lines, per key and arrival day.
PROPERTY_KINDS_BY_DAY_SQL = """
WITH l AS (
  SELECT CAST(line AS JSON) AS j, arrival_ts FROM landing_lines
  WHERE json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'),
p AS (SELECT j -> '$.properties' AS p, arrival_ts FROM l WHERE json_type(j, '$.properties') = 'OBJECT'),
kv AS (SELECT unnest(json_keys(p)) AS key, p, arrival_ts FROM p)
SELECT key,
       CASE json_type(p, '$."' || key || '"')
         WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction'
         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS kind,
       CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date, count(*) AS rows
FROM kv GROUP BY ALL
"""


# DuckDB statement of the rows: lines read, parsed and kept by the load.
LOAD_COUNTS_SQL = """
WITH l AS (
  SELECT line, partition_0, partition_1, partition_2, partition_3,
         coalesce(json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false) AS parsed
  FROM landing_lines),
k AS (
  SELECT DISTINCT TRY_CAST(line AS JSON) -> '$.generated' AS g, TRY_CAST(line AS JSON) -> '$.properties' AS p,
         TRY_CAST(line AS JSON) ->> '$.geometry_type' AS t, TRY_CAST(line AS JSON) -> '$.geometry_coordinates' AS c,
         TRY_CAST(line AS JSON) -> '$.bbox' AS b, partition_0, partition_1, partition_2, partition_3
  FROM l WHERE parsed)
SELECT (SELECT count(*) FROM l) AS source_rows, (SELECT count(*) FROM l WHERE parsed) AS parsed_rows,
       (SELECT count(*) FROM k) AS output_rows
"""

# DuckDB statement of the rows: landed, unparseable, kept and removed lines per folder.
REPEATS_BY_FOLDER_SQL = """
WITH l AS (
  SELECT line, partition_0, partition_1, partition_2, partition_3,
         coalesce(json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false) AS parsed
  FROM landing_lines),
k AS (
  SELECT partition_0, partition_1, partition_2, partition_3, count(*) AS kept FROM (
    SELECT DISTINCT TRY_CAST(line AS JSON) -> '$.generated' AS g, TRY_CAST(line AS JSON) -> '$.properties' AS p,
           TRY_CAST(line AS JSON) ->> '$.geometry_type' AS t, TRY_CAST(line AS JSON) -> '$.geometry_coordinates' AS c,
           TRY_CAST(line AS JSON) -> '$.bbox' AS b, partition_0, partition_1, partition_2, partition_3
    FROM l WHERE parsed) GROUP BY ALL),
a AS (
  SELECT partition_0, partition_1, partition_2, partition_3, count(*) AS landed,
         count(*) FILTER (WHERE NOT parsed) AS unparseable
  FROM l GROUP BY ALL)
SELECT a.partition_0, a.partition_1, a.partition_2, a.partition_3, landed, unparseable,
       coalesce(kept, 0) AS kept, landed - unparseable - coalesce(kept, 0) AS removed
FROM a LEFT JOIN k ON a.partition_0 IS NOT DISTINCT FROM k.partition_0
  AND a.partition_1 IS NOT DISTINCT FROM k.partition_1 AND a.partition_2 IS NOT DISTINCT FROM k.partition_2
  AND a.partition_3 IS NOT DISTINCT FROM k.partition_3
"""

# DuckDB statement of the rows: lines, lines without a time, late lines and largest lag per arrival day.
LATE_LINES_BY_DAY_SQL = """
WITH l AS (
  SELECT TRY_CAST(line AS JSON) AS j, arrival_ts FROM landing_lines
  WHERE json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT'),
t AS (
  SELECT arrival_ts,
         CASE WHEN json_type(j, '$.properties') = 'OBJECT'
               AND json_type(j, '$.properties.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(j ->> '$.properties.time' AS DOUBLE) END AS time_ms
  FROM l)
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date, count(*) AS lines,
       count(*) FILTER (WHERE time_ms IS NULL) AS no_time,
       count(*) FILTER (WHERE (epoch_us(arrival_ts) / 1000.0 - time_ms) / 3600000.0 > 24) AS late,
       max((epoch_us(arrival_ts) / 1000.0 - time_ms) / 3600000.0) AS max_lag_hours
FROM t GROUP BY ALL
"""

# DuckDB statement of the rows: load rows and distinct event codes per arrival date.
LOAD_ROWS_BY_DATE_SQL = """
WITH l AS (
  SELECT line, partition_0, partition_1, partition_2, partition_3 FROM landing_lines
  WHERE json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT'),
k AS (
  SELECT DISTINCT TRY_CAST(line AS JSON) -> '$.generated' AS g, TRY_CAST(line AS JSON) -> '$.properties' AS p,
         TRY_CAST(line AS JSON) ->> '$.geometry_type' AS t, TRY_CAST(line AS JSON) -> '$.geometry_coordinates' AS c,
         TRY_CAST(line AS JSON) -> '$.bbox' AS b, partition_0, partition_1, partition_2, partition_3
  FROM l)
SELECT CASE WHEN regexp_full_match(partition_0 || partition_1 || partition_2, '[0-9]{8}')
            THEN CAST(partition_0 || partition_1 || partition_2 AS INTEGER) END AS ingest_date,
       count(*) AS rows, count(DISTINCT p ->> '$.code') AS events
FROM k GROUP BY ALL
"""
