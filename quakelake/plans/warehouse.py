"""The daily warehouse load: landed lines to the destination table.

Steps, as one job:

1. guard: an empty landing selection skips the load and keeps the table;
2. parse: lines that are not JSON objects go to a quarantine folder;
3. deduplicate per arrival hour, *then* derive ``ingest_date`` and drop the
   folder levels (the order matters: a record in two hours stays twice);
4. stage the whole result next to the destination, with the source and
   output row counts observed during that single write;
5. publish: point readers at the staged version, so the table is replaced
   whole and a failed run leaves the previous rows in place.

The destination is Parquet with ``properties`` stored as a ``VARIANT``; the
coordinates and bbox stay arrays of doubles.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.json_values import canonical_json
from quakelake.functions.time_parts import utc_instant
from quakelake.operators.landing import (
    RECORD_FIELDS,
    load_result,
    parse_landing,
    record_of,
    decode_lines,
    PARTITIONS,
    unparseable_lines,
    warehouse_rows,
)
from quakelake.operators.documents import materialize
from quakelake.session import scratch_dir
from quakelake.sinks import files
from quakelake.sources.tables import landing_lines, warehouse_current

WAREHOUSE_COLUMNS = (*RECORD_FIELDS, "ingest_date")
WAREHOUSE_SCHEMA = (
    "generated bigint, properties string, geometry_type string, geometry_coordinates array<double>, "
    "bbox array<double>, ingest_date int"
)


@dataclass
class LoadReport:
    """Outcome of one load run."""

    loaded: bool
    source_rows: int = 0
    parsed_rows: int = 0
    output_rows: int = 0


def to_storage(rows: DataFrame) -> DataFrame:
    """Warehouse rows as stored: ``properties`` JSON text becomes a variant."""
    return rows.select(
        "generated",
        F.when(F.col("properties").isNotNull(), F.parse_json("properties")).alias("properties"),
        "geometry_type",
        "geometry_coordinates",
        "bbox",
        "ingest_date",
    )


def from_storage(table: DataFrame) -> DataFrame:
    """Stored warehouse rows with ``properties`` back as canonical JSON text."""
    props = F.col("properties")
    if dict(table.dtypes).get("properties") == "string":
        props = F.try_parse_json("properties")
    props = canonical_json(props)
    return table.select(
        "generated",
        F.when(F.col("properties").isNotNull(), props).alias("properties"),
        "geometry_type",
        "geometry_coordinates",
        "bbox",
        "ingest_date",
    )


def read_warehouse(spark: SparkSession, destination: str) -> DataFrame:
    """The rows last published at ``destination``; none when nothing was."""
    path = files.published(spark, destination)
    return from_storage(spark.read.parquet(path) if path else spark.createDataFrame([], WAREHOUSE_SCHEMA))


def seed_destination(spark: SparkSession, current: DataFrame, destination: str) -> None:
    """Write an existing table's rows as the starting content of ``destination``."""
    staged = files.staging_path(destination)
    to_storage(from_storage(current)).write.parquet(staged)
    files.publish(spark, staged, destination)


def load(spark: SparkSession, lines: DataFrame, destination: str, quarantine: str | None = None) -> LoadReport:
    """Replace ``destination`` with the load result of ``lines``.

    Returns the counts; an empty selection returns ``loaded=False`` and leaves
    the destination untouched. Any failure before the publish leaves the
    previous table in place.
    """
    if lines.isEmpty():
        return LoadReport(loaded=False)
    if quarantine:
        unparseable_lines(lines).write.mode("append").parquet(quarantine)
    decoded = materialize(
        decode_lines(lines).select(*record_of(F.col("value")), *PARTITIONS, F.col("parsed"))
    )
    source = Observation("source")
    observed = decoded.observe(
        source, F.count(F.lit(1)).alias("source_rows"), F.count(F.when(F.col("parsed"), 1)).alias("parsed_rows")
    )
    records = observed.filter("parsed").drop("parsed")
    output = Observation("output")
    result = to_storage(warehouse_rows(records)).observe(output, F.count(F.lit(1)).alias("output_rows"))
    staged = files.staging_path(destination)
    try:
        result.write.parquet(staged)
    except Exception:
        files.discard(spark, staged)
        raise
    files.publish(spark, staged, destination)
    counts = {**source.get, **output.get}
    return LoadReport(
        loaded=True,
        source_rows=int(counts["source_rows"]),
        parsed_rows=int(counts["parsed_rows"]),
        output_rows=int(counts["output_rows"]),
    )


def _run_into_scratch(
    spark: SparkSession, root: str, lines: DataFrame, purpose: str, seed: bool = True
) -> DataFrame:
    folder = scratch_dir(spark, purpose)
    destination = f"{folder}/warehouse"
    if seed:
        seed_destination(spark, warehouse_current(spark, root), destination)
    load(spark, lines, destination, quarantine=f"{folder}/quarantine")
    return read_warehouse(spark, destination)


def process_landing_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily load over all landed lines into a fresh destination and return it."""
    return _run_into_scratch(spark, root, landing_lines(spark, root), "process_landing_to_warehouse", seed=False)


def truncate_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the destination (seeded with the current table) with the new load result."""
    folder = scratch_dir(spark, "truncate_load")
    destination = f"{folder}/warehouse"
    seed_destination(spark, warehouse_current(spark, root), destination)
    load(spark, landing_lines(spark, root), destination)
    return read_warehouse(spark, destination)


def quarantine(spark: SparkSession, lines: DataFrame, path: str) -> tuple[int, int]:
    """Write the lines that are not one JSON object to ``path``, one row for each
    place in a file with its copies; return the numbers of lines read and rejected."""
    read = Observation("read")
    seen = lines.observe(read, F.count(F.lit(1)).alias("lines"))
    rejected = unparseable_lines(seen).groupBy("file_path", "line_no").agg(
        F.first("arrival_ts").alias("arrival_ts"), F.first("line").alias("line"), F.count(F.lit(1)).alias("copies")
    )
    counted = Observation("rejected")
    rejected.observe(counted, F.coalesce(F.sum("copies"), F.lit(0)).alias("lines")).write.parquet(path)
    return int(read.get["lines"]), int(counted.get["lines"])


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every landed line that is not a record, so that a load loses nothing unseen."""
    path = f"{scratch_dir(spark, 'landing_rejects')}/rejects"
    read, rejected = quarantine(spark, landing_lines(spark, root), path)
    logging.getLogger(__name__).info("%d of %d landed lines rejected", rejected, read)
    return spark.read.parquet(path)


# Default arrival range of empty_guard, which selects no landed line.
EMPTY_GUARD_RANGE = ("2026-06-01T00:00:00Z", "2026-06-01T00:00:00Z")


def empty_guard(
    spark: SparkSession,
    root: str,
    arrival_from: str = EMPTY_GUARD_RANGE[0],
    arrival_to: str = EMPTY_GUARD_RANGE[1],
) -> DataFrame:
    """Load only lines that arrived in [arrival_from, arrival_to); an empty
    selection leaves the destination (seeded with the current table) as it was."""
    lines = landing_lines(spark, root)
    selected = lines.filter(
        (F.col("arrival_ts") >= utc_instant(arrival_from)) & (F.col("arrival_ts") < utc_instant(arrival_to))
    )
    return _run_into_scratch(spark, root, selected, "empty_guard")


def warehouse_load_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose number of copies differs between the current table and a new load."""
    key = list(WAREHOUSE_COLUMNS)
    current = from_storage(warehouse_current(spark, root)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("current_copies")
    )
    new = load_result(landing_lines(spark, root)).groupBy(*key).agg(F.count(F.lit(1)).alias("new_copies"))
    cond = None
    for c in key:
        term = current[c].eqNullSafe(new[c])
        cond = term if cond is None else cond & term
    joined = current.join(new, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(current[c], new[c]).alias(c) for c in key],
        F.coalesce(F.col("current_copies"), F.lit(0)).alias("current_copies"),
        F.coalesce(F.col("new_copies"), F.lit(0)).alias("new_copies"),
    )
    return out.filter(F.col("current_copies") != F.col("new_copies"))
