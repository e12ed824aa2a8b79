"""The whole data path as one job: from fetched feed documents to the warehouse table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quakelake.plans import catalog, warehouse
from quakelake.plans.ingest import ingest
from quakelake.session import scratch_dir
from quakelake.sinks import files
from quakelake.sources import landing_files
from quakelake.sources.tables import delivery_responses, feed_responses

_NO_PARTITIONS = ", ".join(f"{p} string" for p in landing_files.PARTITIONS) + ", location string, registered_at timestamp"


def run(spark: SparkSession, responses: DataFrame, answers: DataFrame, folder: str) -> warehouse.LoadReport:
    """Ingest, crawl and load into tables under ``folder``.

    Rejected documents go to ``rejects``; records that the delivery service took
    are landed by arrival hour; the catalog follows the landed folders; and the
    ``warehouse`` table is replaced whole, or kept when nothing has landed.
    """
    landing, known_at = f"{folder}/landing", f"{folder}/catalog"
    ingest(spark, responses, landing, f"{folder}/rejects", f"{folder}/submitted", answers)
    lines = landing_files.read_keyed(spark, landing)
    current = files.published(spark, known_at)
    known = spark.read.parquet(current) if current else spark.createDataFrame([], _NO_PARTITIONS)
    catalog.crawl(spark, lines, known, known_at, landing, keyed=True)
    report = warehouse.load(spark, lines, f"{folder}/warehouse", quarantine=f"{folder}/unreadable")
    logging.getLogger(__name__).info("%d rows landed, %d loaded", report.source_rows, report.output_rows)
    return report


def feed_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole data path into fresh folders and return the warehouse table."""
    folder = scratch_dir(spark, "feed_to_warehouse")
    run(spark, feed_responses(spark, root), delivery_responses(spark, root), folder)
    return warehouse.read_warehouse(spark, f"{folder}/warehouse")
