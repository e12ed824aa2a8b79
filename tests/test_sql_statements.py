"""Queries agree with the DuckDB statements of their rows, over the same tables."""

import duckdb
import pytest

from quakelake.operators import feed_audits, landing, run_log
from tests.helpers import rows_of

QUERIES = {
    "row_count": (landing.row_count, landing.LOAD_COUNTS_SQL),
    "duplicate_delivery_audit": (landing.duplicate_delivery_audit, landing.REPEATS_BY_FOLDER_SQL),
    "late_arrival_report": (landing.late_arrival_report, landing.LATE_LINES_BY_DAY_SQL),
    "rows_per_ingest_date": (landing.rows_per_ingest_date, landing.LOAD_ROWS_BY_DATE_SQL),
    "feed_window_scan": (feed_audits.feed_window_scan, feed_audits.FETCH_RUN_SUMMARY_SQL),
    "fetch_failure_windows": (feed_audits.fetch_failure_windows, feed_audits.UNANSWERED_WINDOWS_SQL),
    "feed_freshness": (feed_audits.feed_freshness, feed_audits.FETCH_DELAY_BY_DAY_SQL),
    "ingest_date": (landing.ingest_date, landing.ARRIVAL_DATE_BY_FOLDER_SQL),
    "landing_partition_counts": (landing.landing_partition_counts, landing.FOLDER_SUMMARY_SQL),
    "invalid_partition_rows": (landing.invalid_partition_rows, landing.UNDATED_LINES_SQL),
    "schema_drift_report": (landing.schema_drift_report, landing.PROPERTY_KINDS_BY_DAY_SQL),
    "job_failure_alert": (run_log.job_failure_alert, run_log.JOB_ALERT_ROWS_SQL),
    "crawler_failure_alert": (run_log.crawler_failure_alert, run_log.CRAWLER_ALERT_ROWS_SQL),
    "ingest_error_alarm": (run_log.ingest_error_alarm, run_log.ERROR_MINUTES_SQL),
    "failures_per_resource_daily": (run_log.failures_per_resource_daily, run_log.DAILY_FAILURES_SQL),
    "run_state_timeline": (run_log.run_state_timeline, run_log.RUN_TIMELINE_SQL),
}

TABLES = ("feed_responses", "landing_lines", "run_events", "alarm_rules")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_statement(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    query, sql = QUERIES[name]
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, root).collect()]
    assert rows_of(got) == rows_of(expected)
