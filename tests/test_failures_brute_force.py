"""Causes of failed invocations, against a search of all runs."""

import datetime as dt
import random

import pytest

from quakelake.plans import failures, ingest
from tests.helpers import rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_failures(spark, data_dir, folder):
    read = lambda name: spark.read.parquet(f"{data_dir}/{folder}/{name}.parquet")
    responses = read("feed_responses").drop("body", "request_url").collect()
    report = {r.fetch_run_id: r for r in ingest.run_report(read("feed_responses"), read("delivery_responses")).collect()}
    names = {r.event_id: r.resource_name for r in read("run_events").collect()}
    taken = {r.response_id for r in report.values() if r.outcome == "succeeded"}
    expected = []
    for failed in read("failed_invocations").collect():
        asked = min((r for r in responses if r.fetch_run_id == failed.fetch_run_id), key=lambda r: (r.attempt, r.response_id), default=None)
        row = (failed.invocation_id, failed.failed_at, names.get(failed.event_id), failed.fetch_run_id)
        if asked is None:
            expected.append((*row, None, None, None, "before_fetch", None))
            continue
        outcome = report[failed.fetch_run_id].outcome
        covers = [
            r.requested_at
            for r in responses
            if r.response_id in taken and r.feed == asked.feed and r.window_start <= asked.window_start and r.window_end >= asked.window_end
        ]
        cause = "unknown" if outcome == "succeeded" else outcome
        expected.append((*row, asked.feed, asked.window_start, asked.window_end, cause, min(covers, default=None)))
    got = failures.ingest_error_causes(spark, f"{data_dir}/{folder}").collect()
    assert rows_of(got) == rows_of(expected) and any(r[-1] for r in expected)


def test_covers_of_any_length(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 1, 1)

    def window():
        begin = start + dt.timedelta(minutes=rng.randrange(60 * 24 * 30))
        return rng.choice("ab"), begin, begin + dt.timedelta(minutes=rng.choice([0, 7, 60, 61, 1440, 40_000]))

    asked = [window() for _ in range(200)]
    had = [(*window(), start + dt.timedelta(seconds=rng.randrange(10**6))) for _ in range(150)]
    schema = "feed string, window_start timestamp, window_end timestamp"
    found = failures.first_cover(spark.createDataFrame(asked, schema), spark.createDataFrame(had, f"{schema}, requested_at timestamp"))
    expected = set()
    for feed, begin, end in asked:
        times = [at for other, a, b, at in had if other == feed and a <= begin and b >= end]
        if times:
            expected.add((feed, begin, end, min(times)))
    assert rows_of(found.collect()) == rows_of(expected) and len(expected) > 50
