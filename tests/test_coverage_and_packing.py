"""Coverage gaps and batch packing on the real feed, against plain computations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quakelake.operators import encode, feed_audits
from tests.test_batching import sequential
from tests.test_documents_brute_force import verdict

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_gaps(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = spark.read.parquet(f"{root}/feed_responses.parquet").collect()
    feeds = {r.feed for r in rows}
    covered = set()
    for r in rows:
        if r.status == 200 and verdict(r.body) == (None, None, None):
            h = r.window_start
            while h + dt.timedelta(hours=1) <= r.window_end:
                covered.add((r.feed, h.astimezone(UTC)))
                h += dt.timedelta(hours=1)
    start = dt.datetime(2026, 4, 1, tzinfo=UTC)
    hours = [start + dt.timedelta(hours=i) for i in range(30 * 24)]
    want = {(f, h) for f in feeds for h in hours if (f, h) not in covered}
    got = {(r.feed, r.hour_start.astimezone(UTC)) for r in feed_audits.feed_coverage_gaps(spark, root).collect()}
    assert got == want


def test_packing_with_small_caps(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/feed_responses.parquet")
    rows = encode.encoded_lines(responses, max_records=7, max_bytes=5_000).select(
        "response_id", "position", "line_bytes", "batch_no", F.octet_length("line").alias("n")
    )
    docs = {}
    for r in rows.collect():
        assert r.line_bytes == r.n + 1
        docs.setdefault(r.response_id, []).append((r.position, r.line_bytes, r.batch_no))
    for items in docs.values():
        items.sort()
        counts = {}
        for _, _, b in items:
            counts[b] = counts.get(b, 0) + 1
        assert [counts[b] for b in sorted(counts)] == sequential([s for _, s, _ in items], 7, 5_000)
        assert sorted(counts) == list(range(len(counts)))
