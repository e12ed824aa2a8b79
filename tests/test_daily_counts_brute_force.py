"""Daily document counts agree with a plain pass over the verdicts."""

import datetime as dt

import pytest

from quakelake.operators import documents, feed_audits
from tests.test_documents_brute_force import decode, verdict


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = spark.read.parquet(f"{root}/feed_responses.parquet").filter("status = 200").collect()
    per_feed, reasons, delivered = {}, {}, {}
    for r in rows:
        day = r.window_start.astimezone(dt.timezone.utc).date()
        stage, reason, _ = verdict(r.body)
        acc = per_feed.setdefault((r.feed, day), [0, 0, 0])
        if stage is None:
            n = len(decode(r.body)["features"])
            acc[0] += 1
            acc[2] += n
            delivered[r.response_id] = (r.feed, n)
        else:
            acc[1] += 1
            s = reasons.setdefault((day, stage, reason), [0, set()])
            s[0] += 1
            s[1].add(r.feed)
    got = {(r.feed, r.window_date): [r.accepted, r.rejected, r.records] for r in feed_audits.records_per_feed_daily(spark, root).collect()}
    assert got == per_feed
    got = {(r.window_date, r.stage, r.reason): (r.documents, r.feeds) for r in feed_audits.reject_reasons_daily(spark, root).collect()}
    assert got == {k: (n, len(f)) for k, (n, f) in reasons.items()}
    got = {r.response_id: (r.feed, r.records) for r in documents.delivery_count(spark, root).collect()}
    assert got == delivered
