"""Feed windows are asked for once each, whatever stops the job, and all results add up.

The responses below are made up for the test.
"""

import datetime as dt
import json
import os
from urllib.parse import quote

from pyspark.sql import functions as F

from quakelake.plans.ingest import read_landed
from quakelake.sources.feed_schedule import ScheduleReader, due_windows
from quakelake.streaming import jobs, polling
from tests.test_validation import doc, feature

FEEDS = ["all hour", "swarm"]


class Scripted:
    """Fails the first request of every even hour and all requests of hour 5; hour 3 has a broken document."""

    def __init__(self, options):
        self.seen = options["seen"]  # a folder, as every request may run in another process

    def get(self, url, timeout):
        hour = int(url.split("starttime=")[1][11:13])
        mark = os.path.join(self.seen, quote(url, safe=""))
        first = not os.path.exists(mark)
        os.makedirs(mark, exist_ok=True)
        if hour == 5:
            raise ConnectionError("made up")
        if hour % 2 == 0 and first:
            return 200, json.dumps(doc(features=[feature(id=[])]))
        body = doc(features=[feature(id=f"{hour}-{i}") for i in range(hour)])
        if hour == 3:
            body["metadata"] = {}
        return 200, json.dumps(body)


def test_windows_close_in_order():
    clock = [1_775_001_600 + 1800]
    reader = ScheduleReader({"feeds": json.dumps(FEEDS), "start": "2026-04-01T00:00:00Z", "windows_per_task": "2"}, lambda: clock[0])
    assert reader.latestOffset() == reader.initialOffset() == {"closed": 1_775_001_600}
    clock[0] += 3 * 3600
    assert reader.latestOffset() == {"closed": 1_775_001_600 + 3 * 3600}
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    rows = [row for part in parts for row in reader.read(part)]
    assert len(parts) == 2 and [(r[0], r[1].hour) for r in rows] == [(f, h) for h in range(3) for f in FEEDS]


def test_every_window_once_across_restarts(spark, tmp_path):
    landing, rejects, state, totals = (str(tmp_path / name) for name in ("landing", "rejects", "state", "totals"))
    ask = polling.over_transport(Scripted, {"base_url": "https://feed.invalid/{feed}/query", "min_wait": "0", "seen": str(tmp_path / "seen")})
    assert jobs.ingest_totals(spark, totals).first().responses == 0
    for until in ("2026-04-01T02:00:00Z", "2026-04-01T02:30:00Z", "2026-04-01T07:00:00Z"):
        windows = due_windows(spark, FEEDS, "2026-04-01T00:00:00Z", until)
        jobs.run_until_done(jobs.start_polling(spark, windows, ask, landing, rejects, state, available_now=True))
        processed = jobs.processed_path(landing)
        jobs.run_until_done(jobs.start_ingest_totals(spark, processed, totals, f"{totals}-state", available_now=True))
    got = jobs.window_outcomes(spark, landing).orderBy("window_start", "feed").collect()
    assert [(r.feed, r.window_start.hour) for r in got] == [(f, h) for h in range(7) for f in FEEDS]
    by_hour = {r.window_start.hour: (r.requests, r.outcome, r.records, r.response_id is None) for r in got}
    assert by_hour == {
        0: (2, "landed", 0, False), 1: (1, "landed", 1, False), 2: (2, "landed", 2, False), 3: (1, "rejected", 0, False),
        4: (2, "landed", 4, False), 5: (3, "failed", 0, True), 6: (2, "landed", 6, False),
    }
    assert read_landed(spark, landing).count() == 2 * (1 + 2 + 4 + 6)
    assert [r.reason for r in spark.read.parquet(rejects).collect()] == ["generated", "generated"]
    last = dt.datetime(2026, 4, 1, 7)
    assert tuple(jobs.ingest_totals(spark, totals).withColumn("last_window_end", F.col("last_window_end").cast("string")).first()) == (14, 2, 10, 2, 26, str(last))
