"""Overlapping runs, the fetch plan, run reports and the whole data path, against plain Python."""

import json
import random
from datetime import datetime, timedelta, timezone

from quakelake.operators import feed_audits, run_log
from quakelake.plans import feed_load, ingest, warehouse
from quakelake.sinks import files

START = datetime(2026, 4, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
RESPONSES = (
    "response_id long, fetch_run_id long, feed string, window_start timestamp, window_end timestamp, "
    "attempt int, requested_at timestamp, status int, body string"
)
ANSWERS = "response_id long, send_no int, failed_positions array<int>"


def test_overlapping_runs_match_a_search_of_all_pairs(spark):
    rng = random.Random(2)
    runs = []
    for k in range(300):
        started = START + rng.randrange(60) * HOUR
        runs.append((f"r{k:03}", rng.choice(["a", "a", "a", "b"]), started, started + rng.choice([0, 0, 1, 2, 30]) * HOUR))
    found = run_log.overlapping_runs(spark.createDataFrame(runs, "run_id string, resource_name string, started timestamp, ended timestamp"))
    expected = {}
    for run, name, started, _ in runs:
        others = sum(n == name and (s, r) < (started, run) and e > started for r, n, s, e in runs)
        if others:
            expected[run] = others
    assert {r["run_id"]: r["others"] for r in found.collect()} == expected


def response(k, hours, run=None, attempt=1, status=200, features=0, feed="f", **header):
    """A made-up answer to a request of the window between two hours."""
    feature = {"type": "Feature", "properties": {"mag": 1}, "geometry": {"type": "Point", "coordinates": [1, 2, 3]}}
    made = [{**feature, "id": str(n), "properties": {"code": n}} for n in range(features)]
    body = {"type": "FeatureCollection", "metadata": {"generated": 5, **header}, "features": made}
    window = [START + h * HOUR for h in hours]
    return k, run if run is not None else k, feed, *window, attempt, START + 5 * HOUR, status, json.dumps(body)


def test_fetch_plan_lists_every_hour(spark):
    windows = [(0, 1), (0, 1), (1, 3), (0.5, 2.5), (-2, 1), (3, 9)]
    rows = [response(k, hours) for k, hours in enumerate(windows)] + [response(9, (0, 1), run=0), response(10, (50, 51), feed="F")]
    plan = feed_audits.fetch_plan(spark.createDataFrame(rows, RESPONSES), "2026-04-01T00:00:00Z", "2026-04-01T04:00:00Z").collect()
    assert len(plan) == 8 and all(r["window_end"] - r["window_start"] == HOUR for r in plan)
    got = [(r["fetch_runs"], r["wider_runs"]) for r in sorted(plan, key=lambda r: r["window_start"]) if r["feed"] == "f"]
    expected = []
    for h in range(4):
        own = sum(w == (h, h + 1) for w in windows)
        expected.append((own, sum(a <= h and b >= h + 1 for a, b in windows) - own))
    assert got == expected


def fed(spark):
    """Two batches of which the first fails, an accepted document, one without records, a reject and no answer."""
    rows = [
        response(1, (0, 1), features=600),
        response(2, (0, 1), features=3),
        response(3, (0, 1)),
        response(4, (0, 1), features=2, generated=None),
        response(5, (0, 1), status=503),
        response(6, (0, 1), run=5, attempt=2, status=500),
    ]
    refusals = [(1, n, [7, 8] if n < 6 else [7]) for n in range(1, 7)] + [(1, 1, [599]), (2, 1, [0, 2]), (4, 1, [0])]
    return spark.createDataFrame(rows, RESPONSES), spark.createDataFrame(refusals, ANSWERS)


def test_a_failed_batch_ends_the_delivery(spark):
    report = {r["fetch_run_id"]: tuple(r)[1:] for r in ingest.run_report(*fed(spark)).collect()}
    assert report == {
        1: (1, "delivery_failed", 1, 498, 497),
        2: (2, "succeeded", 1, 3, 3),
        3: (3, "succeeded", 0, 0, 0),
        4: (4, "rejected", 0, 0, 0),
        5: (None, "fetch_failed", 0, 0, 0),
    }


def test_the_whole_path_loads_what_was_delivered(spark, tmp_path):
    responses, answers = fed(spark)
    folder = str(tmp_path)
    for _ in range(2):
        feed_load.run(spark, responses, answers, folder)
        codes = [json.loads(r["properties"])["code"] for r in warehouse.read_warehouse(spark, f"{folder}/warehouse").collect()]
        # The three records of the second document equal the first ones of the first.
        assert sorted(codes) == [n for n in range(498) if n != 7]
    (place,) = spark.read.parquet(files.published(spark, f"{folder}/catalog")).collect()
    assert spark.read.text(place["location"]).count() == 2 * (497 + 3)
    assert spark.read.parquet(f"{folder}/rejects").count() == 2


def test_nothing_landed_keeps_the_table(spark, tmp_path):
    responses, answers = fed(spark)
    feed_load.run(spark, responses.where("status <> 200"), answers, str(tmp_path))
    assert warehouse.read_warehouse(spark, f"{tmp_path}/warehouse").count() == 0
