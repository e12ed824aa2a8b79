"""Streaming jobs resume from their checkpoint without loss or repeats.

The run events and landed lines below are made up for the test.
"""

import datetime as dt
import os
import uuid

from quakelake.operators import landing
from quakelake.streaming import jobs

UTC = dt.timezone.utc


def event(event_id, minute, state=None, metric=None, value=None, source="job", name="feed-processing-job-prod"):
    t = dt.datetime(2026, 4, 10, 3, minute, 30, tzinfo=UTC)
    return (event_id, t, t, source, name, "prod", f"run{event_id}" if source == "job" else None, state, metric, value, None)


def drop_file(spark, rows, source, n, schema=jobs.RUN_EVENTS_SCHEMA):
    df = spark.createDataFrame(rows, schema)
    tmp = f"{source}-tmp-{uuid.uuid4().hex}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(source, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(source, f"arrival-{n:03d}.parquet"))


def rules(spark):
    return spark.createDataFrame(
        [(1, "a", "job", "feed-processing-job-prod", None, None, None, None, None, None, "FAILED", "prod", "topic-a", True)],
        "rule_id long, alarm_name string, source string, resource_name string, metric string, statistic string, "
        "period_s int, threshold double, comparison string, evaluation_periods int, match_state string, "
        "environment string, topic string, enabled boolean",
    )


def test_failure_alerts_once_across_restart(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    failed = event(1, 0, state="FAILED")
    drop_file(spark, [failed, event(2, 1, state="RUNNING")], source, 0)
    jobs.run_until_done(jobs.start_failure_alerts(spark, source, rules(spark), out, ckpt, available_now=True))
    # A redelivered copy of the failure arrives after the restart, with a new failure and one long past.
    late = event(4, 0, state="FAILED")
    late = (late[0], late[1] - dt.timedelta(days=9), *late[2:])
    drop_file(spark, [failed, event(3, 2, state="FAILED"), late], source, 1)
    jobs.run_until_done(jobs.start_failure_alerts(spark, source, rules(spark), out, ckpt, available_now=True))
    got = sorted(r.event_id for r in spark.read.parquet(out).collect())
    assert got == [1, 3, 4]


def test_error_alarm_counts_each_point_once(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "alarm"), str(tmp_path / "ckpt")
    p1 = event(10, 5, metric="Errors", value=2.0, source="function", name="fn")
    p2 = event(11, 5, metric="Errors", value=1.0, source="function", name="fn")
    drop_file(spark, [p1], source, 0)
    jobs.run_until_done(jobs.start_error_alarm(spark, source, out, ckpt, available_now=True))
    drop_file(spark, [p1, p2, event(12, 6, metric="Errors", value=0.0, source="function", name="fn")], source, 1)
    jobs.run_until_done(jobs.start_error_alarm(spark, source, out, ckpt, available_now=True))
    rows = jobs.latest_rows(spark, out, "resource_name", "window_start").collect()
    assert sorted((r.window_start.minute, r.errors) for r in rows) == [(5, 3.0), (6, 0.0)]


def landed(number, hour, line_no):
    line = f'{{"generated": {number}, "properties": {{"code": "c{number}"}}, "geometry_type": null}}'
    return (line, "2026", "04", "10", hour, f"file-{hour}", line_no, dt.datetime(2026, 4, 10, tzinfo=UTC))


def test_landed_records_across_restart(spark, tmp_path):
    source, counts, loaded = (str(tmp_path / name) for name in ("src", "counts", "loaded"))
    first = [landed(1, "03", 1), landed(1, "03", 2), landed(2, "03", 3)]
    second = [landed(1, "03", 4), landed(1, "04", 1), landed(3, None, 1), ("{cut", *landed(4, "04", 2)[1:])]
    for n, rows in enumerate([first, second]):
        drop_file(spark, rows, source, n, jobs.LANDING_LINES_SCHEMA)
        jobs.run_until_done(jobs.start_landing_dedup(spark, source, counts, f"{counts}-state", available_now=True))
        jobs.run_until_done(jobs.start_incremental_load(spark, source, loaded, f"{loaded}-state", available_now=True))
    rows = jobs.latest_rows(spark, counts, "record_key", *landing.PARTITIONS).collect()
    assert {(r.event_code, r.partition_3, r.copies) for r in rows} == {
        ("c1", "03", 3), ("c2", "03", 1), ("c1", "04", 1), ("c3", None, 1)
    }
    assert len(rows) == 4
    assert sorted(r.generated for r in jobs.read_increments(spark, loaded).collect()) == [1, 1, 2, 3]


def test_state_keeps_hashes_instead_of_records(spark, tmp_path):
    source, counts, loaded = (str(tmp_path / name) for name in ("src", "counts", "loaded"))
    zero, minus = (f'{{"generated": 1, "geometry_coordinates": [{x}]}}' for x in ("0e0", "-0e0"))
    rows = [(text, *landed(1, "03", n)[1:]) for n, text in enumerate([zero, minus])]
    drop_file(spark, rows, source, 0, jobs.LANDING_LINES_SCHEMA)
    jobs.run_until_done(jobs.start_landing_dedup(spark, source, counts, f"{counts}-state", available_now=True))
    jobs.run_until_done(jobs.start_incremental_load(spark, source, loaded, f"{loaded}-state", available_now=True))
    for path in (counts, loaded):
        state = spark.read.format("statestore").load(f"{path}-state")
        assert state.count() == 1
        assert not {"properties", "geometry_coordinates", "bbox"} & set(state.select("key.*").columns)
    assert jobs.read_increments(spark, loaded).count() == 1
