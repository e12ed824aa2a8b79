"""Metric alarm evaluation and state changes agree with a period-by-period loop."""

import pandas as pd
import pytest

from quakelake.operators import run_log


def brute_force(root):
    events = pd.read_parquet(f"{root}/run_events.parquet").drop_duplicates("event_id")
    rules = pd.read_parquet(f"{root}/alarm_rules.parquet")
    rules = rules[rules["enabled"] & rules["metric"].notna()]
    evaluation, changes = set(), set()
    for rule in rules.itertuples():
        pts = events[
            (events["source"] == rule.source)
            & (events["resource_name"] == rule.resource_name)
            & (events["metric"] == rule.metric)
        ]
        if pts.empty:
            continue
        period = int(rule.period_s)
        secs = (pts["event_time"] - pd.Timestamp("1970-01-01", tz="UTC")) // pd.Timedelta(seconds=1)
        idx = secs // period
        # A period whose points all lack a value sums to null, as in SQL.
        sums = pts.groupby(idx.values)["metric_value"].sum(min_count=1)
        breaching = {int(i): bool(pd.notna(v) and v > rule.threshold) for i, v in sums.items()}
        alarm = {}
        for i in breaching:
            alarm[i] = all(breaching.get(i - k, False) for k in range(int(rule.evaluation_periods)))
            value = None if pd.isna(sums[i]) else round(float(sums[i]), 6)
            evaluation.add((rule.rule_id, i * period, value, breaching[i], alarm[i]))
        state = "OK"
        for i in range(min(breaching), max(breaching) + 1):
            new = "ALARM" if alarm.get(i, False) else "OK"
            if new != state:
                changes.add((rule.rule_id, i * period, new))
            state = new
    return evaluation, changes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alarms(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want_eval, want_changes = brute_force(root)
    got_eval = {
        (r.rule_id, int(r.period_start.timestamp()), None if r.value is None else round(r.value, 6), r.breaching, r.alarm)
        for r in run_log.alarm_rule_evaluation(spark, root).collect()
    }
    got_changes = {
        (r.rule_id, int(r.period_start.timestamp()), r.new_state)
        for r in run_log.alarm_state_changes(spark, root).collect()
    }
    assert got_eval == want_eval
    assert got_changes == want_changes
