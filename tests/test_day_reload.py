"""Reloading single days, against the rows of a full load and of the table before."""

from collections import Counter

import pytest

from quakelake.plans import day_reload
from quakelake.session import scratch_dir
from quakelake.sinks import files
from tests.test_load_diff_brute_force import arrival_date, current_rows, new_rows

PARTS = ("partition_0", "partition_1", "partition_2", "partition_3")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_touched_days_change(spark, data_dir, folder):
    lines = spark.read.parquet(f"{data_dir}/{folder}/landing_lines.parquet")
    table = spark.read.parquet(f"{data_dir}/{folder}/warehouse_current.parquet")
    recent = lines.where(f"arrival_ts >= timestamp '{day_reload.SINCE}'").select(*PARTS[:3]).distinct().collect()
    touched = {arrival_date(*r) for r in recent}
    before, load = current_rows(table.collect()), new_rows([tuple(r) for r in lines.select("line", *PARTS).collect()])
    kept = Counter({row: n for row, n in before.items() if row[-1] not in touched})
    fresh = Counter({row: n for row, n in load.items() if row[-1] in touched})

    path = f"{scratch_dir(spark, 'test')}/warehouse"
    day_reload.create(spark, table, path)
    report = day_reload.reload_days(spark, lines, path, day_reload.SINCE).collect()
    assert current_rows(day_reload.read_days(spark, path).collect()) == kept + fresh
    assert len(report) == len(touched)
    assert sum(r.added for r in report) == fresh.total() and sum(r.removed for r in report) == before.total() - kept.total()

    again = day_reload.reload_days(spark, lines, path, day_reload.SINCE).collect()
    assert all(r.removed == r.added for r in again)
    assert day_reload.reload_days(spark, lines, path, "2100-01-01T00:00:00Z").count() == 0
    assert current_rows(day_reload.read_days(spark, path).collect()) == kept + fresh


def test_emptied_days_and_failed_runs(spark, monkeypatch):
    schema = "generated long, properties string, geometry_type string, geometry_coordinates array<double>, bbox array<double>, ingest_date int"
    rows = [(k, "{}", "Point", [1.0], None, day) for k, day in enumerate([20260101, 20260101, 20260102, None])]
    path = f"{scratch_dir(spark, 'test')}/warehouse"
    day_reload.create(spark, spark.createDataFrame(rows, schema), path)
    # Lines made up for the test: one is cut short, the other lies in a folder without a date.
    made = [("{", "2026", "01", "01", "00"), ('{"generated": 9}', None, "01", "02", "00")]
    lines = spark.createDataFrame(made, "line string, partition_0 string, partition_1 string, partition_2 string, partition_3 string")
    lines = lines.selectExpr("*", "'f' file_path", "1 line_no", "timestamp '2026-05-01T00:00:00Z' arrival_ts")
    held = lambda: sorted((r.generated, r.ingest_date) for r in day_reload.read_days(spark, path).collect())

    def fail(*_):
        raise OSError("no space")

    with monkeypatch.context() as patch:
        patch.setattr(files, "publish", fail)
        with pytest.raises(OSError):
            day_reload.reload_days(spark, lines, path, day_reload.SINCE)
    assert held() == [(0, 20260101), (1, 20260101), (2, 20260102), (3, None)]
    report = day_reload.reload_days(spark, lines, path, day_reload.SINCE).collect()
    assert sorted(map(tuple, report)) == [("20260101", 2, 0), ("none", 1, 1)]
    assert held() == [(2, 20260102), (9, None)]
