"""A streaming source of the feed windows that are due, as their hours close.

``spark.readStream.format("feed_schedule")`` yields one row per feed and window
(``feed, window_start, window_end``) once the window has ended. Its offset is
the end of the last window handed out, so the checkpoint of a stream says which
windows are done: a restarted stream goes on with the next one, and windows
that closed in the meantime follow at once.

Options: ``feeds`` (JSON list of names), ``start`` (ISO time of the first
window), ``until`` (no window ends later; default: none), ``window_hours``
(default 1) and ``windows_per_task`` (default 24, each for every feed).
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quakelake.operators.delivery import ship_with_tasks
from quakelake.sources.feed_api import _instant

SCHEMA = "feed string, window_start timestamp, window_end timestamp"


class DueWindows(InputPartition):
    """Consecutive windows between two times, in seconds since the epoch."""

    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start, self.end = start, end


class ScheduleReader(DataSourceStreamReader):
    def __init__(self, options: dict, clock=time.time):
        self.feeds = json.loads(options["feeds"])
        self.start = int(_instant(options["start"]).timestamp())
        self.until = int(_instant(options["until"]).timestamp()) if options.get("until") else None
        self.step = int(3600 * float(options.get("window_hours", 1)))
        self.per_task = int(options.get("windows_per_task", 24))
        self.clock = clock

    def initialOffset(self) -> dict:
        return {"closed": self.start}

    def latestOffset(self) -> dict:
        """The end of the last window that has closed by now."""
        now = int(self.clock())
        last = now if self.until is None else min(now, self.until)
        return {"closed": self.start + max(0, last - self.start) // self.step * self.step}

    def partitions(self, start: dict, end: dict) -> list[DueWindows]:
        size = self.step * self.per_task
        return [DueWindows(at, min(at + size, end["closed"])) for at in range(start["closed"], end["closed"], size)]

    def read(self, partition: DueWindows) -> Iterator[tuple]:
        for at in range(partition.start, partition.end, self.step):
            bounds = [datetime.fromtimestamp(t, timezone.utc) for t in (at, at + self.step)]
            for feed in self.feeds:
                yield (feed, *bounds)


class FeedSchedule(DataSource):
    """Data source ``feed_schedule``: one row per feed and closed window."""

    @classmethod
    def name(cls) -> str:
        return "feed_schedule"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> ScheduleReader:
        return ScheduleReader(dict(self.options))


def due_windows(spark: SparkSession, feeds: list[str], start: str, until: str | None = None, window_hours: float = 1) -> DataFrame:
    """A stream of the windows of ``feeds`` from ``start`` on, each once it has closed."""
    ship_with_tasks("quakelake")
    spark.dataSource.register(FeedSchedule)
    reader = spark.readStream.format("feed_schedule").option("feeds", json.dumps(feeds)).option("start", start)
    if until:
        reader = reader.option("until", until)
    return reader.option("window_hours", str(window_hours)).load()
