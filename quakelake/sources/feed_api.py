"""A Spark data source that fetches feed windows from a GeoJSON feed API.

``spark.read.format("feed_windows")`` plans the windows of ``window_hours``
between ``start`` (inclusive) and ``end`` (exclusive) as input partitions of
``windows_per_task`` consecutive windows each, so a backfill of many windows
fetches in parallel across the cluster. Each window is requested through a
transport with up to ``max_attempts`` attempts: any exception and any status other than 200 is
retried after an exponential wait between ``min_wait`` and ``max_wait``
seconds. A window that never answers 200 is still reported, with its last
status, so failed windows stay visible downstream.

The transport is injected, either at registration or through option
``transport`` naming a callable ``"package.module:factory"``; it is called on
the executor with the reader options; the object it returns has ``get(url, timeout) -> (status,
body)``. The default uses the standard library's HTTP client.

Rows: ``feed, window_start, window_end, url, status, attempts, body``.
"""

from __future__ import annotations

import importlib
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "feed string, window_start timestamp, window_end timestamp, url string, status int, attempts int, body string"
)

DEFAULT_ATTEMPTS = 3
DEFAULT_MIN_WAIT = 2.0
DEFAULT_MAX_WAIT = 30.0
DEFAULT_TIMEOUT = 30.0

# Query string of a window request, as the feed API expects it.
URL_TEMPLATE = "{base}?format=geojson&starttime={start}&endtime={end}"


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


class HttpTransport:
    """Plain HTTP GET with a timeout."""

    def __init__(self, options: dict):
        self.options = options

    def get(self, url: str, timeout: float) -> tuple[int, str | None]:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None


def transport_factory(options: dict):
    """The callable named by option ``transport``, resolved where the query is
    planned and shipped to the executors with the reader."""
    spec = options.get("transport")
    if not spec:
        return HttpTransport
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class WindowPartition(InputPartition):
    """A run of consecutive windows fetched by one task."""

    def __init__(self, windows: list[tuple[str, str]]):
        super().__init__(windows)
        self.windows = windows


def fetch_window(transport, url: str, attempts: int, min_wait: float, max_wait: float, timeout: float, sleep=time.sleep):
    """(status, attempts made, body) of one window: the first 200 answer, or the last failure."""
    status, body = None, None
    for attempt in range(1, attempts + 1):
        try:
            status, body = transport.get(url, timeout)
        except Exception:
            status, body = None, None
        if status == 200:
            return status, attempt, body
        if attempt < attempts:
            sleep(min(max_wait, max(min_wait, min_wait * 2 ** (attempt - 1))))
    return status, attempts, None


class FeedWindowReader(DataSourceReader):
    def __init__(self, options: dict, make_transport=None):
        self.options = options
        self.make_transport = make_transport or transport_factory(options)

    def partitions(self):
        start, end = _instant(self.options["start"]), _instant(self.options["end"])
        step = timedelta(hours=float(self.options.get("window_hours", 1)))
        per_task = int(self.options.get("windows_per_task", 1))
        windows, t = [], start
        while t < end:
            windows.append((t.isoformat(), min(t + step, end).isoformat()))
            t += step
        return [WindowPartition(windows[i : i + per_task]) for i in range(0, len(windows), per_task)]

    def read(self, partition: WindowPartition):
        o = self.options
        transport = self.make_transport(o)
        fmt = "%Y-%m-%dT%H:%M:%S"
        for start_text, end_text in partition.windows:
            start, end = _instant(start_text), _instant(end_text)
            url = URL_TEMPLATE.format(base=o["base_url"], start=start.strftime(fmt), end=end.strftime(fmt))
            status, attempts, body = fetch_window(
                transport,
                url,
                int(o.get("max_attempts", DEFAULT_ATTEMPTS)),
                float(o.get("min_wait", DEFAULT_MIN_WAIT)),
                float(o.get("max_wait", DEFAULT_MAX_WAIT)),
                float(o.get("timeout", DEFAULT_TIMEOUT)),
            )
            yield (o.get("feed"), start, end, url, status, attempts, body)


class FeedWindowSource(DataSource):
    """Data source ``feed_windows``: one row per fetched feed window."""

    # Transport factory fixed at registration; None means option ``transport``.
    transport = None

    @classmethod
    def name(cls) -> str:
        return "feed_windows"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FeedWindowReader:
        factory = type(self).transport
        return FeedWindowReader(dict(self.options), factory)


def register(spark, transport=None) -> None:
    """Make ``spark.read.format("feed_windows")`` available in this session.

    ``transport``, when given, is a factory called with the reader options on
    the executors; it travels with the source, so the workers need not be
    able to import the code that defines it.
    """
    from quakelake.operators.delivery import ship_with_tasks

    ship_with_tasks("quakelake")
    source = FeedWindowSource
    if transport is not None:
        source = type("FeedWindowSource", (FeedWindowSource,), {"transport": staticmethod(transport)})
    spark.dataSource.register(source)
