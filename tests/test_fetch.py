"""Retry rules of the feed window fetch, against scripted transports."""

from quakelake.sources.feed_api import FeedWindowReader, fetch_window


class Scripted:
    def __init__(self, answers):
        self.answers = list(answers)
        self.urls = []

    def get(self, url, timeout):
        self.urls.append(url)
        answer = self.answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer


def test_status_500_every_time_gives_three_attempts():
    waits = []
    t = Scripted([(500, "busy")] * 5)
    assert fetch_window(t, "u", 3, 2.0, 30.0, 10.0, sleep=waits.append) == (500, 3, None)
    assert len(t.urls) == 3 and waits == [2.0, 4.0]


def test_exception_then_success():
    t = Scripted([ConnectionError("reset"), (204, None), (200, "{}")])
    assert fetch_window(t, "u", 3, 0.0, 0.0, 10.0, sleep=lambda s: None) == (200, 3, "{}")


def test_windows_are_split_into_tasks():
    reader = FeedWindowReader(
        {"start": "2026-04-01T00:00:00Z", "end": "2026-04-02T01:00:00Z", "window_hours": "1", "windows_per_task": "24"}
    )
    parts = reader.partitions()
    assert [len(p.windows) for p in parts] == [24, 1]
    assert parts[1].windows[0][0].startswith("2026-04-02T00:00:00")
