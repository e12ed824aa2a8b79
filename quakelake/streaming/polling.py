"""Asking feeds for their windows: requests, retries and what counts as an answer.

A request is good when its status is 200 and its document and features are
valid; other requests are repeated. All of it is row by row, so a stream of due
windows becomes a stream of responses without state or shuffles of its own,
and its sink's checkpoint is the only record of progress that is needed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.functions.json_values import one_object
from quakelake.operators import validate as V
from quakelake.operators.delivery import ship_with_tasks
from quakelake.operators.documents import OK_STATUS, materialize
from quakelake.sources.feed_api import DEFAULT_MAX_WAIT, DEFAULT_MIN_WAIT, DEFAULT_TIMEOUT, URL_TEMPLATE

MAX_REQUESTS = 3

ANSWER = ("response_id", "requested_at", "status", "body")
ANSWER_SCHEMA = "response_id bigint, requested_at timestamp, status int, body string"

# Given windows with the number of the ``request`` to make (null: none), adds the columns of ANSWER.
Ask = Callable[[DataFrame], DataFrame]


def answered_windows(windows: DataFrame, ask: Ask, max_requests: int = MAX_REQUESTS) -> DataFrame:
    """One response per window, the first good one or else the last, with the number of ``requests`` made.

    ``good`` says whether a request succeeded; the others have no document.
    """
    rows = windows.select("feed", "window_start", "window_end", F.lit(0).alias("requests"), F.lit(False).alias("good"))
    rows = rows.withColumns({name: F.lit(None).cast(kind) for name, kind in (c.split() for c in ANSWER_SCHEMA.split(", "))})
    for number in range(1, max_requests + 1):
        before = rows.select("feed", "window_start", "window_end", "requests", "good", F.struct(*ANSWER).alias("before"))
        asked = ask(before.withColumn("request", F.when(~F.col("good"), F.lit(number))))
        answer = F.when(F.col("good"), F.col("before")).otherwise(F.struct(*ANSWER))
        asked = asked.select(
            "feed", "window_start", "window_end", F.coalesce("request", "requests").alias("requests"), "good", answer.alias("answer")
        )
        document = F.when(~F.col("good") & (F.col("answer.status") == OK_STATUS), F.col("answer.body"))
        verdict = V.document_verdict(one_object(document))
        valid = V.let(verdict, lambda v: v["envelope_reason"].isNull() & v["feature_fail"].isNull())
        good = F.col("good") | (document.isNotNull() & valid)
        rows = materialize(asked.withColumn("good", F.coalesce(good, F.lit(False))))
        rows = rows.select("feed", "window_start", "window_end", "requests", "good", "answer.*")
    return rows


def over_transport(make_transport: Callable[[dict], object], options: dict, sleep=time.sleep) -> Ask:
    """Requests through a transport made on the executors (see ``sources.feed_api``), waiting longer before each retry.

    ``options`` holds ``base_url``, in which ``{feed}`` stands for the feed's
    name, and may hold ``min_wait``, ``max_wait`` and ``timeout`` in seconds.
    """
    shortest, longest = float(options.get("min_wait", DEFAULT_MIN_WAIT)), float(options.get("max_wait", DEFAULT_MAX_WAIT))
    timeout = float(options.get("timeout", DEFAULT_TIMEOUT))

    def fetch(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        transport = make_transport(options)
        for urls, numbers in batches:
            answers = []
            for url, number in zip(urls, numbers):
                answer = (None, None)
                if pd.notna(number):
                    if number > 1:
                        sleep(min(longest, shortest * 2 ** (number - 2)))
                    try:
                        answer = transport.get(url, timeout)
                    except Exception:  # a request without an answer
                        pass
                answers.append(answer)
            yield pd.DataFrame(answers, columns=["status", "body"]).astype({"status": "Int32"})

    def ask(windows: DataFrame) -> DataFrame:
        ship_with_tasks("quakelake")
        request = F.pandas_udf(fetch, "status int, body string").asNondeterministic()
        seconds = [F.unix_seconds(name) for name in ("window_start", "window_end")]
        start, end = (F.date_format(F.to_utc_timestamp(F.timestamp_seconds(t), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss") for t in seconds)
        base = F.replace(F.lit(options["base_url"]), F.lit("{feed}"), F.url_encode("feed"))
        url = F.format_string(URL_TEMPLATE.format(base="%s", start="%s", end="%s"), base, start, end)
        asked = materialize(windows.withColumn("answer", request(url, "request")))
        made = {"response_id": F.xxhash64("feed", *seconds, "request"), "requested_at": F.current_timestamp()}
        return asked.select(*windows.columns, "answer.*").withColumns(made)

    return ask
