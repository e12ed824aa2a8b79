"""Delivery of encoded records, batch by batch, from the executors.

Each accepted document's batches (see ``operators.encode``) are sent with a
client made on the executor by ``client_factory``. A send returns a failed
count and one response per record; when records fail, only those are resent,
at once and then after waits of 1, 2, 4, 8 and 16 seconds, at most five
times, after which the run fails. Counts rise when a record is enqueued, so
delivery is at least once: a task retried by Spark sends its batches again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.operators.encode import batch_rows

MAX_RESENDS = 5

DELIVERY_SCHEMA = "response_id long, position int, batch_no int, attempts int"


def ship_with_tasks(module_name: str) -> None:
    """Serialise functions of ``module_name`` (and its submodules) by value in
    Python tasks, so workers run them without importing the package."""
    import sys

    from pyspark import cloudpickle

    module = sys.modules.get(module_name)
    if module is not None and module_name not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(module)


class DeliveryClient(Protocol):
    def put_record_batch(self, records: list[bytes]) -> dict: ...


class DeliveryFailed(RuntimeError):
    """Records still failed after every resend."""


def send_batch(
    client: DeliveryClient,
    records: list[bytes],
    sleep: Callable[[float], None] = time.sleep,
    max_resends: int = MAX_RESENDS,
) -> list[int]:
    """Send one batch, resending only failed records; returns attempts per record."""
    attempts = [1] * len(records)
    pending = list(range(len(records)))
    response = client.put_record_batch(records)
    if response["FailedPutCount"] == 0:
        return attempts
    for i in range(max_resends):
        pending = [pending[k] for k, r in enumerate(response["RequestResponses"]) if r.get("ErrorCode")]
        for j in pending:
            attempts[j] += 1
        response = client.put_record_batch([records[j] for j in pending])
        if response["FailedPutCount"] == 0:
            return attempts
        sleep(2**i)
    raise DeliveryFailed(f"{response['FailedPutCount']} records failed after {max_resends} resends")


def deliver(
    encoded_docs: DataFrame,
    client_factory: Callable[[], DeliveryClient],
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Send every batch of ``encoded_docs`` (see ``encode.encoded_documents``), one
    row at a time, and return the attempts each record took.

    The library is shipped to the Python workers with the task itself, so
    executors need no separate install of it.
    """
    ship_with_tasks("quakelake")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            out = []
            for batch in pdf.itertuples(index=False):
                payload = [(line + "\n").encode("utf-8") for line in batch.lines]
                for offset, n in enumerate(send_batch(client, payload, sleep)):
                    out.append((batch.response_id, batch.first + offset, batch.batch_no, n))
            yield pd.DataFrame(out, columns=["response_id", "position", "batch_no", "attempts"])

    return batch_rows(encoded_docs, "response_id").drop("line_bytes").mapInPandas(run, DELIVERY_SCHEMA)


def with_deliveries(docs: DataFrame, answers: DataFrame) -> DataFrame:
    """Add to encoded documents what a delivery service's recorded answers say of them.

    ``sent`` is the number of records sent: a record refused on its first send and
    all resends fails its batch, and no later batch is sent. ``refused`` lists the
    positions of such records. Sends without an answer were accepted whole.
    """
    sends = answers.select("response_id", "send_no", F.explode("failed_positions").alias("position"))
    refused = sends.filter(F.col("send_no").between(1, MAX_RESENDS + 1)).groupBy("response_id", "position").agg(
        F.count_distinct("send_no").alias("sends")
    )
    refused = refused.filter(F.col("sends") == MAX_RESENDS + 1).groupBy("response_id").agg(
        F.collect_set("position").alias("refused")
    )
    joined = docs.join(refused, "response_id", "left")
    records = F.size("lines")
    inside = F.filter(F.coalesce("refused", F.array().cast("array<int>")), lambda p: p < records)
    joined = joined.withColumn("refused", inside)
    next_batch = F.array_min(F.filter("starts", lambda start: start > F.array_min("refused")))
    sent = F.coalesce(next_batch, records)
    return joined.withColumn("sent", sent).withColumn("refused", F.filter("refused", lambda p: p < F.col("sent")))


class FolderDeliveryClient:
    """A delivery service that writes each batch as one file into a folder.

    The folder may be any URI pyarrow understands (a shared file system,
    HDFS, an object store), so batches sent from executors land in one place.
    """

    def __init__(self, folder: str):
        import uuid

        from pyarrow import fs

        uri = folder if "://" in folder else f"file://{folder}"
        self.fs, self.path = fs.FileSystem.from_uri(uri)
        self.fs.create_dir(self.path, recursive=True)
        self.prefix = uuid.uuid4().hex
        self.sent = 0

    def put_record_batch(self, records: list[bytes]) -> dict:
        name = f"{self.path}/{self.prefix}-{self.sent:08d}.jsonl"
        with self.fs.open_output_stream(name) as out:
            out.write(b"".join(records))
        self.sent += 1
        return {"FailedPutCount": 0, "RequestResponses": [{} for _ in records]}
