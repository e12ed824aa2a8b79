"""WARC archives without repeated payloads.

Headers are brought together by payload digest. Of equal payloads the largest
record id keeps its response; the others become revisit records that refer to
it and carry no payload. Reading an archive back joins each revisit record to
its original response.

A WARC record ends with two line breaks, so Spark's text writer, with these as
its line separator, writes archives in parallel and compressed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.storage import ship_library, stored
from quakelake.session import scratch_dir
from quakelake.sources.tables import read_table

# Payloads with fewer bytes are always stored in full.
LEAST_BYTES = 1000
# Records in one archive file, which is read back by one task.
RECORDS_PER_FILE = 2_000

_END = "\r\n\r\n"
_ID_PREFIX = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(records: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``records`` (record_id long, uri, payload string) with bytes, digest and refers_to.

    ``refers_to`` names the response that a revisit repeats; it is null for
    responses. A null payload counts as empty. Rows that repeat a record id
    with the same payload share its fate.
    """
    payload = F.coalesce("payload", F.lit(""))
    headed = records.select(
        "record_id", "uri", payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha1(payload.cast("binary")).alias("digest")
    )
    repeated = headed.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.max("record_id").alias("original"), F.min("record_id").alias("least")
    )
    repeated = repeated.where("original != least").drop("least")
    refers_to = F.when(F.col("original") != F.col("record_id"), F.col("original"))
    return headed.join(repeated, "digest", "left").withColumn("refers_to", refers_to).drop("original")


def write_archives(records: DataFrame, path: str) -> None:
    """Write resolved records as gzipped WARC files with fresh headers under ``path``."""

    def name(column: str) -> Column:
        return F.concat(F.lit(f"<{_ID_PREFIX}"), F.col(column).cast("string"), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    uri = F.regexp_replace(F.coalesce("uri", F.lit("")), r"\s+", "%20")
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("record_id")),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("refers_to"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
    )
    record = F.concat(headers, F.lit(_END), F.when(revisit, "").otherwise(F.col("payload")))
    writer = records.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of every record of a gzipped archive, which may have several members."""
    parts = []
    while content:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    data, at = b"".join(parts), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        at = start + int(headers["Content-Length"]) + 4
        yield headers, data[start : at - 4]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``: record_id, record_type, refers_to, digest, uri, payload.

    The payload of a revisit record is null; ``digest`` is the header's.
    """
    ship_library(spark)

    def number(name: str | None) -> int | None:
        return int(name.removeprefix(f"<{_ID_PREFIX}").removesuffix(">")) if name else None

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [
                    (
                        number(headers["WARC-Record-ID"]),
                        headers["WARC-Type"],
                        number(headers.get("WARC-Refers-To")),
                        headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                        headers["WARC-Target-URI"],
                        None if headers["WARC-Type"] == "revisit" else payload,
                    )
                    for headers, payload in parse_archive(content)
                ]
                names = ["record_id", "record_type", "refers_to", "digest", "uri", "payload"]
                yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    schema = "record_id long, record_type string, refers_to long, digest string, uri string, payload binary"
    return files.mapInPandas(parse, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page, reads the archives back and reports each page's record."""
    pages = read_table(spark, root, "pages")
    path = f"{scratch_dir(spark, 'warc')}/archives"
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    write_archives(resolve_revisits(records), path)
    read = read_archives(spark, path)
    read = read.select("record_id", "record_type", "refers_to", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("digest"))
    read = stored(spark, read, "warc")
    # Only revisits look for an original; responses have their payload themselves.
    responses = read.where("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(F.first("bytes").alias("bytes"), F.first("digest").alias("digest"))
    revisits = read.where("record_type != 'response'").drop("bytes", "digest").join(originals, "refers_to")
    return responses.unionByName(revisits).select(
        F.col("record_id").alias("page_id"),
        F.col("bytes").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
