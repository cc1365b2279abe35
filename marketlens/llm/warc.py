"""Deduplicated web archives: equal payloads are stored once and revisited.

``resolve_revisits`` works on headers only: it shuffles (digest, page_id, url),
takes the smallest page_id of each digest as the original response and joins
the other records to it.  ``write_archives`` joins that to the pages by page_id,
which no hot digest can skew, and writes WARC 1.1 records with fresh headers.
Spark's own writer commits the files, so lost tasks leave nothing behind and any
file system that Spark can write to will do.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: Ends each record; the text writer puts it after every row.
RECORD_END = END * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:page:"
_BASE32HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

READ_SCHEMA = ("page_id bigint, payload_bytes bigint, payload_digest string, "
               "record_type string, refers_to bigint")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as WARC headers carry it; eight digits stand for ten hex digits."""
    hexes = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexes, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), _BASE32HEX, _BASE32)


def _payload() -> Column:
    return F.encode(F.coalesce("html", F.lit("")), "UTF-8")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The records that revisit another: page_id, digest, refers_to and its refers_to_url.

    Among records with equal payloads of at least ``min_bytes`` bytes, the one
    with the smallest page_id is the response; a NULL page_id sorts last.  Rows
    that repeat both the payload and that page_id are all responses.
    """
    headers = (pages.select("page_id", "url", _payload().alias("payload"))
               .where(F.octet_length("payload") >= min_bytes)
               .select("page_id", "url", payload_digest(F.col("payload")).alias("digest")))
    first = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url"))
    originals = (headers.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("digest", F.col("first.page_id").alias("refers_to"),
                                        F.col("first.url").alias("refers_to_url")))
    return (headers.join(originals, "digest")
            .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
            .groupBy("page_id", "digest")
            .agg(F.min("refers_to").alias("refers_to"), F.min("refers_to_url").alias("refers_to_url")))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a NULL value; line ends in values become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(END)),
                      F.lit(""))


def _record(date: Column) -> Column:
    """One WARC record, without its end, from a page joined to its revisit."""
    revisit = F.col("refers_to").isNotNull()
    record_id = F.concat(F.lit(f"<{_RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("html"), F.lit(END * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", record_id),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", date),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{_RECORD_ID}"), F.col("refers_to"), F.lit(">")))),
        _header("WARC-Refers-To-Target-URI", F.when(revisit, F.col("refers_to_url"))),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END), block)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str | None = None,
                   records_per_file: int = 20_000) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    A NULL html counts as empty, a NULL url gives no target URI, and further
    columns are ignored.  ``date`` (like 2024-01-31T00:00:00Z) defaults to now.
    An empty table gives a folder without records.
    """
    revisits = resolve_revisits(pages, min_bytes).select(
        F.col("page_id").alias("of"), F.col("digest").alias("of_digest"), "refers_to", "refers_to_url")
    stamped = F.lit(date) if date else F.date_format(
        F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        payload_digest(_payload()).alias("digest"))
    same = F.col("page_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest"))
    (full.join(revisits, same, "left").select(_record(stamped).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _field(headers: str, name: str) -> str | None:
    found = re.search(rf"^{name}: *(.*?)\r?$", headers, re.MULTILINE | re.IGNORECASE)
    return found and found[1]


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(_RECORD_ID)
    return int(number) if number else None


class _Joined(io.RawIOBase):
    """The bytes of an archive, put together from batches of its lines as they are read."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.batches, self.rest = batches, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.rest and (batch := next(self.batches, None)) is not None:
            self.rest = memoryview("".join(f"{line}\n" for line in batch["value"].to_pylist()).encode())
        size = min(len(buffer), len(self.rest))
        buffer[:size], self.rest = self.rest[:size], self.rest[size:]
        return size


def _records(archive: io.BufferedReader) -> Iterator[tuple]:
    """The READ_SCHEMA rows of archives that follow each other, read record by record."""
    while line := archive.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := archive.readline()).strip():
            head.append(line)
        headers = b"".join(head).decode()
        block = archive.read(int(_field(headers, "Content-Length")))
        http, _, payload = block.partition(b"\r\n\r\n")
        if _field(headers, "WARC-Type") == "revisit":
            size = int(_field(http.decode(), "Content-Length"))
            digest = _field(headers, "WARC-Payload-Digest").removeprefix("sha1:")
        else:
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (_page_id(_field(headers, "WARC-Record-ID")), size, digest, _field(headers, "WARC-Type"),
               _page_id(_field(headers, "WARC-Refers-To")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, with the columns of READ_SCHEMA.

    ``payload_digest`` and ``payload_bytes`` of a response are computed from
    its payload; those of a revisit come from its headers.  Archives may have any
    size, as a task holds a few thousand lines and one record at a time.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("bigint") else pa.string())
                            for c in READ_SCHEMA.split(", ")])
        records = _records(io.BufferedReader(_Joined(batches), 1 << 20))
        while rows := list(islice(records, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    lines = spark.read.option("lineSep", "\n").text(path)  # a gzipped file is never split, so its lines stay in order
    return lines.mapInArrow(parse, READ_SCHEMA)
