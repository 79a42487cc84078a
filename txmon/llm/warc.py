"""WARC archives that store each payload once, with later copies as revisit records.

Records are grouped by payload digest from their headers alone; the payload is stored with the smallest page id of
its group and the other records revisit it. Archives are gzip text files written and read by Spark itself.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.tables import stored, table
from txmon.sources.store import run_folder

#: Records in one archive file at most.
RECORDS_PER_FILE = 50_000
#: What the standard calls a revisit whose payload has the same digest.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER = re.compile(rb"([^:\r\n]+): ?(.*)\r\n")
_FIELDS = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
           ("refers_to", pa.int64()), ("payload", pa.binary())]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_digests(pages: DataFrame) -> DataFrame:
    """page_id, url, html (NULL: empty) and the payload's base32 SHA-1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([digest(x.as_buffer() if x.is_valid else b"") for x in b.column(2).cast(pa.binary())], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns, found], names=["page_id", "url", "html", "payload_digest"])

    source = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                          F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    return source.mapInArrow(run, "page_id long, url string, html string, payload_digest string")


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages of :func:`with_digests` whose payload another page holds, with that page's id and URL in ``original``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the smallest page_id holds it. Repeated rows of
    that id hold it each; rows without a page_id hold theirs too. Only headers are shuffled by digest, never payloads.
    """
    heads = pages.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "url", "payload_digest")
    first = (heads.groupBy("payload_digest").agg(F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    return heads.join(first, "payload_digest").where(F.col("page_id") != F.col("original.page_id"))


def _record_id(page: str, digest: str) -> Column:
    """A record's id, the same in the record and in those that refer to it."""
    code = F.md5(F.concat_ws(" ", F.col(page).cast("string"), F.col(digest)).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"), F.lit(">"))


def _one_line(url: str) -> Column:
    return F.replace(F.replace(F.col(url), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _records_of(rows: DataFrame, kind: str, more: list[Column], block: Column) -> DataFrame:
    headers = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), _record_id("page_id", "payload_digest")),
               F.concat(F.lit("WARC-Target-URI: "), _one_line("url")),
               F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
               F.concat(F.lit("X-Page: "), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))), *more,
               F.lit("Content-Type: application/http; msgtype=response"),
               F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    # the writer ends each value with a line feed, the last byte of a record's closing line ends
    return rows.select(F.concat(F.concat_ws("\r\n", *headers), F.lit("\r\n\r\n"), block, F.lit("\r\n\r")).alias("value"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per page into gzip archives under ``path``: a response, or a revisit without its payload.

    A revisit names the response's record, URL and date. Line ends inside a URL are percent-encoded, since a header is one
    line. An empty table gives no records.
    """
    rows, date = with_digests(pages), f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    again = stored(revisits(rows, least_bytes), "revisits")
    payload = F.col("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    dated = F.lit(f"WARC-Date: {date}")
    responses = _records_of(rows.join(again, ["page_id", "payload_digest"], "left_anti"), "response", [dated], F.concat(http, payload))
    original = again.select("*", F.col("original.page_id").alias("first"), F.col("original.url").alias("first_url"))
    copies = _records_of(original, "revisit", [
        dated, F.lit(f"WARC-Profile: {PROFILE}"), F.concat(F.lit("WARC-Refers-To: "), _record_id("first", "payload_digest")),
        F.concat(F.lit("WARC-Refers-To-Target-URI: "), _one_line("first_url")), F.lit(f"WARC-Refers-To-Date: {date}"),
        F.concat(F.lit("X-Refers-To-Page: "), F.col("first").cast("string"))], F.lit(""))
    (responses.unionByName(copies).write.options(compression="gzip", lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``, with their payloads as stored (revisits have none).

    A gzip file is read by one task from its start, line by line, and records are cut by their Content-Length, so
    payloads may hold anything, record headers included.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held, head, body, left = 0, b"", [], -1
        for batch in batches:
            for line in batch.column(0).to_pylist():
                line += b"\n"
                if left < 0:
                    head += line
                    if line == b"\r\n" and len(head) > 2:
                        fields = {k.lower(): v for k, v in _HEADER.findall(head)}
                        left, body = int(fields[b"content-length"]) + 4, []
                else:
                    body.append(line)
                    left -= len(line)
                    if left == 0:
                        payload = b"".join(body)[:-4].partition(b"\r\n\r\n")[2]  # without the HTTP header
                        rows.append((_number(fields[b"x-page"]), fields[b"warc-target-uri"].decode(),
                                     fields[b"warc-type"].decode(), fields[b"warc-payload-digest"][5:].decode(),
                                     _number(fields.get(b"x-refers-to-page", b"none")), payload))
                        held, head, left = held + len(payload), b"", -1
                        if held > 1 << 23:
                            yield _records(rows)
                            rows, held = [], 0
        yield _records(rows)

    return lines.mapInArrow(run, "page_id long, url string, record_type string, payload_digest string, "
                                 "refers_to long, payload binary")


def _number(text: bytes) -> int | None:
    return None if text == b"none" else int(text)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _FIELDS]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, _FIELDS)],
                                      names=[n for n, _ in _FIELDS])


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written into archives and read back, each revisit joined to the response that has its payload."""
    path = run_folder(spark, "warc")
    write_archives(table(spark, folder, "pages"), path)
    records = (read_archives(spark, path)
               .select("page_id", "payload_digest", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("own_bytes")))
    originals = (records.where("record_type = 'response'").groupBy("payload_digest")
                 .agg(F.max("own_bytes").alias("payload_bytes")))
    return (records.join(originals, "payload_digest", "left")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
