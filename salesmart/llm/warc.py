"""Web archives (WARC 1.1) in which equal payloads are stored once.

Records with equal payloads are found by shuffling headers, not payloads, by
payload digest. One of them becomes the response, the others become revisit
records that refer to it. Every record is a gzip member of its own, so that
other tools can seek to it, and archives are bounded by bytes. Reading follows
the content lengths in the headers, so payloads may contain anything, also the
text of other WARC records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.operators.joins import broadcast_if_small
from salesmart.session import run_dir

CRLF = "\r\n"
ARCHIVE_BYTES = 64 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """Bare base32 SHA-1 of a text in UTF-8."""
    digits = F.sha1(payload)
    # Ten hexadecimal digits are eight base32 digits.
    groups = [
        F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)
    ]
    return F.translate(
        F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def resolve_duplicates(pages: DataFrame, smallest_payload: int = 0) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to`` to ``page_id, url, html`` rows.

    Of equal payloads the one with the largest page_id has a null
    ``refers_to``, the others name its page_id. Payloads under
    ``smallest_payload`` bytes never refer to others. Payloads stay where they
    are unless the revisits are too many to broadcast.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "payload_digest", payload_digest(F.col("html"))
    )
    headers = stored(
        payloads.filter(F.octet_length("html") >= smallest_payload)
        .select("page_id", "payload_digest")
        .distinct(),
        "payload-headers",
    )
    # Written before the join, so that adaptive execution can split a payload that many pages share.
    originals = stored(
        headers.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to")), "originals"
    )
    revisits = stored(
        headers.join(originals, "payload_digest").filter("page_id < refers_to"), "revisits"
    )
    return payloads.join(broadcast_if_small(revisits), ["page_id", "payload_digest"], "left")


def _record(date: str) -> Column:
    """The text of one WARC record."""
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))
    # A blank or control character would end or split the header line.
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    record_id = lambda column: F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))
    own_id = F.coalesce(record_id("page_id"), F.lit("<urn:page:>"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", own_id),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("WARC-Refers-To", record_id("refers_to")),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    # concat_ws leaves out fields that are null.
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF + CRLF), block, F.lit(CRLF + CRLF))


def _gzip(record: bytes) -> bytes:
    """A gzip member that holds ``record``."""
    member = zlib.compressobj(wbits=31)
    return member.compress(record) + member.flush()


def write_archives(
    records: DataFrame, path: str, date: str | None = None, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write the rows of :func:`resolve_duplicates` as gzipped WARC files under ``path``.

    ``date`` is the capture time in the records, by default the present time.
    An archive is closed with the record that takes it to ``archive_bytes``, so
    this bounds what one writer or reader holds, but for its last record.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(members: list[bytes]) -> pa.RecordBatch:
        # A member ends with its record's length, whose highest byte is zero below 16 MB.
        # That byte is left to the text writer, which ends every line with it.
        if members[-1][-1]:
            members.append(_gzip(b""))
        content = b"".join(members)[:-1]
        return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["archive"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for record in batch.column(0):
                members.append(_gzip(record.as_buffer()))
                size += len(members[-1])
                if size >= archive_bytes:
                    yield archive(members)
                    members, size = [], 0
        if members:
            yield archive(members)

    archives = records.select(_record(date).cast("binary").alias("record")).mapInArrow(run, "archive binary")
    archives.select(F.col("archive").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", 1
    ).text(path)


def _parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one gzipped WARC file."""
    page = lambda value: int(number) if value and (number := value.strip("<>").rpartition(":")[2]) else None
    archive = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # the line breaks after a record
        head = {}
        while line := archive.readline().strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = archive.read(int(head["content-length"]))
        record = {
            "page_id": page(head["warc-record-id"]),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "refers_to": page(head.get("warc-refers-to")),
        }
        if record["record_type"] != "revisit":
            payload = block.partition(b"\r\n\r\n")[2]
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if f"sha1:{digest}" != head["warc-payload-digest"]:
                raise ValueError(f"page {record['page_id']}: payload does not match its digest")
            record |= {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload}
        yield record


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the gzipped WARC files under ``path``, their payloads checked by digest.

    Revisit records come without payload, digest and length; see
    :func:`resolve_revisits`. ``payloads=False`` checks but does not return them.
    """
    fields = [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
    schema = pa.schema(fields)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in _parse_archive(content.as_py()):
                    if not payloads:
                        record.pop("payload", None)
                    rows.append(record)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the payload length and digest of the response they refer to."""
    responses = (
        records.filter("record_type = 'response'")
        .select(
            F.col("page_id").alias("refers_to"),
            F.col("payload_digest").alias("_digest"),
            F.col("payload_bytes").alias("_bytes"),
        )
        .distinct()
    )
    responses = stored(responses, "responses")
    return records.join(responses, "refers_to", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` to deduplicated archives, read them back and list the records.

    ``pages`` needs ``page_id``, ``url`` and ``html``; null html counts as
    empty, other columns are ignored, and a repeated row gets a record for each
    time. Pages without page_id are responses that nothing refers to. Returns
    ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per
    record. ``path`` is a new folder for the archives, by default one under the
    shared checkpoint folder.
    """
    spark = pages.sparkSession
    path = path or run_dir(spark, "archives")
    write_archives(resolve_duplicates(pages), path)
    headers = stored(read_archives(spark, path, payloads=False).drop("payload"), "records")
    return resolve_revisits(headers)
