"""WARC archives of web pages: writing them, and reading them back whole.

A page is an HTTP response in chunked transfer framing.  Of pages with equal
payloads only the one with the least id is stored; the others are revisit
records.  Records longer than a segment continue in records of their own, which
the reader groups by the identifier of their origin, puts in order, and checks
against the total length before it decodes the framing.

A NULL page counts as empty.  Pages equal in id and payload are all responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm.batches import portions
from threadpulse.llm.storage import MAX_BROADCAST_KEYS, saved

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 4000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
END = "\r\n\r\n"

RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                    ("segment", pa.int64()), ("origin", pa.string()), ("total_bytes", pa.int64()), ("block", pa.binary())])
RECORD_SQL = ("record_id string, record_type string, page_id bigint, url string, payload_bytes bigint, payload_digest string, "
              "refers_to bigint, segment bigint, origin string, total_bytes bigint, block binary")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pieces_of(data: bytes, most: int) -> Iterator[bytes]:
    """Cut UTF-8 text into pieces of at most ``most`` bytes, never inside a character."""
    start = 0
    while start < len(data):
        end = min(start + most, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80 and end > start + 1:
            end -= 1
        yield data[start:end]
        start = end


def chunked(payload: bytes) -> bytes:
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in pieces_of(payload, CHUNK_BYTES)) + b"0\r\n\r\n"


def unchunked(message: bytes) -> bytes:
    """The payload of an HTTP message, without its head and transfer framing."""
    head, _, body = message.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head):
        return body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _record(kind: str, record_id: str, block: bytes, **fields) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def records_of(row: int, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page.  ``row`` tells pages apart whose id is repeated."""
    name = str(uuid.uuid5(uuid.NAMESPACE_OID, f"{row}/{page_id}"))
    address = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url is not None else None
    fields = {"WARC_Target_URI": address, "WARC_Payload_Digest": "sha1:" + digest_of(payload),
              "Page_ID": page_id, "Page_Bytes": len(payload)}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", name, HTTP_HEAD, **fields, WARC_Profile=profile, Refers_To_Page_ID=refers_to)
        return
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record("response", name, block, **fields)
        return
    segments = list(pieces_of(block, SEGMENT_BYTES))
    yield _record("response", name, segments[0], **fields, WARC_Segment_Number=1)
    for number, segment in enumerate(segments[1:], 2):
        yield _record("continuation", str(uuid.uuid5(uuid.UUID(name), str(number))), segment,
                      WARC_Segment_Number=number, WARC_Segment_Origin_ID=f"<urn:uuid:{name}>",
                      WARC_Segment_Total_Length=len(block) if number == len(segments) else None)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC files.

    Payloads of fewer than ``least_bytes`` bytes are stored each time they occur.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digest = F.sha1("html")
    copied = saved(rows.where(F.octet_length("html") >= least_bytes).groupBy(digest.alias("digest"))
                   .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "copied-pages")
    if copied.count() <= MAX_BROADCAST_KEYS:
        copied = F.broadcast(copied)
    dealt = rows.join(copied, digest == copied["digest"], "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page")).alias("refers_to"),
        F.monotonically_increasing_id().alias("row"))

    def run(batches):
        for batch in portions(batches, "html"):
            columns = [batch.column(c).to_pylist() for c in ("row", "page_id", "url")]
            payloads = batch.column("html").cast(pa.binary()).to_pylist()
            records = [r for x in zip(*columns, payloads, batch.column("refers_to").to_pylist()) for r in records_of(*x)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary()).cast(pa.string())], names=["value"])

    dealt.mapInArrow(run, "value string").write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (names in lower case) and block of each record of a file, which may be gzipped."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = {}
        for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, data[start:at]


def _read_files(batches):
    number = lambda value: None if value is None else int(value)
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for fields, block in parse_records(content.as_py()):
                get = fields.get
                rows.append({
                    "record_id": get("warc-record-id"), "record_type": get("warc-type"), "page_id": number(get("page-id")),
                    "url": get("warc-target-uri"), "payload_bytes": number(get("page-bytes")),
                    "payload_digest": get("warc-payload-digest", "").removeprefix("sha1:"),
                    "refers_to": number(get("refers-to-page-id")), "segment": number(get("warc-segment-number")),
                    "origin": get("warc-segment-origin-id") or get("warc-record-id"),
                    "total_bytes": number(get("warc-segment-total-length")), "block": block})
                size += len(block)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORD)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD)


def _decode(batches):
    """Join each response's blocks, which must be complete, to its payload, which must have the stated digest."""
    for batch in batches:
        payloads = []
        for kind, digest, blocks, total, origin in zip(*(batch.column(c).to_pylist() for c in (
                "record_type", "payload_digest", "blocks", "total_bytes", "origin"))):
            if blocks is None or total is not None and sum(map(len, blocks)) != total:
                raise ValueError(f"segments are missing of {origin}")
            payloads.append(unchunked(b"".join(blocks)) if kind == "response" else None)
            if kind == "response" and digest and digest_of(payloads[-1]) != digest:
                raise ValueError(f"a payload doesn't have its record's digest {digest}")
        sizes = [old if x is None else len(x) for x, old in zip(payloads, batch.column("payload_bytes").to_pylist())]
        kept = [batch.column(c) for c in ("page_id", "url", "record_type", "payload_digest", "refers_to")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())], names=[
            "page_id", "url", "record_type", "payload_digest", "refers_to", "payload_bytes", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the WARC files under ``path``; ``payload`` is NULL for revisits.

    Records of other types, such as requests, are passed over.  Fails if segments are missing or a payload differs from its digest.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read_files, RECORD_SQL)
    fields = ["record_type", "page_id", "url", "payload_bytes", "payload_digest", "refers_to"]
    pages = F.col("record_type").isin("response", "revisit")
    whole = records.where(F.col("segment").isNull() & pages).select(
        *fields, "origin", F.lit(None).cast("bigint").alias("total_bytes"), F.array("block").alias("blocks"))
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    joined = (records.where("segment is not null").groupBy("origin")
              .agg(F.min_by(F.struct(*fields), "segment").alias("first"), parts.alias("parts"),
                   F.coalesce(F.max("total_bytes"), F.lit(-1)).alias("total_bytes"))
              .select("first.*", "origin", "total_bytes", F.col("parts.block").alias("blocks")))
    return whole.unionByName(joined).mapInArrow(
        _decode, "page_id bigint, url string, record_type string, payload_digest string, refers_to bigint, "
                 "payload_bytes bigint, payload binary")
