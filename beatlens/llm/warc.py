"""WARC archives: writing pages with revisit records, and reading records back from their segments."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.llm.texts import utf8

VERSION = b"WARC/1.1\r\n"
BREAK = b"\r\n\r\n"
# Longer blocks are written as a response and continuation records of this size.
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
NOT_IN_A_HEADER = re.compile(r"[\x00-\x20\x7f<>]")
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes bigint, payload binary, whole boolean"
)
SEGMENT = (
    "origin_id string, segment int, total_bytes bigint, record_type string, target_uri string, refers_to string, "
    "http boolean, block binary"
)


def sha1_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return VERSION + f"{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id, url: str | None, payload: bytes, first_id, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the two line ends that close each of them.

    The body of a response is framed in chunks, as servers send pages. A revisit
    names the page that has the payload and keeps the response's headers only.
    """
    name = f"<urn:page:{page_id}>"
    common = {
        "WARC-Record-ID": name, "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
        "WARC-Target-URI": NOT_IN_A_HEADER.sub(lambda c: f"%{ord(c[0]):02X}", url) if url else name[1:-1],
        "Content-Type": "application/http;msgtype=response",
    }
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first_id != page_id:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        block = status + b"Content-Length: %d" % len(payload) + BREAK
        yield _record({"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<urn:page:{first_id}>", "WARC-Profile": profile}, block)
        return
    chunks = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)] + [b""]
    block = status + b"Transfer-Encoding: chunked" + BREAK + b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks)
    if len(block) <= segment_bytes:
        yield _record({"WARC-Type": "response", **common}, block)
        return
    yield _record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for k, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        headers = {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{k}>", "WARC-Date": date,
            "WARC-Target-URI": common["WARC-Target-URI"], "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": k,
            "WARC-Segment-Total-Length": len(block) if last else None,
        }
        yield _record(headers, block[at : at + segment_bytes])


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, date: str | None = None) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped WARC files in a new ``folder``.

    Of pages with equal payloads, the one with the smallest id is a response and
    the others are revisits of it. NULL html is an empty payload. Each task writes one file through
    Spark's text writer, whose line separator is the end of a record.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", utf8(F.col("html")).alias("payload")).withColumn("_hash", F.sha2("payload", 256))
    firsts = pages.groupBy("_hash").agg(F.min("page_id").alias("first_id"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            records = [
                record
                for page_id, url, payload, first_id in zip(*(batch[name] for name in ("page_id", "url", "payload", "first_id")))
                for record in page_records(page_id.as_py(), url.as_py(), payload.as_py(), first_id.as_py(), date, segment_bytes)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = pages.join(firsts, "_hash").select("page_id", "url", "payload", "first_id").mapInArrow(batches, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", BREAK.decode()).option("compression", "gzip").text(folder)


def _records(parts: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[bytes, str], bytes, bool]]:
    """Headers (lower-case names), block and completeness of each record.

    ``parts`` are what stands between version lines, by file and in order. Where a block holds such a line
    itself, its parts are joined until they have the length that the header states.
    """
    held, of = b"", None

    def read(data: bytes) -> tuple[dict[bytes, str], bytes, bool]:
        head, _, rest = data.partition(BREAK)
        fields = (line.partition(b":") for line in head.split(b"\r\n"))
        headers = {name.strip().lower(): value.strip().decode("utf-8", "replace") for name, _, value in fields}
        length = headers.get(b"content-length", "")
        size = int(length) if length.isdecimal() else 0
        return headers, rest[:size], len(rest) >= size

    for file, part in parts:
        if held and file == of:
            record = read(held)
            if record[2]:
                yield record
                held = part
            else:
                held += VERSION + part
        else:
            if held:
                yield read(held)
            held, of = part, file
    if held:
        yield read(held)


def decode_http(block: bytes) -> tuple[bytes, int | None, bool]:
    """Payload, stated length and completeness of an HTTP response; the framing of a chunked body is taken off."""
    head, _, body = block.partition(BREAK)
    head = head.lower()
    stated = re.search(rb"\r\ncontent-length:\s*(\d+)", head)
    if not re.search(rb"\r\ntransfer-encoding:[^\r]*chunked", head):
        return body, int(stated[1]) if stated else None, True
    chunks, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size == 0:
            return b"".join(chunks), None, True
        chunks.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(chunks), None, False


def _result(name, kind, uri, refers_to, http, block, whole, keep_payload) -> tuple:
    payload, stated, framed = decode_http(block) if http else (block, None, True)
    return name, kind, uri, refers_to, payload, stated, whole and framed, keep_payload


def _decoded(rows: list[tuple], digests: list[str | None]) -> pa.RecordBatch:
    columns = [[] for _ in range(8)]
    for (name, kind, uri, refers_to, payload, stated, whole, keep), digest in zip(rows, digests):
        revisit = kind == "revisit"
        values = (
            name, kind, uri, refers_to, digest if revisit and digest else sha1_digest(payload),
            stated if revisit and stated is not None else len(payload), payload if keep and not revisit else None, whole,
        )
        for column, value in zip(columns, values):
            column.append(value)
    types = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.bool_()]
    names = [field.split()[0] for field in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)


def read_archives(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """All response and revisit records of the gzipped WARC files in ``folder``, put together from their segments.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_digest`` (base32 SHA-1, computed from the payload; of a revisit, as
    stated), ``payload_bytes``, ``payload`` (NULL for revisits, or without
    ``keep_payload``) and ``whole``: false where bytes or segments are missing.

    Records in one piece are decoded where they are read. Only segments are shuffled, grouped
    by the record they continue, ordered by number (a repeated segment counts once) and checked against the
    stated total length. Empty files have no records.
    """
    lines = spark.read.option("lineSep", VERSION.decode()).text(folder)
    lines = lines.select(F.col("value").cast("binary").alias("part"), F.col("_metadata.file_name").alias("file"))

    def records(batch_iterator: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[bytes, str], bytes, bool]]:
        parts = ((f.as_py(), p.as_py()) for batch in batch_iterator for f, p in zip(batch["file"], batch["part"]))
        return _records((file, part) for file, part in parts if part)

    def http(headers: dict[bytes, str]) -> bool:
        return headers.get(b"content-type", "").startswith("application/http")

    def whole_records(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digests = [], []
        for h, block, whole in records(rows):
            if h.get(b"warc-type") in ("response", "revisit") and b"warc-segment-number" not in h:
                held.append(_result(h.get(b"warc-record-id"), h[b"warc-type"], h.get(b"warc-target-uri"), h.get(b"warc-refers-to"), http(h), block, whole, keep_payload))
                digests.append((h.get(b"warc-payload-digest") or "").removeprefix("sha1:") or None)
                if len(held) >= 500:
                    yield _decoded(held, digests)
                    held, digests = [], []
        yield _decoded(held, digests)

    def segments(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SEGMENT.split(", ")]
        types = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.binary()]
        for h, block, _ in records(rows):
            if (number := h.get(b"warc-segment-number", "")).isdecimal():
                total = h.get(b"warc-segment-total-length", "")
                row = (
                    h.get(b"warc-segment-origin-id") or h.get(b"warc-record-id"), int(number), int(total) if total.isdecimal() else None,
                    h.get(b"warc-type"), h.get(b"warc-target-uri"), h.get(b"warc-refers-to"), http(h), block,
                )
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, types)], names)

    def joined(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for origin, parts in zip(batch["origin_id"], batch["parts"]):
                by_number = {part["segment"]: part for part in parts.as_py()}
                ordered = [by_number[k] for k in sorted(by_number)]
                block = b"".join(part["block"] for part in ordered)
                whole = list(by_number) == list(range(1, len(by_number) + 1)) and ordered[-1]["total_bytes"] == len(block)
                first = ordered[0]
                row = _result(origin.as_py(), first["record_type"], first["target_uri"], first["refers_to"], first["http"], block, whole, keep_payload)
                yield _decoded([row], [None])

    grouped = (
        lines.mapInArrow(segments, SEGMENT)
        .groupBy("origin_id")
        .agg(F.sort_array(F.collect_list(F.struct(*[field.split()[0] for field in SEGMENT.split(", ")[1:]]))).alias("parts"))
    )
    return lines.mapInArrow(whole_records, RECORD).unionByName(grouped.mapInArrow(joined, RECORD))
