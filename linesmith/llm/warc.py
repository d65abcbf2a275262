"""Web captures as WARC 1.1 archives, and back to one nested row per capture.

Each capture is written as a request, a response (or a revisit of an earlier equal payload) and a
metadata record; request and metadata name the response in ``WARC-Concurrent-To``. Every record is a
gzip member of its own, so the files are ordinary ``.warc.gz`` archives.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.llm.record_files import read_files, write_records

#: Payloads below this many bytes are always stored, since a revisit record would save nothing.
SMALLEST_REVISIT = 100
RECORDS_PER_FILE = 6000
_EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
_RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, target_uri string, "
                  "fields map<string,string>, payload binary, payload_bytes long, payload_digest string")


def _member(kind: str, record_id: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """A record as a gzip member; its last byte is always zero."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>",
             *(f"{k}: {v}" for k, v in headers.items() if v is not None),
             f"Content-Length: {len(block)}"]
    data = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(wbits=31)
    member = packer.compress(data) + packer.flush()
    # A member ends in the size of its data, whose highest byte is zero up to 16 MB.
    return member if member.endswith(b"\0") else member + _EMPTY_MEMBER


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a capture for each row of ``pages`` (``page_id``, ``url``, ``html``; null html: empty).

    Of equal payloads of at least ``SMALLEST_REVISIT`` bytes, the smallest ``page_id`` is stored
    (every row that has it, if rows repeat) and the others revisit it; a null ``page_id`` counts as
    the largest. Other columns are ignored.
    """
    rows = (pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"],
                         F.coalesce(pages["html"], F.lit("")).alias("html"))
            .withColumn("digest", F.sha2("html", 256)).withColumn("size", F.octet_length("html")))
    stored = (rows.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1 and first is not null").select("digest", "first"))
    rows = rows.join(stored, "digest", "left").withColumn(
        "first", F.expr("if(page_id <=> first, null, first)"))
    rows = rows.withColumn("html", F.when(F.col("first").isNull(), F.col("html")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                url = row["url"] and "".join(row["url"].split())
                digest = f"sha256:{row['digest']}"
                request, response, metadata = (uuid.uuid4().urn for _ in range(3))
                common = {"WARC-Date": date, "WARC-Target-URI": url}
                linked = common | {"WARC-Concurrent-To": f"<{response}>"}
                http = "application/http; msgtype="
                head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
                fields = {"page-id": row["page_id"], "payload-length": row["size"],
                          "refers-to-page-id": row["first"]}
                again = row["first"] is not None
                profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                yield pa.record_batch([pa.array([
                    _member("request", request, linked | {"Content-Type": http + "request"},
                            f"GET {url or '/'} HTTP/1.1\r\n\r\n".encode()),
                    _member("revisit" if again else "response", response, common | {
                        "Content-Type": http + "response", "WARC-Payload-Digest": digest,
                        "WARC-Profile": profile if again else None}, head + (row["html"] or "").encode()),
                    _member("metadata", metadata, linked | {"Content-Type": "application/warc-fields"},
                            "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()),
                ], pa.binary())], ["record"])

    write_records(rows.select("page_id", "url", "html", "digest", "size", "first")
                  .mapInArrow(records, "record binary"), "record", path, "\0", RECORDS_PER_FILE)


def _members(content: memoryview, step: int = 1 << 16) -> Iterator[bytes]:
    """The data of each gzip member."""
    at = 0
    while at < len(content):
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof:
            if at >= len(content):
                raise ValueError("the archive ends within a record")
            parts.append(reader.decompress(content[at:at + step]))
            at = min(at + step, len(content))
        at -= len(reader.unused_data)
        yield b"".join(parts)


def _headers(data: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in data.decode().split("\r\n") if ": " in line)


def _parse(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    block = rest[:int(headers["Content-Length"])]
    kind = headers["WARC-Type"]
    row = {"record_id": headers["WARC-Record-ID"], "record_type": kind,
           "concurrent_to": headers.get("WARC-Concurrent-To"),
           "target_uri": headers.get("WARC-Target-URI")}
    if kind == "metadata":
        return row | {"fields": list(_headers(block).items())}
    if kind in ("response", "revisit"):
        row["payload_digest"] = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if hashlib.sha256(payload).hexdigest() != row["payload_digest"]:
            raise ValueError(f"{row['record_id']}: the payload doesn't match its digest")
        row |= {"payload": payload, "payload_bytes": len(payload)}
    return row


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record under ``path``; payloads are checked against their digests."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "concurrent_to",
                                                       "target_uri")]
                           + [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
                              ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        for batch in batches:
            for file in batch.column("content"):
                rows, size = [], 0
                for data in _members(memoryview(file.as_buffer())):
                    if data:
                        rows.append(_parse(data))
                        size += len(data)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read_files(spark, path).mapInArrow(parse, _RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit record, with the records concurrent to it.

    Returns ``record_id``, ``target_uri`` and the structs ``request``, ``response`` and ``metadata``
    (null where the archive has no such record). Records concurrent to none are left out.
    """

    def of(kinds: tuple[str, ...], name: str, *columns: str) -> DataFrame:
        key = "record_id" if name == "response" else "concurrent_to"
        return records.where(F.col("record_type").isin(*kinds)).select(
            F.col(key).alias("_capture"), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    columns = {"request": ("record_id", "target_uri"), "metadata": ("record_id", "fields"),
               "response": ("record_type", "target_uri", "payload", "payload_bytes", "payload_digest")}
    joined = (of(("response", "revisit"), "response", *columns["response"])
              .join(of(("request",), "request", *columns["request"]), "_capture", "left")
              .join(of(("metadata",), "metadata", *columns["metadata"]), "_capture", "left"))

    def nested(name: str) -> Column:
        return F.struct(*[F.col(f"{name}_{c}").alias(c) for c in columns[name]]).alias(name)

    return joined.select(
        F.col("_capture").alias("record_id"), F.col("response_target_uri").alias("target_uri"),
        F.when(F.col("request_record_id").isNotNull(), nested("request")).alias("request"),
        nested("response"), F.when(F.col("metadata_record_id").isNotNull(), nested("metadata"))
        .alias("metadata"))
