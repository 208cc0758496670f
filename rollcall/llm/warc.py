"""Write pages to WARC archives and read archives back in parallel byte ranges."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored
from rollcall.session import work_dir

MAGIC = b"\x1f\x8b\x08"
SMALLEST_REVISIT = 1000  # shorter payloads are always written whole
RANGE_BYTES = 16 * 1024 * 1024
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MOST_TASKS = 20_000  # archives beyond this many ranges are read with several ranges a task
_CHUNK = 256 * 1024
RECORDS = (
    "record_id string, target_uri string, record_type string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w+:", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def _record(row: dict, date: str) -> bytes:
    """One gzip member with a whole record. A revisit keeps the HTTP headers and no payload."""
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if row["refers_to"] else payload)
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", row["url"]),
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": SAME_PAYLOAD if row["refers_to"] else None,
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for each page and return the archives: ``path`` and ``size``.

    Of pages with equal payloads of at least ``SMALLEST_REVISIT`` bytes, the one with the
    largest id is written as a response and the others as revisits of it. A null page has
    an empty payload; a page without an id is always a response.

    Each task writes an archive under a name of its own, and only archives of tasks that
    ended well are listed, so a repeated task leaves no double records.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    leaders = (
        rows.where(F.octet_length("payload") >= SMALLEST_REVISIT)
        .groupBy("digest")
        .agg(F.max("id").alias("leader"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "leader")
    )
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    ready = rows.join(leaders, "digest", "left").select(
        name("id").alias("record_id"), "url", "digest", "payload", F.when(F.col("id") != F.col("leader"), name("leader")).alias("refers_to")
    )
    folder = work_dir(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, place = _open(path)
        store.create_dir(place.rsplit("/", 1)[0])
        size, date = 0, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(place, compression=None) as out:
            for batch in batches:
                for at in range(len(batch)):
                    size += out.write(_record(batch.slice(at, 1).to_pylist()[0], date))
        yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return stored(ready.mapInArrow(write, "path string, size long"), "warc_list")


def _member(source, start: int) -> tuple[bytes, int] | None:
    """Content and end of the record at ``start``, or None if no record starts there."""
    unpacker, parts, place = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        source.seek(place)
        packed = source.read(_CHUNK if parts else 1024)
        if not packed:
            return None
        try:
            parts.append(unpacker.decompress(packed))
        except zlib.error:
            return None
        place += len(packed)
        if not b"".join(parts[:2])[:7].startswith(b"WARC/1."[: sum(map(len, parts[:2]))]):
            return None
    return b"".join(parts), place - len(unpacker.unused_data)


def _fields(lines: str) -> dict[str, str]:
    """Header fields by lower-case name. White space around values is free, and a value may go on in the next line."""
    pairs = (line.partition(":") for line in re.sub(r"\r\n[ \t]+", " ", lines).split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _digest(named: str | None) -> str | None:
    """A digest field as hexadecimal text; SHA-1 is often written in base 32."""
    value = (named or "").rpartition(":")[2]
    return (base64.b32decode(value.upper()).hex() if re.fullmatch(r"[A-Za-z2-7]{32}", value) else value.lower()) or None


def _parsed(content: bytes) -> dict:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(head.decode("utf-8", "replace").partition("\r\n")[2])
    size = fields.get("content-length", "")
    payload, http = block[: int(size)] if size.isdigit() else block, {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        lines, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(lines.decode("latin-1").partition("\r\n")[2])
    revisit = fields.get("warc-type") == "revisit"
    length = http.get("content-length", "")
    return {
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": _digest(fields.get("warc-payload-digest")) if revisit else hashlib.sha1(payload).hexdigest(),
        "payload_bytes": (int(length) if length.isdigit() else None) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def _records(path: str, start: int, stop: int) -> Iterator[dict]:
    """Records that start in a byte range; the last one is read to its end beyond the range."""
    store, place = _open(path)
    with store.open_input_file(place) as source:
        at = start
        while at < stop:
            source.seek(at)
            window = source.read(min(_CHUNK, stop - at) + len(MAGIC) - 1)
            found = window.find(MAGIC)
            if found < 0:
                at += max(1, len(window) - len(MAGIC) + 1)
            elif (member := _member(source, at + found)) is None:
                at += found + 1
            else:
                yield _parsed(member[0])
                at = member[1]


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the gzip archives listed with ``path`` and ``size``, one row each.

    Archives are cut into byte ranges that are read independently, so one large archive
    keeps many tasks busy. A task looks for the gzip magic, takes a hit for a record only
    if it unpacks to a WARC header, and owns the records that start in its range.

    Records of all types are returned, ``record_type`` names them. The payload of an HTTP
    record is its body, that of others the whole block; a revisit has none, and its size and
    digest are those it declares, NULL if it doesn't.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = archives.where("size > 0").select("path", "size", F.explode(starts).alias("start"))
    fields = pa.schema(
        [(n, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string()) for n, t in (c.split() for c in RECORDS.split(", "))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, held = [], 0
                for record in _records(row["path"], row["start"], min(row["size"], row["start"] + range_bytes)):
                    rows.append(record)
                    held += len(record["payload"] or b"")
                    if held > range_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema=fields)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=fields)

    # Spark would merge a list this short into one partition if the number were left to it
    tasks = min(MOST_TASKS, math.ceil((archives.agg(F.sum("size")).first()[0] or 0) / range_bytes))
    return ranges.repartition(max(1, tasks)).mapInArrow(read, RECORDS)
