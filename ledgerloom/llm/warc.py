"""Writing pages as WARC archives, and reading archives back even where they are damaged.

Every record is a gzip member of its own. The reader checks each record's
compression checksum, length and payload digest. Where a check fails, it
searches for the next member or version line that starts a valid record, goes
on from there, and returns the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import staged

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
# A member of less than 16 MB ends in a zero byte (the top byte of its length), which the text writer adds as its line end.
MEMBER_BYTES = 8 << 20
READ_BYTES = 1 << 16
# Bytes of the largest page in each size class; still larger ones get a file each.
PAGE_SIZES = (1 << 16, 1 << 22)
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
READ_SCHEMA = ("path string, position long, length long, record_type string, page_id long, target_uri string, refers_to long, "
               "payload_bytes long, payload_digest string, payload binary, problem string")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 100, file_bytes: int = 256 << 20,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page to gzipped WARC files under `path`.

    Of pages with the same payload of at least `min_revisit_bytes`, the one with
    the smallest id is written in full and the others refer to it. Null html
    counts as an empty payload. A page without an id is always written in full.
    Pages repeated under one id are each written, and each in full where that id
    is the smallest of its payload.

    A file holds at most `file_bytes` of pages, or a single page, as archives are
    read back whole. For that, pages are written by size class.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    repeated = staged(
        rows.where((F.octet_length("html") >= min_revisit_bytes) & F.col("id").isNotNull())
        .groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1").drop("pages"),
        "repeated-payloads")
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = rows.join(repeated, "digest", "left").select("id", "url", "html", "digest", F.when(F.col("first_id") < F.col("id"), F.col("first_id")).alias("refers_to"))
    size, smallest = F.octet_length("html"), -1
    for largest in (*PAGE_SIZES, None):
        (records.where((size > smallest) & (size <= largest if largest else F.lit(True)))
         .mapInArrow(lambda batches: _members(batches, written), "record binary")
         .select(F.col("record").cast("string"))
         .write.mode("errorifexists" if smallest < 0 else "append").option("lineSep", "\0")
         .option("maxRecordsPerFile", max(1, file_bytes // largest) if largest else 1).text(path))
        smallest = largest


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under `path`, and a row of type `gap` for each stretch of bytes that holds no valid record."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read, READ_SCHEMA)


def _members(batches: Iterator[pa.RecordBatch], written: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            members = [_compressed(_record(row, written))[:-1] for row in batch.slice(at, 256).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["record"])


def _record(row: dict, written: str) -> bytes:
    payload = row["html"].encode()
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if row['id'] is None else row['id']}>",
        "WARC-Date": written,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if row["url"]:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", row["url"])
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{row['refers_to']}>"}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _compressed(record: bytes) -> bytes:
    """A gzip member; a very long record takes several, which together unpack to it."""
    parts = []
    for at in range(0, len(record), MEMBER_BYTES):
        packer = zlib.compressobj(4, wbits=31)
        parts.append(packer.compress(record[at:at + MEMBER_BYTES]) + packer.flush())
    return b"".join(parts)


class Found(NamedTuple):
    """A valid record, or the reason why none starts where it was looked for."""

    end: int
    fields: dict[str, str]
    block: bytes
    problem: str = ""


def records(data: bytes) -> Iterator[tuple[int, Found]]:
    """(position, record) for every valid record, and (position, problem) for every gap between them."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        if gap is None and data[at] in b"\r\n":
            at += 1
            continue
        found = _record_at(data, at)
        if not found.problem:
            if gap is not None:
                yield gap, Found(at, {}, b"", problem)
                gap = None
            yield at, found
            at = found.end
            continue
        if gap is None:
            gap, problem = at, found.problem
        start = START.search(data, at + 1)
        at = start.start() if start else len(data)
    if gap is not None:
        yield gap, Found(len(data), {}, b"", problem)


def _record_at(data: bytes, at: int) -> Found:
    bad = lambda problem: Found(at, {}, b"", problem)
    packed = data[at:at + 2] == b"\x1f\x8b"
    if packed:
        record, end = _unpacked(data, at)
        if record is None:
            return bad("damaged compression")
    else:
        record, end = data, at
    begin = 0 if packed else at
    if record[begin:begin + 7] != b"WARC/1.":
        return bad("no version line")
    stop = record.find(b"\r\n\r\n", begin)
    if stop < 0:
        return bad("header without end")
    fields = {}
    for line in record[begin:stop].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    if not re.fullmatch(r"[0-9]{1,15}", fields.get("content-length", "")):
        return bad("no content length")
    first, size = stop + 4, int(fields["content-length"])
    while packed and len(record) < first + size + 4 and data[end:end + 2] == b"\x1f\x8b":
        more, after = _unpacked(data, end)
        if more is None or more[:5] == b"WARC/":
            break
        record, end = record + more, after
    block = record[first:first + size]
    if len(block) < size or record[first + size:first + size + 4] != b"\r\n\r\n":
        return bad("wrong length")
    digest = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "response" and digest.startswith("sha256:"):
        if hashlib.sha256(block.partition(b"\r\n\r\n")[2]).hexdigest() != digest[7:].lower():
            return bad("wrong payload digest")
    return Found(end if packed else first + size + 4, fields, block)


def _unpacked(data: bytes, at: int) -> tuple[bytes | None, int]:
    """The contents of the gzip member at `at` and the place after it."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    try:
        while not unpacker.eof:
            if at >= len(data):
                return None, at
            parts.append(unpacker.decompress(data[at:at + READ_BYTES]))
            at = min(at + READ_BYTES, len(data))
    except zlib.error:
        return None, at
    return b"".join(parts), at - len(unpacker.unused_data)


def _page(record_id: str) -> int | None:
    found = re.fullmatch(rf"<{RECORD_ID}(-?[0-9]+)>", record_id)
    return int(found[1]) if found else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in READ_SCHEMA.split(", ")]
    text, number = pa.string(), pa.int64()
    kinds = [text, number, number, text, number, text, number, number, text, pa.binary(), text]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            out, held = [], 0
            for at, found in records(content.as_py()):
                out.append(_row(path.as_py(), at, found))
                held += len(found.block)
                if held > READ_BYTES * 64 or len(out) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)


def _row(path: str, at: int, found: Found) -> tuple:
    if found.problem:
        return path, at, found.end - at, "gap", None, None, None, None, None, None, found.problem
    head, _, payload = found.block.partition(b"\r\n\r\n")
    kind, digest = found.fields.get("warc-type"), found.fields.get("warc-payload-digest", "")
    # A revisit holds the headers of the page but not its payload; they tell the payload's length.
    length = re.search(rb"(?im)^content-length:\s*([0-9]+)", head)
    size = len(payload) if kind == "response" else int(length[1]) if length else None
    return (path, at, found.end - at, kind, _page(found.fields.get("warc-record-id", "")), found.fields.get("warc-target-uri"),
            _page(found.fields.get("warc-refers-to", "")), size, digest.removeprefix("sha256:") or None, payload if kind == "response" else None, None)
