"""Write web pages to WARC archives and read archives back.

Archives hold one gzip member per record, so a reader can start at any record.
Pages with the same payload are stored once; the others become revisit records
that name the stored one. Reading goes through an archive from front to back
in chunks: each member is decompressed as it arrives, its lengths frame the
record, and its digests are checked.
A damaged member is reported and reading goes on at the next sound one.
Records other than responses and revisits are passed over.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.joins import counted
from closingbell.session import checkpoint_root

STORED_ONCE_FROM = 1000  # bytes
ARCHIVE_BYTES = 1 << 28
CHUNK = 1 << 20
BATCH_BYTES = 1 << 25
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "verified boolean, payload binary, archive string")
MEMBER = b"\x1f\x8b\x08"  # the first bytes of every gzip member


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _hex(digest: str) -> str:
    return base64.b32decode(digest.removeprefix("sha1:")).hex()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit without its payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{page_id}")
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}", "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: {_digest(payload)}", f"WARC-Block-Digest: {_digest(block)}",
    ]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head = "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)


def members(stream: BinaryIO) -> Iterator[bytes | None]:
    """The decompressed content of each gzip member of a stream that is read in chunks.

    Where one can't be decompressed or ends early, None stands for it and for
    all bytes up to the next member that can.
    """
    held, damaged = bytearray(stream.read(CHUNK)), False  # the compressed bytes from the current member's start on
    while held:
        unpack, parts, data = zlib.decompressobj(31), [], bytes(held)
        try:
            while True:
                parts.append(unpack.decompress(data))
                if unpack.eof:
                    break
                data = stream.read(CHUNK)
                if not data:
                    raise EOFError("the archive ends within a record")
                held += data
        except (zlib.error, EOFError):
            if not damaged:
                yield None
            damaged, start = True, held.find(MEMBER, 1)
            while start < 0 and (data := stream.read(CHUNK)):
                held = held[-len(MEMBER) + 1:] + data
                start = held.find(MEMBER)
            held = held[start:] if start >= 0 else bytearray()
            continue
        yield b"".join(parts)
        held, damaged = bytearray(unpack.unused_data or stream.read(CHUNK)), False


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _page_id(urn: str | None) -> int | None:
    number = re.fullmatch("<urn:page:(-?[0-9]+)>", urn or "")
    return int(number[1]) if number else None


def read_record(record: bytes) -> tuple | None:
    """The values of a response or revisit, as ``RECORD`` names them up to the payload; None for other records.

    ``verified`` tells whether the lengths and digests that the record states agree with what it holds.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    length = int(fields["content-length"])
    block, end = rest[:length], rest[length:]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = _fields(http).get("content-length", "")
    size = int(stated) if stated.isdecimal() else None
    sound = end == b"\r\n\r\n" and fields.get("warc-block-digest", _digest(block)) == _digest(block)
    own, url, digest = _page_id(fields.get("warc-record-id")), fields.get("warc-target-uri"), fields.get("warc-payload-digest")
    if kind == "revisit":
        return own, url, kind, _page_id(fields.get("warc-refers-to")), size, digest and _hex(digest), sound, None
    found = _digest(payload)
    sound = sound and (digest or found) == found and size in (None, len(payload))
    return own, url, kind, None, len(payload), _hex(found), sound, payload


def _file_system(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _write(folder: str, date: str):
    import pyarrow as pa

    def report(path: str, records: int, size: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"path": [path], "records": [records], "bytes": [size]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's pages and report its archives; names are new for each attempt at a task."""
        out, path, size, count = None, "", 0, 0
        for page in (page for batch in batches for page in batch.to_pylist()):
            if out is None:
                path, size, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                system, inside = _file_system(path)
                out = system.open_output_stream(inside, compression=None)
            record = page_record(**page, date=date)
            out.write(record)
            size, count = size + len(record), count + 1
            if size >= ARCHIVE_BYTES:
                out.close()
                out = None
                yield report(path, count, size)
        if out is not None:
            out.close()
            yield report(path, count, size)

    return write


def write_pages(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; returns path, records and bytes of each.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at
    least 1000 bytes, the one with the largest page_id is stored. ``folder``
    is a new folder in storage that all executors reach. Archives that a lost
    task left behind are not in the result.
    """
    checkpoint_root(pages.sparkSession)
    system, inside = _file_system(folder)
    system.create_dir(inside, recursive=True)
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    long_ones = pages.filter(F.length("payload") >= STORED_ONCE_FROM).select("page_id", F.sha1("payload").alias("same"))
    stored = (long_ones.groupBy("same").agg(F.count("*").alias("pages"), F.max("page_id").alias("stored_id"))
              .filter("pages > 1").select("same", "stored_id").checkpoint())
    repeats: Column = ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    return (pages.withColumn("digest", F.sha1("payload")).join(counted(stored), F.col("digest") == F.col("same"), "left")
            .select("page_id", "url", "payload", F.when(repeats, F.col("stored_id")).alias("refers_to"))
            .mapInArrow(_write(folder, date), "path string, records long, bytes long").checkpoint())


def _record(member: bytes | None) -> tuple | None:
    damaged = (None, None, "damaged", None, None, None, False, None)
    try:
        return damaged if member is None else read_record(member)
    except (ValueError, LookupError):  # no WARC record, or one without its length
        return damaged


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in RECORD.split(", ")]
    for path in (path for batch in batches for path in batch["path"]):
        system, inside = _file_system(path)
        with system.open_input_stream(inside, compression=None) as stream:
            rows, size = [], 0
            for member in members(stream):
                record = _record(member)
                if record:
                    rows.append((*record, path))
                    size += len(member or b"")
                if size >= BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns, dtype=object)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at ``path``; each archive is read by one task, from front to back.

    A row of type ``damaged`` stands for each stretch of an archive that can't be read.
    """
    # Paths are a few bytes each, so only a stated number of partitions keeps Spark from gathering them in one task.
    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(_read, RECORD)
