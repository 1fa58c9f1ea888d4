"""Write web pages as WARC files in seekable Zstandard bundles, and read them back.

Each bundle is a run of independent Zstandard frames, every one holding some
whole WARC records, followed by a seek table in a skippable frame (the layout
of the Zstandard seekable format), so plain ``zstd -d`` still restores the
records.  An index maps each record to its bundle, frame and place inside the
frame; one record is read by decompressing one frame.

Pages whose payload an earlier page already has are written as ``revisit``
records without the payload.

Bundles are written through ``pyarrow.fs``, so the folder may be on any shared
store it knows (a mounted folder, ``hdfs://``, ``s3://``, ``gs://``).  A task
names its bundles anew at every attempt and reports them in the index; what a
lost attempt left behind is in no index and is never read.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardshift.llm.frames import arrow_schema, record_batch, shared_folder, small_side, spread, stored
from shardshift.session import new_folder

#: Zstandard magic numbers: the skippable frame that holds the seek table, and the end of that table.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

INDEX_COLUMNS = "page_id long, bundle string, frame int, frame_offset long, frame_bytes long, record_offset long"
RECORD_COLUMNS = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record; a page with ``refers_to`` becomes a revisit that has the HTTP head alone."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    uri = re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url) if url else "about:blank"
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
              f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", "Content-Type: application/http; msgtype=response",
              f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    if revisit:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict[str, object]]:
    """The records of a frame (or of any run of whole records)."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4:end + 4 + int(fields["Content-Length"])]
        at = end + 4 + len(block) + 4
        head, payload = block.split(b"\r\n\r\n", 1)
        http = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield {"page_id": page_of(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
               "refers_to": page_of(fields.get("WARC-Refers-To")), "url": fields["WARC-Target-URI"],
               "payload_bytes": int(http["Content-Length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
               "payload": None if fields["WARC-Type"] == "revisit" else payload}


def page_of(record_id: str | None) -> int | None:
    number = (record_id or "None").removeprefix("<urn:page:").removesuffix(">")
    return None if number == "None" else int(number)


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and plain size of each frame, their number, the format's magic."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """``(offset, compressed size, plain size)`` of each frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    n, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC or flags:
        raise ValueError("not a bundle with a plain seek table")
    file.seek(size - 9 - 8 * n)
    table = file.read(8 * n)
    out, at = [], 0
    for packed, plain in struct.iter_unpack("<II", table):
        out.append((at, packed, plain))
        at += packed
    return out


def first_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``digest, first_id`` of the payloads of at least ``min_bytes`` that several pages have."""
    hashed = pages.select("page_id", payload_digest(), F.octet_length(payload()).alias("n")).filter(F.col("n") >= min_bytes)
    return (hashed.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
            .filter("pages > 1").select("digest", "first_id"))


def payload():
    return F.coalesce(F.col("html"), F.lit("")).cast("binary")


def payload_digest():
    return F.sha2(payload(), 256).alias("digest")


def write_archives(pages: DataFrame, folder: str, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 30,
                   min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z", level: int = 3) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as bundles into ``folder``; returns the stored record index.

    A frame is closed at ``frame_bytes`` of records and a bundle at
    ``bundle_bytes``, so a task holds one frame at a time.  Of pages with equal
    payloads of at least ``min_revisit_bytes`` the one with the least
    ``page_id`` is the response (each of its rows, if it is repeated) and the
    others revisit it.  NULL html is an empty payload; a NULL ``page_id`` is
    kept and never referred to.  Pages carry no crawl time; ``date`` fills the
    field that the format asks for.
    """
    first = small_side(stored(first_pages(pages, min_revisit_bytes), "payloads"))
    rows = (pages.select("page_id", "url", payload().alias("payload"), payload_digest())
            .join(first, "digest", "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")))
    types = arrow_schema(pages, INDEX_COLUMNS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, root = shared_folder(folder)
        store.create_dir(root, recursive=True)
        packer = zstandard.ZstdCompressor(level=level, write_checksum=True)
        records = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))))
        more = next(records, None)
        while more is not None:
            name, frames, at = f"{uuid.uuid4().hex}.warc.zst", [], 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                while more is not None and at < bundle_bytes:
                    ids, starts, parts, plain = [], [], [], 0
                    while more is not None and plain < frame_bytes:
                        page_id, url, body, digest, refers_to = more
                        ids.append(page_id)
                        starts.append(plain)
                        parts.append(warc_record(page_id, url, body, digest, refers_to, date))
                        plain += len(parts[-1])
                        more = next(records, None)
                    packed = packer.compress(b"".join(parts))
                    out.write(packed)
                    n = len(ids)
                    yield record_batch({"page_id": ids, "bundle": [name] * n, "frame": [len(frames)] * n, "frame_offset": [at] * n,
                                        "frame_bytes": [len(packed)] * n, "record_offset": starts}, types)
                    frames.append((len(packed), plain))
                    at += len(packed)
                out.write(seek_table(frames))

    return stored(rows.mapInArrow(write, INDEX_COLUMNS), "record-index")


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the bundles that ``index`` names (``RECORD_COLUMNS``), one frame at a time.

    Sizes and digests of responses are taken anew from the payload read; a
    payload that does not match its recorded digest raises an error.
    ``payload`` is NULL for revisits, or for all without ``with_payload``.
    """
    frames = index.select("bundle", "frame_offset", "frame_bytes").distinct()
    types = arrow_schema(index, RECORD_COLUMNS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, root = shared_folder(folder)
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for frame in batch.to_pylist():
                with store.open_input_file(f"{root}/{frame['bundle']}") as file:
                    file.seek(frame["frame_offset"])
                    records = list(parse_records(unpacker.decompress(file.read(frame["frame_bytes"]))))
                for r in records:
                    if r["payload"] is not None:
                        found = hashlib.sha256(r["payload"]).hexdigest()
                        if found != r["payload_digest"] or len(r["payload"]) != r["payload_bytes"]:
                            raise ValueError(f"{frame['bundle']}: page {r['page_id']} is damaged")
                        if not with_payload:
                            r["payload"] = None
                yield record_batch({f.name: [r[f.name] for r in records] for f in types}, types)

    return spread(frames, 64).mapInArrow(read, RECORD_COLUMNS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` below the shared checkpoint folder and list what the archives hold."""
    folder = new_folder(pages.sparkSession, "warc")
    index = write_archives(pages, folder)
    return read_archives(index, folder, with_payload=False).drop("payload", "url")
