"""Web archives as seekable Zstandard bundles of WARC records.

Every task writes its records to bundles of its own. A bundle is a series of
independent Zstandard frames, each holding some records, and ends in a seek
table: a skippable frame in the seekable Zstandard format with the compressed
and full size of every frame. Any Zstandard tool reads a bundle as a stream of
WARC records; one record is read by fetching and unpacking a single frame.

The index, a Parquet table beside the bundles, maps each record to its bundle,
frame, and position in the unpacked frame. It is written last and names only
bundles of finished tasks, so files left by a lost executor are never read.

Of records with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the
smallest page id is a response with the payload, and others are revisits that
refer to it. Null payloads are empty. Rows that repeat the smallest id are
responses too; a row without an id can only be a response if no equal one has an
id. The archive folder must be one that all executors reach (a shared file
system, or a store that Arrow can open by its URL).
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from mergewatch.llm.texts import stored, text_or_empty

MIN_REVISIT_BYTES = 100
#: Records are added to a frame until it has so many bytes, and frames to a bundle likewise.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 512 << 20
LEVEL = 3

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes


def one_line(value: str) -> str:
    """A header value without line breaks or other control characters, which are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in {**headers, "Content-Length": str(len(block))}.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    return Record(headers, block.partition(b"\r\n\r\n")[2])


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that closes a bundle, from each frame's compressed and full size."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(path: str) -> list[tuple[int, int]]:
    """Compressed and full size of each frame of a bundle, read from its end."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        size = file.size()
        n, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} does not end in a seek table")
        table = file.read_at(8 * n, size - 9 - 8 * n)
    return [*struct.iter_unpack("<II", table)]


class Place(NamedTuple):
    """Where a record is; ``frame_start`` and ``frame_bytes`` are in the bundle, the record's in the unpacked frame."""

    page_id: object
    bundle: str
    frame: int
    frame_start: int
    frame_bytes: int
    record_start: int
    record_bytes: int


PLACE_TYPES = ("string", "int", "long", "long", "long", "long")


class ArchiveWriter:
    """Writes one task's records; gives back the places of those whose frame is complete."""

    def __init__(self, folder: str):
        import zstandard

        self.folder = folder
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)
        self.file = None
        self.waiting: list[tuple[object, bytes]] = []
        self.waiting_bytes = 0

    def _open(self) -> None:
        self.path = f"{self.folder}/{uuid.uuid4().hex}.warc.zst"
        system, name = fs.FileSystem.from_uri(self.path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.file, self.frames, self.size = system.open_output_stream(name, compression=None), [], 0

    def add(self, page_id: object, record: bytes) -> list[Place]:
        self.waiting.append((page_id, record))
        self.waiting_bytes += len(record)
        return self._end_frame() if self.waiting_bytes >= FRAME_BYTES else []

    def _end_frame(self) -> list[Place]:
        if not self.file:
            self._open()
        packed = self.compressor.compress(b"".join(record for _, record in self.waiting))
        self.file.write(packed)
        places, start = [], 0
        for page_id, record in self.waiting:
            places.append(Place(page_id, self.path, len(self.frames), self.size, len(packed), start, len(record)))
            start += len(record)
        self.frames.append((len(packed), self.waiting_bytes))
        self.size += len(packed)
        self.waiting, self.waiting_bytes = [], 0
        if self.size >= BUNDLE_BYTES:
            self._close()
        return places

    def _close(self) -> None:
        self.file.write(seek_table(self.frames))
        self.file.close()
        self.file = None

    def end(self) -> list[Place]:
        places = self._end_frame() if self.waiting else []
        if self.file:
            self._close()
        return places


def _record(page: dict, date: str) -> bytes:
    revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>" if page["page_id"] is not None else f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    if page["url"] is not None:
        headers["WARC-Target-URI"] = one_line(page["url"])
    headers |= {"WARC-Payload-Digest": f"sha256:{page['digest']}", "Payload-Length": str(page["size"])}
    headers["Content-Type"] = "application/http; msgtype=response"
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    return record_bytes(headers, HTTP_HEADER + (b"" if revisit else page["payload"]))


def with_originals(pages: DataFrame) -> DataFrame:
    """Page id, url, payload, its size and digest, and ``refers_to`` for payloads that another page holds."""
    payload = text_or_empty("html").cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size"))
    repeated = stored(
        rows.filter(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n"),
        "repeated-payloads",
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return rows.join(repeated, "digest", "left").withColumn("refers_to", refers).drop("original")


def _id_type(pages: DataFrame) -> str:
    return pages.schema["page_id"].dataType.simpleString()


def _few(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[list[dict]]:
    """The rows of ``batches``, a few at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows).to_pylist()


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as bundles and an index into the new folder ``folder``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    kinds = (_id_type(pages), *PLACE_TYPES)
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(Place._fields, kinds, strict=True))
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def batch_of(places: list[Place]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([place._asdict() for place in places], arrow)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ArchiveWriter(f"{folder}/bundles")
        for rows in _few(batches):
            yield batch_of([place for page in rows for place in writer.add(page["page_id"], _record(page, date))])
        yield batch_of(writer.end())

    with_originals(pages).mapInArrow(write, schema).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` point to, all or a selection of them.

    Gives ``page_id``, ``record_type``, ``url``, ``refers_to``, ``payload`` (null
    for revisits), and size and SHA-256 of the full payload. A payload that does
    not match its digest fails the task.
    """
    kind = _id_type(index)
    schema = (
        f"page_id {kind}, record_type string, url string, refers_to string, payload binary, "
        "payload_bytes long, payload_digest string"
    )
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor()
        bundle = file = frame = data = None
        for places in _few(batches):
            rows = []
            for place in places:
                if place["bundle"] != bundle:
                    system, name = fs.FileSystem.from_uri(place["bundle"])
                    bundle, file, frame = place["bundle"], system.open_input_file(name), None
                if place["frame"] != frame:
                    frame, data = place["frame"], unpack.decompress(file.read_at(place["frame_bytes"], place["frame_start"]))
                start = place["record_start"]
                rows.append({"page_id": place["page_id"], **_row(parse_record(data[start : start + place["record_bytes"]]))})
            yield pa.RecordBatch.from_pylist(rows, arrow)

    return index.mapInArrow(read, schema).withColumn("refers_to", F.col("refers_to").cast(kind))


def _row(record: Record) -> dict:
    headers = record.headers
    revisit = headers["WARC-Type"] == "revisit"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(record.payload).hexdigest() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
    return {
        "record_type": headers["WARC-Type"],
        "url": headers.get("WARC-Target-URI"),
        "refers_to": headers["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">") if revisit else None,
        "payload": None if revisit else record.payload,
        "payload_bytes": int(headers["Payload-Length"]),
        "payload_digest": digest,
    }
