"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress independently. A bundle ends with the table of
its frames, as the seekable Zstandard format lays it down, and an index maps each record to its
bundle, its frame and its place in the frame, so that any record is read by opening one frame.
"""

from __future__ import annotations

import datetime as dt
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import staged, with_totals, work_folder

#: Bytes of records in one frame, and of compressed frames in one bundle, before the next begins.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "record_type string, bundle string, frame int, offset long, length long"


def _name(number: int | None) -> str:
    """The record identifier of a page; pages without a number get a random one."""
    return f"<urn:uuid:{uuid.UUID(int=number % (1 << 64)) if number is not None else uuid.uuid4()}>"


def _number(name: str) -> int:
    """The page that a record identifier names."""
    number = uuid.UUID(name.strip("<>")).int
    return number - (1 << 64) if number >> 63 else number


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload if ``refers_to`` names a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_name(page)}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    lines += [f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a WARC record and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame of a bundle begins and how many compressed bytes it has."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    sizes = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, size - 9 - 8 * count))[::2]
    starts = [0]
    for n in sizes:
        starts.append(starts[-1] + n)
    return list(zip(starts, sizes))


class Bundle:
    """A bundle being written: frames fill up and are appended, the seek table comes last."""

    def __init__(self, store: fs.FileSystem, folder: str) -> None:
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = store.open_output_stream(f"{folder}/{self.name}", compression=None)
        self.frame, self.sizes, self.written = bytearray(), [], 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        """Append a record; returns its bundle, frame, offset and length."""
        if len(self.frame) + len(data) > FRAME_BYTES and self.frame:
            self.flush()
        place = self.name, len(self.sizes), len(self.frame), len(data)
        self.frame += data
        return place

    def flush(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
        self.file.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.written += len(packed)
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self.flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


def write_archives(
    pages: DataFrame, folder: str | None = None, revisit_bytes: int = 1000,
    id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """Write a record for every row of ``pages`` into bundles and return their index.

    The payload is the page's source in UTF-8; null counts as empty. Of pages with equal
    payloads of at least ``revisit_bytes``, the one with the largest number is a response and
    the others revisit it. Rows that repeat this number are responses too, and so is a page
    without number if no copy has one. ``folder`` is a location that all executors reach, by
    default a new one in the session's shared folder. A task that runs again writes new
    bundles; the index names only those of the attempt that counted.
    """
    folder = folder or work_folder(pages.sparkSession) + "/archives"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    largest = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.max("page").alias("first"), F.count("*").alias("copies"))
    largest = largest.where("copies > 1 AND first IS NOT NULL").drop("copies")
    rows = with_totals(rows, largest, ["digest"], "left")
    again = F.when(~F.col("first").eqNullSafe(F.col("page")), F.col("first"))
    rows = rows.select("page", "url", F.encode("html", "UTF-8").alias("html"), "digest", again.alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        bundle = None
        for batch in batches:
            places, kinds = [], []
            for page, url, html, digest, refers_to in zip(*(batch.column(i) for i in range(5))):
                bundle = bundle or Bundle(store, path)
                refers_to = refers_to.as_py()
                data = record(page.as_py(), url.as_py(), html.as_py(), digest.as_py(), refers_to, date)
                places.append(bundle.add(data))
                kinds.append("response" if refers_to is None else "revisit")
                if bundle.written > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if kinds:
                columns = [pa.array(c, t) for c, t in zip(zip(*places), (pa.string(), pa.int32(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kinds), *columns], ["page", "record_type", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    index = staged(rows.mapInArrow(written, f"page long, {_INDEX}"))
    return index.withColumn("bundle", F.concat(F.lit(f"{folder}/"), "bundle")).withColumnRenamed("page", id_column)


def read_archives(index: DataFrame, id_column: str = "page_id") -> DataFrame:
    """The records that the rows of ``index`` point to.

    Returns the page's number, ``record_type``, ``payload`` (binary, empty for revisits),
    ``payload_digest`` as the record states it and ``refers_to``. Rows are dealt out by frame,
    so a frame is opened and decompressed once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = bundle = frames = data = None
        for batch in batches:
            found, size, start = [], 0, 0
            ids = batch.column(0)
            for row, (name, frame, offset, length) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(1, 5)))):
                if opened != (name, frame):
                    if bundle is None or opened[0] != name:
                        store, path = fs.FileSystem.from_uri(name)
                        bundle = store.open_input_file(path)
                        frames = seek_table(bundle)
                    at, packed = frames[frame]
                    data, opened = zstandard.ZstdDecompressor().decompress(bundle.read_at(packed, at)), (name, frame)
                fields, payload = parsed(data[offset : offset + length])
                refers_to = fields.get("WARC-Refers-To")
                found.append((fields["WARC-Type"], payload, fields["WARC-Payload-Digest"].removeprefix("sha1:"), refers_to and _number(refers_to)))
                size += len(payload)
                if size > 16 << 20 or row == batch.num_rows - 1:
                    columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.binary(), pa.string(), pa.int64()))]
                    yield pa.RecordBatch.from_arrays([ids.slice(start, len(found)), *columns], ["page", "record_type", "payload", "payload_digest", "refers_to"])
                    found, size, start = [], 0, row + 1

    rows = index.select(F.col(id_column).alias("page"), "bundle", "frame", "offset", "length")
    rows = rows.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    schema = "page long, record_type string, payload binary, payload_digest string, refers_to long"
    return rows.mapInArrow(read, schema).withColumnRenamed("page", id_column)
