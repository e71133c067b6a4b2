"""Web pages as WARC archives of independent Zstandard frames.

``write_archives`` stores one record per page under a folder:

``archives/*.warc.zst``  records, grouped into frames that each decompress alone. The
            last frame is a seek table in the Zstandard seekable format; readers that
            don't know it skip it, so any WARC tool for .zst files reads the archives.
``index``   Parquet: page_id, file, frame, offset (in the decompressed frame) and length
            of every record

Pages with one payload share it: the page with the smallest id is a response record,
the others are revisit records that refer to it. A record's id names its page and its
payload, ``<urn:page:ID:DIGEST>``.

Tasks write archives through pyarrow's file systems (local or mounted folders, HDFS, S3,
GCS), each attempt under a name of its own. The index lists only those of attempts that
Spark committed, so files that a lost executor left behind are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, written

FRAME_BYTES = 1 << 20  # a frame is closed by the record that reaches this size
SALTS = 1024  # parts in which the copies of one payload are looked up

SKIPPABLE_FRAME, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "page_id long, file string, frame int, offset long, length long"
_RECORDS = ("page_id long, url string, record_type string, payload_digest string, "
            "payload_bytes long, refers_to long, payload binary")


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer frame that lists (compressed, decompressed) sizes of all frames."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE_FRAME, len(entries) + len(footer)) + entries + footer


def frame_places(archive) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame of an open archive, from its footer."""
    archive.seek(archive.size() - 9)
    n, _, magic = struct.unpack("<IBI", archive.read(9))
    if magic != SEEKABLE:
        raise ValueError("the archive has no seek table")
    archive.seek(archive.size() - 9 - 8 * n)
    places, start = [], 0
    for compressed, _ in struct.iter_unpack("<II", archive.read(8 * n)):
        places.append((start, compressed))
        start += compressed
    return places


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, given as a path or as a URI."""
    local = re.sub(r"^file:/*", "/", folder)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(folder)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _page_of(record_id: str) -> int | None:
    page_id = record_id.split(":")[2]
    return int(page_id) if page_id else None


def to_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
              first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``first`` if there is no ``payload``."""
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}",
             f"WARC-Record-ID: {_record_id(page_id, digest)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: "
                     + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if payload is None:
        lines += [f"WARC-Refers-To: {_record_id(first, digest)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines += [f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(http) + len(payload or b'')}", "", http]
    return "\r\n".join(lines).encode() + (payload or b"") + b"\r\n\r\n"


def _fields(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def parse_records(data: bytes) -> Iterator[tuple]:
    """Rows of the records in a decompressed frame; payloads are checked by their digests."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        fields = _fields(data[at:head])
        body, end = head + 4, head + 4 + int(fields["Content-Length"])
        http = data.index(b"\r\n\r\n", body)
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload, size, refers_to = None, int(_fields(data[body:http])["Content-Length"]), None
        if kind == "revisit":
            refers_to = _page_of(fields["WARC-Refers-To"])
        else:
            payload = data[http + 4:end]
            if len(payload) != size or _base32(hashlib.sha1(payload).digest()) != digest:
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield (_page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, digest,
               size, refers_to, payload)
        at = end + 4


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _to_archive(folder: str, date: str, frame_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        compressor = zstandard.ZstdCompressor()
        system, root = _open_folder(folder)
        file = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
        archive, frames, held, places, size = None, [], [], [], 0

        def close_frame() -> pa.RecordBatch:
            data = compressor.compress(b"".join(held))
            archive.write(data)
            pages, offsets, lengths = zip(*places)
            n = len(pages)
            done = pa.RecordBatch.from_pydict({
                "page_id": pa.array(pages, pa.int64()), "file": pa.array([file] * n),
                "frame": pa.array([len(frames)] * n, pa.int32()),
                "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())})
            frames.append((len(data), size))
            return done

        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "size", "digest", "first")]
            for row in range(batch.num_rows):
                page_id, url, payload, length, digest, first = (c[row].as_py() for c in columns)
                record = to_record(page_id, url, payload, length, _base32(digest), first, date)
                if archive is None:
                    system.create_dir(f"{root}/archives")
                    archive = system.open_output_stream(f"{root}/archives/{file}", compression=None)
                places.append((page_id, size, len(record)))
                held.append(record)
                size += len(record)
                if size >= frame_bytes:
                    yield close_frame()
                    held, places, size = [], [], 0
        if held:
            yield close_frame()
        if archive is not None:
            archive.write(seek_table(frames))
            archive.close()
    return run


def _with_first(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add digest, size and ``first``: the page whose record holds an equal payload.

    Copies are counted in up to ``SALTS`` parts, each of which then gets the overall
    first page, so that the copies of a very common payload are spread over tasks.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select(
        F.col("page_id").cast("long"), "url", html.cast("binary").alias("payload"),
        F.octet_length(html).cast("long").alias("size"), F.unhex(F.sha1(html)).alias("digest"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).alias("salt"))
    parts = written(keyed.where(F.col("size") >= least_bytes).groupBy("digest", "salt")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n")), "payload_parts")
    shared = (parts.groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
              .where("n > 1").select("digest", "first"))
    firsts = written(parts.select("digest", "salt").join(shared, "digest")
                     .withColumn("copied", F.lit(True)), "first_pages")
    return keyed.join(firsts, ["digest", "salt"], "left")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None,
                   frame_bytes: int = FRAME_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as archives under the new folder ``folder``.

    Payloads shorter than ``least_bytes`` are always stored in full. A null html is an
    empty payload; a null url is left out, and blanks and control characters in one are
    percent-encoded. Rows that repeat a page and its payload repeat its record, under the
    same id. Null ids count as greater than others. Other columns are ignored. An empty
    table gives an empty index and no archive. A task holds one frame at a time, so it
    needs memory for a few copies of its longest page.

    ``date`` is when the pages were fetched (UTC, ISO 8601), by default now.
    """
    checkpoint_dir(pages.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("copied").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    records = _with_first(pages, least_bytes).select(
        "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "size", "digest", "first")
    (records.mapInArrow(_to_archive(folder, date, frame_bytes), _INDEX)
     .write.parquet(f"{folder}/index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = [column.split()[0] for column in _RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives: page_id, url, record_type, payload_digest (base32
    SHA-1), payload_bytes, refers_to (the page that a revisit refers to) and payload
    (null for revisits, and everywhere without ``payloads``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        system, root = _open_folder(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with system.open_input_file(f"{root}/archives/{file}") as archive:
                    for start, size in frame_places(archive):
                        archive.seek(start)
                        rows = list(parse_records(zstandard.decompress(archive.read(size))))
                        yield _records(rows if payloads else [(*row[:-1], None) for row in rows])

    files = read_index(spark, folder).select("file").distinct()
    n = max(1, files.count())
    return files.repartition(n).mapInArrow(run, _RECORDS)


def read_pages(spark: SparkSession, folder: str, page_ids: DataFrame) -> DataFrame:
    """Records of the pages in ``page_ids`` (page_id), as in :func:`read_archives`.

    Only the frames that hold them are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        system, root = _open_folder(folder)
        for batch in batches:
            held, data = None, b""
            for row in batch.to_pylist():
                if held != (row["file"], row["frame"]):
                    held = row["file"], row["frame"]
                    with system.open_input_file(f"{root}/archives/{row['file']}") as archive:
                        start, size = frame_places(archive)[row["frame"]]
                        archive.seek(start)
                        data = zstandard.decompress(archive.read(size))
                yield _records(list(parse_records(data[row["offset"]:row["offset"] + row["length"]])))

    places = read_index(spark, folder).join(page_ids.select("page_id").distinct(), "page_id")
    return places.sortWithinPartitions("file", "frame", "offset").mapInArrow(run, _RECORDS)
