"""Web pages in seekable WARC archives.

Records are grouped into bundles.  In a bundle every few records form a
Zstandard frame of their own.  A map of the bundle's records, which other
readers skip, and a seek table close the file, so a reader finds a page's
record from its frame and its offset in it without unpacking the rest.  A payload that several pages share is stored once; the other pages
refer to it.

Bundles are written by Spark's text writer, one per file: the writer ends each
row with a line separator, and here that is the four-byte mark that closes a
seek table.  So files appear on any file system that Spark can write, and only
when their task commits.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart.session import scratch_folder

MIN_SHARED_BYTES = 1000
FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 16 * 1024 * 1024

# Zstandard's seekable format: the table is a skippable frame that ends with
# the number of frames, a descriptor byte and this mark.
SKIPPABLE = 0x184D2A5E
# The record map is another skippable frame: page id, frame, offset, length.
RECORD_MAP = 0x184D2A5D
PLACE = struct.Struct("<qIII")
NO_ID = -2**63
SEEK_MARK = b"\xb1\xea\x92\x8f"

RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_references(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``page_id``, ``url`` and ``payload`` of each page, with ``refers_to``.

    Of the pages that share a payload of at least ``min_bytes``, the one with
    the largest id holds it and the others refer to that id.
    """
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    keyed = read.withColumn("key", F.when(F.length("payload") >= min_bytes, F.sha2("payload", 256)))
    shared = (keyed.where("key IS NOT NULL").groupBy("key").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
              .where("n > 1").select(F.col("key").alias("shared_key"), "holder"))
    alone = keyed.withColumn("key", F.coalesce("key", F.concat(F.lit("page "), F.col("page_id"))))
    return (alone.join(shared, F.expr("key = shared_key"), "left")
            .select("page_id", "url", "payload", F.expr("CASE WHEN holder <> page_id THEN holder END").alias("refers_to")))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record of ``date``.  A revisit keeps the HTTP header, which states the
    payload's length, and leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = "".join(c for c in url or "" if c > " ")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """The frames of one file while it is filled."""

    def __init__(self, compress):
        self.compress, self.frames, self.sizes, self.open, self.places = compress, [], [], [], []
        self.length = self.packed = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append(PLACE.pack(NO_ID if page_id is None else page_id, len(self.frames), self.length, len(record)))
        self.open.append(record)
        self.length += len(record)
        if self.length >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open:
            self.frames.append(self.compress(b"".join(self.open)))
            self.sizes.append(self.length)
            self.packed += len(self.frames[-1])
            self.open, self.length = [], 0

    def content(self) -> bytes:
        """The file without its last four bytes, the mark of a seek table."""
        self.end_frame()
        places = b"".join(self.places)
        self.frames.append(struct.pack("<II", RECORD_MAP, len(places)) + places)
        self.sizes.append(0)
        entries = b"".join(struct.pack("<II", len(f), n) for f, n in zip(self.frames, self.sizes, strict=True))
        footer = struct.pack("<IB", len(self.frames), 0)
        return b"".join([*self.frames, struct.pack("<II", SKIPPABLE, len(entries) + 9), entries, footer])


def bundling(date: str):
    """Pages in bundles whose records carry ``date``."""
    def fill(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=3).compress
        bundle = Bundle(compress)
        for batch in pages:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                known = [None if pd.isna(x) else int(x) for x in (page_id, refers_to)]
                bundle.add(known[0], record_bytes(known[0], url, payload, known[1], date))
                if bundle.packed >= BUNDLE_BYTES:
                    yield pd.DataFrame({"content": [bundle.content()]})
                    bundle = Bundle(compress)
        if bundle.open or bundle.frames:
            yield pd.DataFrame({"content": [bundle.content()]})

    return fill


def write_archives(pages: DataFrame, folder: str, taken: dt.datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as seekable archives under ``folder``.

    ``taken`` says when the pages were fetched, by default now.
    A null ``html`` is an empty payload and a null id or URL an empty field.
    An empty table gives a folder without archives.
    """
    date = (taken or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (with_references(pages).mapInPandas(bundling(date), "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", SEEK_MARK.decode("latin-1")).text(folder))


def frame_table(content: bytes) -> list[tuple[int, int, int]]:
    """Start, packed and unpacked size of each frame, from the seek table."""
    if content[-4:] != SEEK_MARK:
        raise ValueError("the archive does not end with a seek table")
    count = struct.unpack("<I", content[-9:-5])[0]
    start, found = 0, []
    for packed, size in struct.iter_unpack("<II", content[-9 - 8 * count:-9]):
        found.append((start, packed, size))
        start += packed
    return found


def record_map(content: bytes) -> Iterator[tuple[int | None, int, int, int, int, int, int]]:
    """Each record's page, frame, the frame's start, packed and unpacked size,
    and the record's offset and length in the unpacked frame."""
    frames = frame_table(content)
    start, size, _ = frames[-1]
    for page_id, frame, offset, length in PLACE.iter_unpack(content[start + 8:start + size]):
        yield None if page_id == NO_ID else page_id, frame, *frames[frame], offset, length


def page_of(fields: dict[str, str], name: str) -> int | None:
    found = fields.get(name, "")[len("<urn:page:"):-1]
    return int(found) if found else None


def read_record(record: bytes) -> tuple:
    """A record's page, URL, length and SHA-1 of its full payload, type, and
    for a revisit the page that holds the payload."""
    head, http, payload = record[:-4].split(b"\r\n\r\n", 2)
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return (page_of(fields, "WARC-Record-ID"), fields["WARC-Target-URI"], int(http.rsplit(b" ", 1)[1]), digest,
            fields["WARC-Type"], page_of(fields, "WARC-Refers-To"))


def read_archives(spark: SparkSession, folder: str, page_ids: list[int] | None = None) -> DataFrame:
    """The records of the archives under ``folder``, or only those of some
    pages: page, URL, length and SHA-1 of the full payload, and for a revisit
    the page that holds it.

    Records are found by the archives' maps, and only frames that hold one of
    them are unpacked.  A payload that does not match its digest is an error.
    """
    def read(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        for content in (c for batch in files for c in batch["content"]):
            wanted = (r for r in record_map(content) if page_ids is None or r[0] in page_ids)
            for (_, start, packed, size), records in groupby(wanted, key=lambda r: r[1:5]):
                frame = unpack(content[start:start + packed], max_output_size=size)
                rows = [read_record(frame[offset:offset + length]) for *_, offset, length in records]
                out = pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD.split(", ")])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(read, RECORD)


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each page's record lies: archive, frame, and offset and length in
    the unpacked frame.  Nothing is unpacked for it."""
    def locate(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in (x for batch in files for x in zip(batch["path"], batch["content"], strict=True)):
            yield pd.DataFrame([(page, path, *place) for page, *place in record_map(content)], columns=[
                "page_id", "archive", "frame", "frame_start", "frame_bytes", "frame_size", "offset", "length"]).astype({"page_id": "Int64"})

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(
        locate, "page_id long, archive string, frame int, frame_start long, frame_bytes long, frame_size long, offset long, length long")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page under the session's shared folder and return what
    the archives hold."""
    folder = scratch_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
