"""Web archives in WARC format, packed so that single records can be read.

An archive is a sequence of Zstandard frames, each with some whole records. A seek table at its
end, itself a frame that plain decompressors skip, holds the frames' sizes. An index maps each
record to its frame and its place in there, so a reader unpacks one frame to get it.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.llm.stored import shared_folder, stored

#: Bytes of records that are packed together, and packed bytes that a task reads.
FRAME, TASK = 1 << 20, 1 << 25
#: Groups of equal payloads that are joined apart from all others, the largest first.
HOT = 1000

#: Zstandard's marks of a skippable frame and of a seek table, and the table's entries and footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACE = "archive string, frame int, offset long, length long"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


class Packer:
    """Writes records into frames, and the seek table after them."""

    def __init__(self, out: BinaryIO):
        self.out, self.sizes, self.waiting = out, [], bytearray()
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Take a record; returns its frame, and its offset and length there."""
        if self.waiting and len(self.waiting) + len(record) > FRAME:
            self.pack()
        place = len(self.sizes), len(self.waiting), len(record)
        self.waiting += record
        return place

    def pack(self) -> None:
        packed = self.packer.compress(bytes(self.waiting))
        self.sizes.append((len(packed), len(self.waiting)))
        self.out.write(packed)
        self.waiting.clear()

    def close(self) -> None:
        if self.waiting:
            self.pack()
        table = b"".join(ENTRY.pack(*size) for size in self.sizes) + FOOTER.pack(len(self.sizes), 0, SEEKABLE)
        self.out.write(ENTRY.pack(SKIPPABLE, len(table)) + table)
        self.out.close()


class Unpacker:
    """Reads single frames of an archive."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        end = source.size()
        source.seek(end - FOOTER.size)
        many, _, mark = FOOTER.unpack(source.read(FOOTER.size))
        if mark != SEEKABLE:
            raise ValueError("the archive has no seek table")
        source.seek(end - FOOTER.size - many * ENTRY.size)
        self.begins = [0]
        for packed, _ in ENTRY.iter_unpack(source.read(many * ENTRY.size)):
            self.begins.append(self.begins[-1] + packed)

    def frame(self, number: int) -> bytes:
        self.source.seek(self.begins[number])
        return zstandard.ZstdDecompressor().decompress(self.source.read(self.begins[number + 1] - self.begins[number]))


def record(name: str, url: str | None, date: str, digest: str, payload: bytes | None, size: int, original: str | None) -> bytes:
    """A response record or, where `original` names another record, one that revisits it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if original else http + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%-._~") if url else name,
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {"WARC-Refers-To": f"<{original}>", "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(head: bytes) -> dict[str, str]:
    """The named fields of a record's or an HTTP answer's head."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def unpacked(data: bytes) -> tuple[str, str, str | None, str, int, bytes | None]:
    """(type, URL, record revisited, digest, payload's size, payload) of a record; a revisit has no payload."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = parsed(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = b16encode(b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))).decode().lower()
    size, original = int(parsed(http)["Content-Length"]), fields.get("WARC-Refers-To")
    if original is None and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return fields["WARC-Type"], fields["WARC-Target-URI"], original, digest, size, payload if original is None else None


def payload_of(html: str = "html") -> Column:
    """A page's bytes; a null page has none."""
    return F.coalesce(F.col(html).cast("binary"), F.lit(b""))


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """page_id, digest and refers_to of pages whose payload a page with a larger id has as well."""
    keys = stored(pages.filter(F.octet_length(payload_of()) >= least).select("page_id", F.sha1(payload_of()).alias("digest")))
    groups = stored(keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1"))
    # The largest groups are few, so they can go to all tasks; no other can fill one.
    hot = F.broadcast(groups.orderBy(F.desc("n"), "digest").limit(HOT).drop("n"))
    rest = keys.join(hot, "digest", "left_anti").join(groups.drop("n"), "digest")
    return keys.join(hot, "digest").unionByName(rest).filter("page_id != refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least: int = 1000) -> DataFrame:
    """Write a WARC record for each page, and return their index.

    `pages` has page_id, url and html. Of pages with equal payloads of at least `least` bytes, the one
    with the largest page_id is stored as a response and the others refer to it; smaller payloads are
    always stored. A null page has an empty payload, and a page without a URL is filed under its
    record's name. Rows without a page_id are left out, since nothing could name them; rows that
    share one get a record each. Other columns aren't read.

    The index has page_id, archive, frame, offset and length. Only archives that it names count:
    a task that is run again writes a new one.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    collection, date = f"urn:pages:{uuid4().hex}", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, archive = None, f"{folder}/{uuid4().hex}.warc.zst"
        for batch in batches:
            places = []
            for page, url, payload, digest, original in zip(*batch.columns):
                if packer is None:
                    system, path = file_system(archive)
                    system.create_dir(path.rsplit("/", 1)[0])
                    packer = Packer(system.open_output_stream(path, compression=None))
                content = payload.as_py()
                other = f"{collection}:{original}" if original.is_valid else None
                places.append(packer.add(record(f"{collection}:{page}", url.as_py(), date, digest.as_py(), content, len(content), other)))
            frame, offset, length = zip(*places) if places else ((), (), ())
            columns = [batch.column(0), pa.array([archive] * len(batch), pa.string()), pa.array(frame, pa.int32()), pa.array(offset, pa.int64()), pa.array(length, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "archive", "frame", "offset", "length"])
        if packer:
            packer.close()

    pages = pages.select("page_id", "url", "html").filter("page_id is not null")
    whole = pages.select("page_id", "url", payload_of().alias("payload")).withColumn("digest", F.sha1("payload"))
    rows = whole.join(revisits(pages, least), ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
    return stored(rows.mapInArrow(run, f"page_id {kind}, {PLACE}"))


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that rows of an index name; each frame with any of them is unpacked once.

    Returns page_id, record_type, url, payload_digest (SHA-1 in hexadecimal), payload_bytes, refers_to
    (page_id of the record with the payload, null for a response) and payload, which is null for a revisit
    or without `payloads`.
    """
    kind = index.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = frame = None
        for batch in batches:
            rows, first, held = [], 0, 0
            for row in batch.to_pylist():
                if row["archive"] != archive:
                    system, path = file_system(archive := row["archive"])
                    source, frame = Unpacker(system.open_input_file(path)), None
                if row["frame"] != frame:
                    data = source.frame(frame := row["frame"])
                found = unpacked(data[row["offset"] : row["offset"] + row["length"]])
                rows.append((*found[:5], found[5] if payloads else None))
                held += row["length"] if payloads else 0
                if held > 32 * FRAME:
                    yield records(batch.column(0).slice(first, len(rows)), rows)
                    rows, first, held = [], first + len(rows), 0
            yield records(batch.column(0).slice(first), rows)

    names = ["page_id", "record_type", "url", "original", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def records(pages: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pages, *map(pa.array, list(zip(*rows)) or [()] * len(kinds), kinds)], names)

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(size // TASK, index.sparkSession.sparkContext.defaultParallelism)
    spread = index.repartition(tasks, "archive", "frame").sortWithinPartitions("archive", "frame", "offset")
    read = spread.mapInArrow(run, f"page_id {kind}, record_type string, url string, original string, payload_digest string, payload_bytes long, payload binary")
    refers_to = F.regexp_extract("original", ":([^:>]*)>$", 1).cast(kind)
    return read.select("page_id", "record_type", "url", "payload_digest", "payload_bytes", F.when(F.col("original").isNotNull(), refers_to).alias("refers_to"), "payload")


def archived(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Write the pages to archives in the shared folder and read every record back, without payloads."""
    return read_records(write_archives(pages, shared_folder(pages.sparkSession), least), payloads=False)
