"""WARC archives of web pages: a writer and a sequential reader.

Tasks write gzip-compressed archives with one member per record into a shared
folder. Of pages with equal payloads the one with the smallest ``page_id`` is a
response; the others are revisit records that refer to it and hold no payload.
The reader inflates member after member, cuts records by their stated lengths
and checks their digests, so its memory doesn't grow with an archive.

A null html is an empty payload, a null url leaves out its header. Null ids sort
last and are written as no id. Rows that tie for the smallest id are all
responses. An empty table gives archives without records, or none.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursbuch.storage import fresh_dir, materialize

CHUNK = 1 << 16
PAGE_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload", pa.binary()), ("record_id", pa.string())])


def digest_text(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a shared folder, as Spark names it."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _id(value: int | None) -> str:
    return f"<{PAGE_ID}{'' if value is None else value}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One compressed record: a response if the page is the first with its payload, else a revisit."""
    revisit = page_id != first_id
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_id(page_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest_text(hashlib.sha1(payload).digest())}",
             f"WARC-Block-Digest: sha1:{digest_text(hashlib.sha1(block).digest())}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_id(first_id)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, date: str = "2025-01-01T00:00:00Z", max_bytes: int = 1 << 30) -> DataFrame:
    """Write all pages and return the list of archives (path, records).

    The list holds the files of successful tasks only, so a task that runs twice
    doesn't add its records twice.
    """
    folder = fresh_dir(pages.sparkSession, "warc")
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    first = known.groupBy("digest").agg(F.min("page_id").alias("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path)
        task, written, out, records = TaskContext.get(), 0, None, 0
        for batch in batches:
            for page_id, url, html, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{path}/part-{task.partitionId():06d}-{task.taskAttemptId()}-{written}.warc.gz"
                    out, records = files.open_output_stream(name, compression=None), 0
                out.write(record_bytes(page_id, url, html.encode(), first_id, date))
                records += 1
                if out.tell() >= max_bytes:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"name": [name.rsplit("/", 1)[1]], "records": [records]})
                    out, written = None, written + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name.rsplit("/", 1)[1]], "records": [records]})

    listed = (known.join(first, "digest").select("page_id", "url", "html", "first_id")
              .mapInArrow(write, "name string, records long"))
    return materialize(listed.select(F.concat(F.lit(folder + "/"), "name").alias("path"), "records"), "warc_list")


@dataclass
class MemberReader:
    """Inflates a stream of gzip members piece by piece."""

    stream: pa.NativeFile
    packed: bytes = b""
    ready: bytes = b""
    inflate: zlib._Decompress = field(default_factory=lambda: zlib.decompressobj(31))

    def next_member(self) -> bool:
        """Go to the next member; false at the end of the stream."""
        if self.ready or not self.inflate.eof and self.packed:
            raise ValueError("a record is longer than it states")
        self.packed = self.packed or self.stream.read(CHUNK)
        self.inflate = zlib.decompressobj(31)
        return bool(self.packed)

    def more(self) -> bool:
        """Inflate another piece of this member; false at its end."""
        while not self.inflate.eof:
            self.packed = self.packed or self.stream.read(CHUNK)
            if not self.packed:
                raise ValueError("an archive ends within a record")
            piece = self.inflate.decompress(self.packed, CHUNK)
            self.packed = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            self.ready += piece
            if piece:
                return True
        return False

    def until(self, end: bytes) -> bytes:
        while end not in self.ready:
            if not self.more():
                raise ValueError("a record's header doesn't end")
        head, _, self.ready = self.ready.partition(end)
        return head

    def pieces(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than it states")
            piece, self.ready = self.ready[:length], self.ready[length:]
            length -= len(piece)
            yield piece


def header_fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def _page(value: str | None) -> int | None:
    """The page that a record id names; None for ids given elsewhere."""
    number = (value or "").strip("<>")
    return int(number.removeprefix(PAGE_ID)) if number.startswith(PAGE_ID) else None


def _check(stated: str | None, data: hashlib._Hash, record: str) -> None:
    """Raise ValueError where a SHA-1 digest is stated and wrong; other kinds can't be checked."""
    if stated and stated.lower().startswith("sha1:") and stated[5:].upper() != digest_text(data.digest()):
        raise ValueError(f"wrong digest in record {record}")


def read_records(stream: pa.NativeFile, with_payload: bool) -> Iterator[dict]:
    """The records of one archive in order, of any type and with any id.

    The payload is what follows the HTTP header, or the whole block where there is none. A length that is wrong, or a digest that is
    given and wrong, raises ValueError.
    """
    source = MemberReader(stream)
    while source.next_member():
        head = header_fields(source.until(b"\r\n\r\n"))
        http = b""
        if head.get("content-type", "").lower().startswith("application/http") and int(head["content-length"]):
            http = source.until(b"\r\n\r\n") + b"\r\n\r\n"
        block, payload, kept, size = hashlib.sha1(http), hashlib.sha1(), [], int(head["content-length"]) - len(http)
        for piece in source.pieces(size):
            block.update(piece)
            payload.update(piece)
            if with_payload:
                kept.append(piece)
        if b"".join(source.pieces(4)) != b"\r\n\r\n" or source.more():
            raise ValueError("a record doesn't end where it should")
        stated, record = head.get("warc-payload-digest"), head["warc-record-id"]
        revisit = head["warc-type"] == "revisit"
        _check(head.get("warc-block-digest"), block, record)
        if revisit:
            full = header_fields(http[:-4]).get("content-length")
            size = int(full) if full else None
        else:
            _check(stated, payload, record)
        digest = stated.partition(":")[2] if stated else None if revisit else digest_text(payload.digest())
        yield {"page_id": _page(record), "url": head.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
               "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to")),
               "payload": b"".join(kept) if with_payload and not revisit else None, "record_id": record.strip("<>")}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """A row per record of the listed archives. Revisits have no payload of their own."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                files, path = open_folder(uri)
                rows, held = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream, with_payload):
                        rows.append(record)
                        held += len(record["payload"] or b"") + 200
                        if held >= 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = max(archives.count(), 1)
    return archives.select("path").repartition(files).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary, record_id string")
