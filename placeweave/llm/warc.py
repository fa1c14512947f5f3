"""Writing web pages to WARC archives and reading archives, damaged or not.

The writer stores each payload once: pages with the same payload become
``revisit`` records that point to the one ``response``. Every record is a gzip
member of its own.

The reader checks each record (gzip checksum, lengths, block digest). After a
failed check it searches for the next gzip member or version line that holds
a valid record, goes on from there, and reports the bytes between as a gap.
Payloads are hashed as they stream by and never held whole.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from placeweave.sources.tables import shared_folder, stored


CRLF = b"\r\n"
BLANK = b"\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"  # gzip magic and method
VERSION = b"WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
LONGEST_HEADER = 1 << 28  # addresses can hold whole images
LONGEST_HTTP_HEADER = 1 << 16
PAGE = "urn:page:"


def open_folder(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One page as a WARC record; with ``refers_to``, as a revisit without payload."""
    name = lambda key: f"<{PAGE}{'' if key is None else key}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": PROFILE}
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return header.encode() + block + BLANK


def _write(folder: str, date: str, file_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        part, files = TaskContext.get().partitionId(), []
        out = name = None

        def close() -> None:
            out.close()
            # Written under a name of its own and moved when whole, so a task
            # that runs twice leaves one complete archive.
            final = f"{root}/pages-{part:06d}-{len(files):04d}.warc.gz"
            store.move(name, final)
            files.append(f"{folder}/{final.rpartition('/')[2]}")

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to"))):
                page_id, url, html, digest, refers_to = row
                if out is None:
                    store.create_dir(root)
                    name = f"{root}/.open-{uuid.uuid4().hex}"
                    out = store.open_output_stream(name, compression=None)
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                record = record_bytes(page_id, url, (html or "").encode(), digest, refers_to, date)
                out.write(packer.compress(record) + packer.flush())
                if out.tell() >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], ["path"])

    return run


def write_archives(pages: DataFrame, folder: str, least: int = 100, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 1 << 28) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as .warc.gz files into ``folder``, a
    path or URI that driver and executors share. Returns their paths.

    Of pages with the same payload of at least ``least`` bytes, the one with
    the smallest page_id is a response (each row that has it, if rows repeat)
    and the others revisit it. A null html is an empty payload. Pages without
    a page_id are never referred to. Other columns are ignored."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = (
        rows.where(F.octet_length("html") >= least).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    linked = rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    return stored(linked.mapInArrow(_write(folder, date, file_bytes), "path string"), "archives")


class Damaged(Exception):
    """The bytes at hand are not a valid record."""


class Source:
    """Random access to a file through one buffer."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.at, self.buffer = file, file.size(), 0, b""

    def read(self, at: int) -> bytes:
        """Some bytes from ``at`` on; none at the end."""
        if not self.at <= at < self.at + len(self.buffer):
            self.file.seek(at)
            self.at, self.buffer = at, self.file.read(CHUNK)
        return self.buffer[at - self.at : at - self.at + (1 << 16)]

    def find_start(self, at: int) -> int:
        """The next place that looks like a gzip member or a version line."""
        while at < self.size:
            self.read(at)
            inside = self.buffer[at - self.at :]
            found = [i for i in (inside.find(MEMBER), inside.find(VERSION)) if i >= 0]
            if found:
                return at + min(found)
            if self.at + len(self.buffer) >= self.size:
                break
            at = self.at + len(self.buffer) - len(VERSION) + 1
            self.at, self.buffer = 0, b""  # a new buffer, so that a mark across two is found
        return self.size


class RecordReader:
    """Takes the bytes of one record piece by piece and checks them."""

    def __init__(self) -> None:
        self.head, self.fields = b"", None
        self.left, self.tail = 0, b""
        self.http, self.in_http = b"", False
        self.block, self.payload, self.payload_bytes = hashlib.sha256(), hashlib.sha256(), 0

    def feed(self, data: bytes) -> bytes:
        """Take ``data``; what follows the record is given back."""
        if self.fields is None:
            self.head += data
            if not self.head.startswith(VERSION[: len(self.head)]):
                raise Damaged("no version line")
            end = self.head.find(BLANK, max(0, len(self.head) - len(data) - 3))
            if end < 0:
                if len(self.head) > LONGEST_HEADER:
                    raise Damaged("header without end")
                return b""
            lines = self.head[:end].decode("utf-8", "replace").split("\r\n")[1:]
            self.fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            if not re.fullmatch("[0-9]+", self.fields.get("content-length", "")):
                raise Damaged("no length")
            self.left = int(self.fields["content-length"])
            self.in_http = self.fields.get("content-type", "").startswith("application/http")
            data = self.head[end + 4 :]
        content, data = data[: self.left], data[self.left :]
        self.left -= len(content)
        self.block.update(content)
        if self.in_http:
            self.http += content
            end = self.http.find(BLANK)
            self.in_http = 0 <= len(self.http) <= LONGEST_HTTP_HEADER and end < 0
            content = b"" if self.in_http else self.http[end + 4 :] if end >= 0 else self.http
            if not self.in_http:
                self.http = self.http[: max(end, 0)]
        self.payload.update(content)
        self.payload_bytes += len(content)
        if not self.left and len(self.tail) < 4:
            need = 4 - len(self.tail)
            self.tail, data = self.tail + data[:need], data[need:]
            if not BLANK.startswith(self.tail):
                raise Damaged("no blank lines after the block")
        return data

    @property
    def whole(self) -> bool:
        return self.tail == BLANK

    def result(self) -> dict:
        """The record's row; raises if a check fails."""
        if not self.whole:
            raise Damaged("ends early")
        kind, _, given = self.fields.get("warc-block-digest", "").partition(":")
        if kind.lower() == "sha256" and given.lower() != self.block.hexdigest():
            raise Damaged("block differs from its digest")
        digest, size = self.payload.hexdigest(), self.payload_bytes
        if self.fields.get("warc-type") == "revisit":  # the payload is elsewhere
            digest = self.fields.get("warc-payload-digest", "").partition(":")[2].lower() or None
            length = re.search(rb"(?im)^content-length:\s*([0-9]+)", self.http)
            size = int(length[1]) if length else None
        elif (named := self.fields.get("warc-payload-digest", "").lower()).startswith("sha256:") and named[7:] != digest:
            raise Damaged("payload differs from its digest")
        strip = lambda key: self.fields.get(key, "").strip("<>") or None
        return {
            "record_type": self.fields.get("warc-type"), "record_id": strip("warc-record-id"), "refers_to": strip("warc-refers-to"),
            "url": self.fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
        }


def read_member(source: Source, at: int) -> tuple[list[dict], int]:
    """The records of the gzip member at ``at``, and where it ends."""
    unpack, record, rows = zlib.decompressobj(31), RecordReader(), []
    while not unpack.eof:
        packed = source.read(at)
        if not packed:
            raise Damaged("ends early")
        try:
            data = unpack.decompress(packed, CHUNK)
            while True:
                while data:
                    data = record.feed(data)
                    if record.whole:
                        rows.append(record.result())
                        record = RecordReader()
                if unpack.eof or not unpack.unconsumed_tail:
                    break
                data = unpack.decompress(unpack.unconsumed_tail, CHUNK)
        except zlib.error as error:
            raise Damaged("gzip check failed") from error
        at += len(packed) - len(unpack.unused_data)
    if record.head or not rows:
        raise Damaged("ends early")
    return rows, at


def read_plain(source: Source, at: int) -> tuple[list[dict], int]:
    """The uncompressed record at ``at``, and where it ends."""
    record = RecordReader()
    while not record.whole:
        data = source.read(at)
        if not data:
            raise Damaged("ends early")
        at += len(data) - len(record.feed(data))
    return [record.result()], at


def salvage(source: Source) -> Iterator[dict]:
    """Every valid record of a file, and a row for each gap between them."""
    at, gap, problem = 0, None, None
    while at < source.size or gap is not None:
        try:
            if at >= source.size:
                raise Damaged("end of file")
            rows, end = (read_member if source.read(at)[:1] == MEMBER[:1] else read_plain)(source, at)
        except Damaged as damage:
            if gap is None:
                gap, problem = at, str(damage)
            if at < source.size:
                at = source.find_start(at + 1)
                continue
            rows, end = [], at
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for row in rows:
            yield row | {"offset": at, "length": end - at}
        at = end


RECORD = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("problem", pa.string()),
])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = open_folder(path)
            with store.open_input_file(name) as file:
                rows = []
                for row in salvage(Source(file)):
                    rows.append(row | {"path": path})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD)


def read_archives(paths: DataFrame, most_tasks: int = 10_000) -> DataFrame:
    """One row per record of the archives in ``paths`` (path), gzip or plain.

    ``problem`` is null for records. A row with a ``problem`` is a gap: bytes
    from ``offset`` on that held no valid record. For revisits, length and
    digest are those of the payload they point to. Each file is one task's
    work, read as a stream."""
    files = paths.select("path").where("path is not null")
    tasks = min(most_tasks, max(1, files.count()))
    schema = (
        "path string, offset long, length long, record_type string, record_id string, refers_to string, "
        "url string, payload_bytes long, payload_digest string, problem string"
    )
    return files.repartition(tasks).mapInArrow(_read, schema)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in shared storage and list what the archives hold, as
    read back from them: one row per page with the length and digest of its
    payload, and the page it revisits."""
    archives = write_archives(pages, shared_folder(pages.sparkSession, "warc"))
    page = lambda column: F.expr(f"try_cast(substring({column}, {len(PAGE) + 1}) as bigint)")
    return read_archives(archives).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "url",
    )
