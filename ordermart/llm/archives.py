"""Write web pages to WARC archives and read damaged archives back.

The reader checks every record: its compression, version line, length and
payload digest.  After a failed check it looks for the next place where a
record can begin, goes on from there, and reports the bytes in between as a
gap, so one bad record costs only itself.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import new_folder, stored

GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
END = b"\r\n\r\n"
NEXT_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 256 << 20
BLOCK = 1 << 20
log = logging.getLogger(__name__)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a page that refers to another keeps its headers but not its payload."""
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class Window:
    """A file of which only the part in use is in memory; both ends of the part move without copying the rest."""

    def __init__(self, file):
        self.file, self.data, self.start, self.ended = file, bytearray(), 0, False

    def more(self) -> bool:
        block = b"" if self.ended else self.file.read(BLOCK)
        self.ended = not block
        self.data += block
        return bool(block)

    def need(self, n: int) -> bool:
        while len(self.data) < n and self.more():
            pass
        return len(self.data) >= n

    def has(self, mark: bytes, at: int) -> bool:
        """Whether ``mark`` stands at ``at``, which may lie far beyond the part in memory."""
        if at + len(mark) <= len(self.data):
            return self.data.startswith(mark, at)
        here = self.file.tell()
        self.file.seek(0, 2)
        inside = self.start + at + len(mark) <= self.file.tell()
        if inside:
            self.file.seek(self.start + at)
            inside = self.file.read(len(mark)) == mark
        self.file.seek(here)
        return inside

    def skip(self, n: int) -> None:
        del self.data[:n]
        self.start += n


def unpack_member(window: Window) -> tuple[bytes, int]:
    """The content of the gzip member at the window's start, and its compressed length."""
    unpacker, parts, at = zlib.decompressobj(31), [], 0
    while True:
        parts.append(unpacker.decompress(window.data[at : at + BLOCK]))
        at = min(at + BLOCK, len(window.data))
        if unpacker.eof:
            return b"".join(parts), at - len(unpacker.unused_data)
        if at == len(window.data) and not window.more():
            raise ValueError("truncated member")


def parse(data: bytes | bytearray) -> tuple[dict[str, str], int, int]:
    """Headers of the record that ``data`` begins with, and where its block starts and ends."""
    end = data.find(END, 0, BLOCK) if data.startswith(VERSION) else -1
    if end < 0:
        raise ValueError("no record head")
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not head.get("content-length", "").isdigit():
        raise ValueError("no length")
    return head, end + 4, end + 4 + int(head["content-length"])


def checked(head: dict[str, str], block: bytes) -> bytes:
    """The payload, if it agrees with the digest in the headers."""
    payload = block.partition(b"\r\n\r\n")[2] if head.get("content-type", "").startswith("application/http") else block
    digest = head.get("warc-payload-digest", "")
    if head.get("warc-type") != "revisit" and digest.startswith("sha1:") and digest[5:] != payload_digest(payload):
        raise ValueError("wrong digest")
    return payload


def salvage(file) -> Iterator[tuple[int, int, dict[str, str] | None, bytes, str | None]]:
    """Yield (offset, length, headers, payload, fault) for records and, with a fault and no headers, for gaps.

    Compressed and plain records may alternate.  Records after damage are
    found at the next gzip member or version line that passes all checks.
    """
    window, gap, fault = Window(file), None, None
    while window.need(1):
        try:
            if window.need(3) and window.data.startswith(GZIP):
                content, length = unpack_member(window)
                head, a, b = parse(content)
                if content[b : b + 4] != END or len(content) != b + 4:
                    raise ValueError("wrong length")
                payload = checked(head, content[a:b])
            else:
                while window.data.startswith(VERSION[: len(window.data)]) and window.data.find(END, 0, BLOCK) < 0 and len(window.data) < BLOCK and window.more():
                    pass
                head, a, b = parse(window.data)
                length = b + 4
                # A damaged length rarely points to the end of a record, so it is found out before anything is read up to there.
                if not window.has(END, b) or not window.need(length):
                    raise ValueError("wrong length")
                payload = checked(head, bytes(window.data[a:b]))
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, fault = window.start, str(error)
            following = NEXT_START.search(window.data, 1)
            while following is None and (window.skip(max(len(window.data) - len(VERSION), 0)) or window.more()):
                following = NEXT_START.search(window.data, 1)
            window.skip(following.start() if following else len(window.data))
            continue
        if gap is not None:
            yield gap, window.start - gap, None, b"", fault
            gap = None
        yield window.start, length, head, payload, None
        window.skip(length)
    if gap is not None:
        yield gap, window.start - gap, None, b"", fault


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder`` and return the ``path`` of each finished archive.

    Of pages with equal content the smallest page_id holds it and the others
    refer to it.  A task that runs again writes new files; only files of
    the attempt that counted are in the result.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = stored(pages.select("page_id", F.unhex(F.sha1(payload)).alias("digest")), "page-digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last")
    again = digests.join(firsts, "digest").filter("page_id != first").select("page_id", "digest", F.col("first").alias("refers_to")).distinct()
    rows = pages.select("page_id", "url", payload.alias("html"), F.unhex(F.sha1(payload)).alias("digest")).join(again, ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        out, paths, size = None, [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None or size > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    paths.append(f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{root.rstrip('/')}/{paths[-1].rpartition('/')[2]}", compression=None), 0
                data = record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py())
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(paths)], ["path"])

    return stored(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Records and gaps of the files that ``path`` names: path, offset, length, headers, payload, fault."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "offset", "length", "headers", "payload", "fault"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary(), pa.string()]
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            system, name = open_folder(path)
            rows, size = [], 0
            with system.open_input_file(name) as file:
                for offset, length, head, payload, fault in salvage(file):
                    rows.append((path, offset, length, None if head is None else list(head.items()), payload, fault))
                    size += len(payload)
                    if size > 8 * BLOCK or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # The list of paths is tiny next to the files; a set number of tasks keeps Spark from joining them into one.
    return archives.repartition(max(archives.count(), 1)).mapInArrow(read, "path string, offset long, length long, headers map<string,string>, payload binary, fault string")


def records_and_gaps(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sound records (path, offset, length, headers) and the gaps between them (path, offset, length, fault).

    Both come from one pass over the archives, whose findings stay in the
    shared folder; damaged bytes can be looked up there and repaired.
    """
    found = stored(read_archives(archives).drop("payload"), "archive-records")
    return found.filter("fault is null").drop("fault"), found.filter("fault is not null").drop("headers")


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every page in archives, read them back, and list what each record says of its page.

    A missing html counts as empty; an empty table gives no rows.  Gaps are
    logged with their number, bytes and the files that list them.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    found, gaps = records_and_gaps(write_archives(pages, new_folder(spark, "warc")))
    lost = gaps.agg(F.count("*").alias("n"), F.sum("length").alias("bytes")).first()
    if lost["n"]:
        log.warning("%d gaps of %d bytes in the archives, listed in %s", lost["n"], lost["bytes"], gaps.inputFiles()[0].rpartition("/")[0])

    def number(name: str) -> F.Column:
        return F.nullif(F.regexp_extract(F.col("headers")[name], "([0-9-]+)>$", 1), F.lit("")).cast("long")

    return found.select(
        number("warc-record-id").alias("page_id"),
        F.col("headers")["x-payload-length"].cast("long").alias("payload_bytes"),
        F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        number("warc-refers-to").alias("refers_to"),
    )
