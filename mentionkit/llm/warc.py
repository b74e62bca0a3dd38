"""Web archives (WARC 1.1): pages written as records and read back.

Every record is a gzip member of its own. Pages with equal payloads are stored once, as the response
of the page with the largest id; the others are revisit records that refer to it.

The reader goes through an archive from front to back. It takes compressed bytes in small pieces,
decompresses them as needed, cuts each record by its Content-Length and checks its digests, so its
memory is bounded by the largest record, not by the archive.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionkit.llm.tables import join_keys, stored
from mentionkit.storage import join_path

#: A further archive is begun once one holds this many bytes.
ARCHIVE_BYTES = 256 << 20
#: Compressed bytes read at once, and the most that is decompressed at once.
PIECE = 1 << 20
#: Payload bytes after which the reader hands its records on.
BATCH_BYTES = 8 << 20

PAGE_URN = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _lines(first: str, fields: list[tuple[str, object]]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields if value is not None), "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a compressed record; with ``refers_to``, a revisit that leaves the payload out."""
    revisit = refers_to is not None
    answer = [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]
    block = _lines("HTTP/1.1 200 OK", answer) + (b"" if revisit else payload)
    head = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{uuid.uuid4().urn}>" if page_id is None else f"<{PAGE_URN}{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url and quote(url, safe="%/:?#[]@!$&'()*+,;=~")),
        ("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>" if revisit else None),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
        ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_lines("WARC/1.1", head) + block + b"\r\n\r\n") + packer.flush()


class MemberReader:
    """The decompressed bytes of one gzip member after another, taken from a stream piece by piece."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed = stream, b""

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the stream."""
        self.packed = self.packed or self.stream.read(PIECE)
        self.unpacker, self.ready = zlib.decompressobj(wbits=31), bytearray()
        return bool(self.packed)

    def _more(self) -> bool:
        if self.unpacker.eof:
            return False
        packed = self.unpacker.unconsumed_tail or self.packed or self.stream.read(PIECE)
        self.packed = b""
        if not packed:
            raise ValueError("the archive ends within a record")
        self.ready += self.unpacker.decompress(packed, PIECE)
        if self.unpacker.eof:
            self.packed = self.unpacker.unused_data
        return True

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self._more():
                raise ValueError("a record is shorter than its Content-Length")
        found = bytes(self.ready[:size])
        del self.ready[:size]
        return found

    def take_head(self) -> tuple[str, dict[str, str]]:
        """The lines up to an empty one: the first, and the fields by lower-case name."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError("a record has no end of its header")
        return parse_head(self.take(end + 4))

    def finish(self) -> None:
        """Check that nothing but a record's closing empty lines is left of the member."""
        while self._more():
            pass
        if self.ready != b"\r\n\r\n":
            raise ValueError("a record does not end where its Content-Length says")


def parse_head(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode().rstrip("\r\n").split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page(urn: str | None) -> int | None:
    return int(urn[len(PAGE_URN) + 1 : -1]) if urn and urn.startswith(f"<{PAGE_URN}") else None


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The response and revisit records of one archive, as rows of RECORDS.

    Raises ValueError at a record whose length or digest is wrong, and zlib.error at a damaged gzip member.
    """
    reader = MemberReader(stream)
    while reader.next_member():
        version, head = reader.take_head()
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        block = reader.take(int(head["content-length"]))
        reader.finish()
        if head["warc-type"] not in ("response", "revisit"):
            continue
        name = head["warc-record-id"]
        if head.get("warc-block-digest", f"sha1:{sha1_base32(block)}") != f"sha1:{sha1_base32(block)}":
            raise ValueError(f"the block digest of {name} does not match")
        answer, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["warc-type"] == "revisit"
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if not revisit and digest != sha1_base32(payload):
            raise ValueError(f"the payload digest of {name} does not match")
        yield {
            "page_id": _page(name),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "refers_to": _page(head.get("warc-refers-to")),
            "payload_digest": digest,
            "payload_bytes": int(parse_head(answer)[1]["content-length"]),
            "payload": None if revisit else payload,
        }


def with_referral(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: of pages with equal payloads, the largest id; null for that page itself."""
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    slim = stored(keyed.select("page_id", "digest", F.octet_length("html").alias("size")), "digests")
    repeated = slim.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.count(F.lit(1)).alias("count"), F.max("page_id").alias("last"))
    found = join_keys(keyed, repeated.where("count > 1"), ["digest"], slim.count(), "left")
    refers_to = F.when(F.col("page_id") < F.col("last"), F.col("last"))
    return found.select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) into archives under ``folder``, on shared storage.

    Payloads are the html in UTF-8; a null one is empty. Payloads of fewer than ``least_bytes`` bytes are never
    shared. A row without page_id is always a response, as is every row that shares the largest page_id of its payload.
    Returns one row per archive: its path and number of records. An archive that a failed task has left behind is
    not among them.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = fs.FileSystem.from_uri(folder)
        place.create_dir(root)
        path, out, records = None, None, 0
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, refers_to = (column[i] for column in batch.columns)
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    path, out, records = join_path(folder, name), place.open_output_stream(f"{root}/{name}", compression=None), 0
                payload = html.as_buffer().to_pybytes()
                out.write(record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield _written(path, records)
                    out = None
        if out is not None:
            out.close()
            yield _written(path, records)

    return stored(with_referral(pages, least_bytes).mapInArrow(write, "path string, records long"), "archives")


def _written(path: str, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": [path], "records": [records]})


def read_archives(archives: DataFrame) -> DataFrame:
    """The records (see RECORDS) of the archives whose ``path`` is listed, each archive read by one task.

    A damaged record fails the read. The payload of a revisit is null; its digest and size are those of the page.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                place, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with place.open_input_stream(name, compression=None) as stream:
                    for row in read_records(stream):
                        rows.append(row)
                        held += len(row["payload"] or b"") + 200
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(read, RECORDS)
