"""WARC archives in seekable Zstandard bundles.

Records are packed into frames that decompress on their own; a bundle ends
with a seek table listing the frames' sizes, in the public seekable format, so
any Zstandard reader can unpack it and an indexed reader can take one record
by decompressing one frame.  Bundles are rows of a table, which keeps them in
whatever store Spark writes to; each row's ``content`` is a complete
``.warc.zst`` file.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 19
BUNDLE_BYTES = 1 << 23
# Payloads shorter than this are always stored whole.
REVISIT_FROM = 100
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "<urn:page:"

BUNDLE_SCHEMA = "bundle string, content binary, records array<struct<record_id: string, frame: int, start: int, size: int>>"


def _record(page_id, url, payload: bytes | None, size: int, digest: str, first, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if payload is not None else 'revisit'}",
        f"WARC-Record-ID: {ID_PREFIX}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%[]!*()~' + chr(39)) if url else f'urn:page:{page_id}'}",
        f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if payload is None:
        head += [f"WARC-Refers-To: {ID_PREFIX}{first}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = http + (payload or b"")
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """Frames, their sizes and the places of their records, until the bundle is sealed."""

    def __init__(self):
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.records: list[dict] = []
        self.open = bytearray()
        self.packed = 0

    def add(self, record_id: str, record: bytes) -> None:
        self.records.append({"record_id": record_id, "frame": len(self.frames), "start": len(self.open),
                             "size": len(record)})
        self.open += record
        if len(self.open) >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            frame = self.packer.compress(bytes(self.open))
            self.frames.append(frame)
            self.sizes.append((len(frame), len(self.open)))
            self.packed += len(frame)
            self.open = bytearray()

    def sealed(self, name: str) -> pd.DataFrame:
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        content = b"".join(self.frames) + struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table
        return pd.DataFrame({"bundle": [name], "content": [content], "records": [self.records]})


def archived(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Bundles holding one WARC record per row of ``pages`` (page_id, url, html).

    The payload is the html in UTF-8; NULL counts as empty.  Of rows with
    equal payloads of at least 100 bytes the smallest page_id is stored whole
    (so are rows repeating that id); the others become revisit records that
    name it.  ``date`` is the capture time written to every record.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("payload"), F.octet_length(body).alias("size"),
                        F.sha2(body, 256).alias("digest"))
    # Only payloads that occur twice get an entry, so pages without copies are matched with little.
    firsts = (rows.where(F.col("size") >= REVISIT_FROM).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    chosen = rows.join(firsts, "digest", "left").select(
        "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "size", "digest",
        F.when(revisit, F.col("first")).alias("first"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, sealed, bundle = TaskContext.get().partitionId(), 0, _Bundle()
        for batch in batches:
            for row in batch.astype(object).itertuples(index=False):
                page_id = "null" if pd.isna(row.page_id) else int(row.page_id)
                first = None if pd.isna(row.first) else int(row.first)
                payload = None if first is not None else bytes(row.payload)
                bundle.add(f"{ID_PREFIX}{page_id}>",
                           _record(page_id, row.url, payload, row.size, row.digest, first, date))
                if bundle.packed >= BUNDLE_BYTES:
                    yield bundle.sealed(f"{task:06d}-{sealed:06d}")
                    sealed, bundle = sealed + 1, _Bundle()
        if bundle.records:
            yield bundle.sealed(f"{task:06d}-{sealed:06d}")

    return chosen.mapInPandas(pack, BUNDLE_SCHEMA)


def frame_starts(content: bytes) -> list[tuple[int, int]]:
    """Offset and packed size of each frame, from the seek table at the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    table = content[len(content) - 9 - 8 * count:len(content) - 9]
    starts, at = [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        starts.append((at, packed))
        at += packed
    return starts


def read_frame(content: bytes, starts: list[tuple[int, int]], frame: int) -> bytes:
    at, packed = starts[frame]
    return zstandard.ZstdDecompressor().decompress(content[at:at + packed])


def parsed(record: bytes) -> dict:
    """Fields of one WARC record: type, ids, and size, digest and bytes of the payload.

    A revisit has no payload; its size and digest are those of the payload it refers to.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")

    def number(name: str) -> int | None:
        text = fields.get(name, "").removeprefix(ID_PREFIX).rstrip(">")
        return int(text) if text and text != "null" else None

    whole = fields["WARC-Type"] == "response"
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": len(payload) if whole else int(http.rpartition(b": ")[2]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if whole
        else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": payload if whole else None,
    }


def read_back(bundles: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of ``bundles``: page_id, payload_bytes, payload_digest, record_type, refers_to, payload.

    ``payloads=False`` leaves the payload column NULL, for inventories.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content, records in zip(batch["content"], batch["records"]):
                content = bytes(content)
                starts, held, frame, found = frame_starts(content), -1, b"", []
                for place in records:
                    if place["frame"] != held:
                        if found:
                            yield frame_rows(found)
                        held, found = place["frame"], []
                        frame = read_frame(content, starts, held)
                    found.append(parsed(frame[place["start"]:place["start"] + place["size"]]))
                if found:
                    yield frame_rows(found)

    def frame_rows(found: list[dict]) -> pd.DataFrame:
        rows = pd.DataFrame(found, columns=columns)
        for name in ("page_id", "refers_to"):
            rows[name] = rows[name].astype("Int64")
        return rows if payloads else rows.assign(payload=None)

    return bundles.select("content", "records").mapInPandas(
        unpack, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                "payload binary")
