"""Web archives of Zstandard frames: write pages as WARC records and read them back.

An archive opens with a skippable frame that holds the compression dictionary,
followed by one frame per record. Pages with equal payloads are stored once;
the others become ``revisit`` records that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.llm.binary_files import read_files, write_rows

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528

#: An empty skippable frame, which readers of Zstandard pass over; it follows each frame.
SEPARATOR = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")

#: Pages whose text trains the dictionary, and the dictionary's size in bytes.
DICTIONARY_PAGES = 400
DICTIONARY_BYTES = 64 * 1024

#: Characters of each of these pages that the dictionary is trained on.
SAMPLE_CHARACTERS = 65_536

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Record:
    """What an archive says of one page."""

    page_id: int | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def record_id(page_id: int | None) -> str:
    """A record's URN: the page id in the lower half of a UUID, a mark for null in the upper."""
    value = 1 << 64 if page_id is None else page_id % (1 << 64)
    return f"<urn:uuid:{uuid.UUID(int=value)}>"


def page_of(urn: str) -> int | None:
    value = uuid.UUID(urn.strip("<>")).int
    if value >> 64:
        return None
    return value - (1 << 64) if value >> 63 else value


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the payload's length, without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    # White space and control characters would end a header early.
    uri = re.sub(r"[\x00-\x20\x7f-\xa0\u2028\u2029\u3000]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "about:blank")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_record(data: bytes) -> Record:
    """Parse one record and check its headers, lengths and digest; raises ValueError."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:20]!r}")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - fields.keys():
        raise ValueError(f"headers are missing: {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length is {length}; the record holds {len(rest) - 4} bytes")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?mi)^content-length: *(\d+)", http)[1])
    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
    if kind == "revisit":
        return Record(page_of(fields["warc-record-id"]), kind, size, digest, page_of(fields["warc-refers-to"]), None)
    if len(payload) != size or sha1_base32(payload) != digest:
        raise ValueError("the payload doesn't match its length or digest")
    return Record(page_of(fields["warc-record-id"]), kind, size, digest, None, payload)


def read_archive(content: bytes) -> Iterator[Record]:
    """The records of one archive: its dictionary from the leading frame, then one frame each."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't open with a dictionary")
    data, at = content[8 : 8 + size], 8 + size
    if data[:4] == struct.pack("<I", FRAME_MAGIC):
        data = zstandard.ZstdDecompressor().decompress(data)
    reader, view = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data)), memoryview(content)
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic in SKIPPABLE:
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(view[at : at + 32768]))
            at = min(at + 32768, len(content))
        at -= len(frame.unused_data)
        yield decode_record(b"".join(parts))


def train_dictionary(pages: DataFrame, html_col: str) -> bytes:
    """A dictionary from the starts of a bounded sample of different pages; from their plain text if they are too few to train on.

    The sample is settled by the pages' hashes, so no task sends more than its share of it.
    """
    html = F.coalesce(F.col(f"`{html_col}`"), F.lit(""))
    hashed = pages.select(F.xxhash64(html).alias("hash"), F.substring(html, 1, SAMPLE_CHARACTERS).alias("html"))
    chosen = [r["hash"] for r in hashed.select("hash").distinct().orderBy("hash").limit(DICTIONARY_PAGES).collect()]
    sample = hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).collect()
    texts = [r["html"].encode("utf-8") for r in sorted(sample, key=lambda r: r["hash"])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:DICTIONARY_BYTES].ljust(8, b" ")


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    level: int = 3,
) -> None:
    """Write one record per page to new archives under ``path``.

    Of pages with equal payloads the one with the smallest id is stored as
    response, the others as revisits of it; if several rows share that id and
    payload, each is a response. A null html is an empty payload; a null id
    comes after all others.
    """
    dictionary = train_dictionary(pages, html_col)
    source = pages.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).cast("binary").alias("html"),
    )
    keyed = source.withColumn("payload", F.sha1("html"))
    shared = keyed.groupBy("payload").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    linked = keyed.join(shared.select("payload", "first"), "payload", "left").select("id", "url", "html", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda frames: pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["value"])
        writer, begun = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary)), False
        for whole in batches:
            if whole.num_rows and not begun:
                begun = True
                yield out([struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary])
            for at in range(0, whole.num_rows, 512):
                rows = zip(*(c.to_pylist() for c in whole.slice(at, 512).columns))
                yield out([
                    writer.compress(encode_record(i, url, html, first, first is not None and i != first, date))
                    for i, url, html, first in rows
                ])

    write_rows(linked.mapInArrow(run, "value binary"), path, SEPARATOR)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A damaged archive fails the job; empty files hold no records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
        for batch in batches:
            for content in batch.column(1):
                rows = [[getattr(r, k) for k in kinds] for r in read_archive(content.as_py())] if len(content.as_buffer()) else []
                columns = [pa.array(c, type=k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds.values())]
                yield pa.RecordBatch.from_arrays(columns, names=list(kinds))

    return read_files(spark, path).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
