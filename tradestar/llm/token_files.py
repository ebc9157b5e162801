"""Token ids in compact binary files: frequent ids in one byte, control bytes apart from the data.

File format, all integers little-endian. A file is a series of blocks, each
followed by one line break. The first block is ``TOKV``, a count, and that many
32-bit token ids in order of falling frequency; a token's code is its place in
this list. Every other block is ``TOKB``, then the number of documents, of
codes and of data bytes (64-bit each); for each document a 64-bit id, a byte
that is 0 if the id is null, and a 64-bit length; the control bytes; the data.
A control byte holds the sizes (less one) of four codes, lowest bits first; the
data holds each code in that many bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestar.llm.binary_files import read_files, remove_own, scratch_path, write_rows
from tradestar.llm.tokenizing import ID_DTYPE, crc32, default_tokenizer, encoder, text_slices, vocabulary_size

#: Sizes in bytes of the four codes that a control byte stands for.
CODE_SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1

HEAD = struct.Struct("<4sQQQ")


def pack_codes(codes: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit codes."""
    codes = codes.astype("<u4")
    sizes = 1 + (codes > 0xFF).astype(np.uint8) + (codes > 0xFFFF) + (codes > 0xFFFFFF)
    kept = np.arange(4, dtype=np.uint8) < sizes[:, None]
    data = codes.view(np.uint8).reshape(-1, 4)[kept]
    padded = np.zeros(-(-len(codes) // 4) * 4, dtype=np.uint8)
    padded[: len(codes)] = sizes - 1
    quads = padded.reshape(-1, 4)
    return (quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6).tobytes(), data.tobytes()


def unpack_codes(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The codes of :func:`pack_codes`: their sizes by table lookup, then their bytes."""
    sizes = CODE_SIZES[control].reshape(-1)[:count]
    if int(sizes.sum(dtype=np.int64)) != len(data):
        raise ValueError("control bytes and data disagree")
    out = np.zeros((count, 4), dtype=np.uint8)
    out[np.arange(4, dtype=np.uint8) < sizes[:, None]] = data
    return out.view("<u4").reshape(-1)


def encode_block(docs: list[tuple[int | None, np.ndarray]]) -> bytes:
    """A block of documents given as (id, codes)."""
    codes = np.concatenate([c for _, c in docs])
    control, data = pack_codes(codes)
    ids = np.array([i or 0 for i, _ in docs], dtype="<i8")
    known = np.array([i is not None for i, _ in docs], dtype=np.uint8)
    lengths = np.array([len(c) for _, c in docs], dtype="<i8")
    head = HEAD.pack(b"TOKB", len(docs), len(codes), len(data))
    return b"".join([head, ids.tobytes(), known.tobytes(), lengths.tobytes(), control, data])


def decode_file(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file, as (id, token ids); raises ValueError on a damaged file."""
    if content[:4] != b"TOKV":
        raise ValueError("not a token file")
    (size,) = struct.unpack_from("<I", content, 4)
    vocabulary, at = np.frombuffer(content, ID_DTYPE, size, 8), 8 + 4 * size
    while True:
        if content[at : at + 1] != b"\n":
            raise ValueError(f"a block doesn't end at byte {at}")
        if (at := at + 1) == len(content):
            return
        kind, docs, count, n_data = HEAD.unpack_from(content, at)
        if kind != b"TOKB":
            raise ValueError(f"no block begins at byte {at}")
        parts = []
        at += HEAD.size
        for dtype, n in (("<i8", docs), ("u1", docs), ("<i8", docs), ("u1", -(-count // 4)), ("u1", n_data)):
            parts.append(np.frombuffer(content, dtype, n, at))
            at += parts[-1].nbytes
        ids, known, lengths, control, data = parts
        tokens = vocabulary[unpack_codes(control, data, count)]
        ends = np.cumsum(lengths)
        if docs and ends[-1] != count:
            raise ValueError("document lengths and codes disagree")
        for doc, there, start, end in zip(ids.tolist(), known.tolist(), (ends - lengths).tolist(), ends.tolist()):
            yield (doc if there else None), tokens[start:end]


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, stored: np.dtype, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, ids): each whole text's ids and the end id, as little-endian integers of the type ``stored``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path).encode, np.array([end_id], dtype=ID_DTYPE).tobytes()
        for whole in batches:
            for batch in text_slices(whole):
                ids = [
                    np.frombuffer(x + end, ID_DTYPE).astype(stored).tobytes()
                    for x in encode([t or b"" for t in batch.column(1).to_pylist()])
                ]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    source = docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`").cast("binary"))
    return source.mapInArrow(run, "doc_id long, ids binary")


def token_counts(ids: DataFrame, stored: np.dtype) -> list[tuple[int, int]]:
    """(token, occurrences) over all documents, most frequent first; as long as the vocabulary at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for x in batch.column(0):
                n = np.bincount(np.frombuffer(x.as_buffer(), stored), minlength=len(total))
                n[: len(total)] += total
                total = n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    counts = ids.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return sorted(((r["token"], r["n"]) for r in counts.collect()), key=lambda x: (-x[1], x[0]))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_per_file: int = 12_000_000,
    tokens_per_block: int = 500_000,
) -> None:
    """Tokenize whole texts and write them to new files under ``path``, in ascending id order.

    A null text counts as empty; each document ends with ``end_id``. Null ids
    come first; rows that repeat an id are all written.
    """
    spark = docs.sparkSession
    store = scratch_path(spark, "token-ids")
    tokenizer_path = tokenizer_path or default_tokenizer()
    # Half the bytes to store and to sort wherever the vocabulary allows.
    stored = np.dtype("<u2") if max(end_id, vocabulary_size(tokenizer_path) - 1) < 1 << 16 else ID_DTYPE
    tokenize(docs, tokenizer_path, end_id, stored, id_col, text_col).write.option("compression", "zstd").parquet(store)
    ids = spark.read.parquet(store)
    counts = token_counts(ids, stored)
    by_rank = np.array([t for t, _ in counts], dtype=ID_DTYPE)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, dtype=ID_DTYPE)
    ranks[by_rank] = np.arange(len(by_rank))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda block: pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], names=["value"])
        held, size, begun = [], 0, False
        for batch in batches:
            if batch.num_rows and not begun:
                begun = True
                yield out(b"TOKV" + struct.pack("<I", len(by_rank)) + by_rank.tobytes())
            for doc, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes = ranks[np.frombuffer(x.as_buffer(), stored)]
                held.append((doc, codes))
                size += len(codes)
                if size >= tokens_per_block:
                    yield out(encode_block(held))
                    held, size = [], 0
        if held:
            yield out(encode_block(held))

    files = max(1, -(-sum(n for _, n in counts) // tokens_per_file))
    ordered = ids.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "ids")
    write_rows(ordered.mapInArrow(blocks, "value binary"), path, "\n")
    remove_own(spark, store)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    An empty folder of files gives no rows; a damaged file fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, start = [], 0
                for doc, tokens in decode_file(content.as_py()) if len(content.as_buffer()) else ():
                    rows.append((name, doc, start, len(tokens), crc32(tokens.tobytes())))
                    start += len(tokens)
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(c, type=k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "doc_id", "own_start", "n_tokens", "ids_crc32"])

    docs = read_files(spark, path).mapInArrow(run, "file string, doc_id long, own_start long, n_tokens long, ids_crc32 long")
    docs = docs.checkpoint()
    # One row per file: files are numbered in id order.
    sizes = docs.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    before = F.sum("n").over(Window.orderBy(number)) - F.col("n")
    files = sizes.select("file", before.alias("before"))
    return docs.join(files, "file").select(
        "doc_id", (F.col("before") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32"
    )
