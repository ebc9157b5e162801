"""Score documents by how much better a target language model predicts them than a background model.

Both are bigram models over all words of the corpus, with exact counts. Counts
come from all documents but the one that is scored, so a target document gets no
credit for being there; the background's are scaled to the size of the
target's, so that neither model is smoother than the other. A score is the
mean loss per word under the target model less that under the background
model: the lower, the more a document reads like the target.

Documents are scored in chunks. A chunk sends each of its different words and
word pairs once, with its own counts, to the block that adds them up, and gets
the corpus's counts back. So no model is ever held in one place, and a word
that all documents share costs no more than one entry per chunk.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.llm.binary_files import scratch_path

#: Words after which a chunk ends; a longer text is a chunk of its own.
CHUNK_WORDS = 1_000_000

#: Counts are added up in at least this many blocks, and in more when a block would serve over BLOCK_WORDS words.
LEAST_BLOCKS = 256
BLOCK_WORDS = 2_000_000

#: Weight of the single-word estimate within the estimate for a pair.
BACKOFF = 1000.0

CHUNK = "doc_ids array<long>, sizes array<long>, vocabulary binary, ids binary"
COUNTS = "chunk long, block long, target binary, everything binary, chosen binary"
SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed; all lowest bytes come first, so that small numbers take little room."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def number_words(docs: DataFrame) -> DataFrame:
    """Chunks of the texts in (doc_id, text): lower-case words between ASCII white space, numbered within the chunk.

    Number 0 is the empty word, which stands before each text's first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {b"": 0}
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        held = 0

        def out() -> pa.RecordBatch:
            columns = [pa.array([doc_ids], pa.list_(pa.int64())), pa.array([list(map(len, texts))], pa.list_(pa.int64()))]
            columns += [pa.array([x], pa.binary()) for x in (zlib.compress(b"\n".join(numbers), 1), pack(np.concatenate(texts)))]
            return pa.RecordBatch.from_arrays(columns, names=["doc_ids", "sizes", "vocabulary", "ids"])

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                words = (text.as_py() or b"").lower().split()
                if texts and held + len(words) > CHUNK_WORDS:
                    yield out()
                    numbers, doc_ids, texts, held = {b"": 0}, [], [], 0
                doc_ids.append(doc_id.as_py())
                texts.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], "<u4"))
                held += len(words)
        if texts:
            yield out()

    # The ids outlive a repeated task, as chunks are stored before they are used.
    return docs.mapInArrow(run, CHUNK).withColumn("chunk", F.monotonically_increasing_id())


class Entries(NamedTuple):
    """A chunk's different words, then its different pairs, and where its texts use them."""

    words: list[bytes]
    ids: np.ndarray  # of each word of the texts
    before: np.ndarray  # the id of the word before it
    pairs: np.ndarray  # different pairs, as before * len(words) + id
    pair: np.ndarray  # each word's place among them
    order: np.ndarray  # of all entries by block
    ends: np.ndarray  # of each block within that order


def entries(vocabulary: bytes, ids: bytes, sizes: np.ndarray, blocks: int) -> Entries:
    words = zlib.decompress(vocabulary).split(b"\n")
    numbers = unpack(ids)
    before = np.r_[0, numbers][:-1]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    pairs, pair = np.unique(before * len(words) + numbers, return_inverse=True)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    mixed = hashes[pairs // len(words)] * np.uint64(0x9E3779B97F4A7C15) + hashes[pairs % len(words)] * np.uint64(0xC2B2AE3D27D4EB4F)
    block = np.r_[hashes, mixed >> np.uint64(32)] % np.uint64(blocks)
    order = np.argsort(block, kind="stable")
    return Entries(words, numbers, before, pairs, pair, order, np.cumsum(np.bincount(block.astype(np.int64), minlength=blocks)))


def count_entries(chunks: DataFrame, blocks: int) -> DataFrame:
    """Each chunk's own counts of its words and pairs, among the texts at the places ``targets`` and among all, one row per block.

    The first row also tells which of the chunk's texts are in the target.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, sizes, vocabulary, ids, targets in zip(*batch.columns):
                lengths = sizes.values.to_numpy()
                e = entries(vocabulary.as_py(), ids.as_py(), lengths, blocks)
                in_target = np.zeros(len(lengths), bool)
                in_target[targets.as_py() or []] = True
                chosen = np.repeat(in_target, lengths)
                counts = []
                for used in (chosen, slice(None)):
                    single = np.bincount(e.ids[used], minlength=len(e.words))
                    single[0] = np.count_nonzero(e.before[used] == 0)
                    counts.append(np.r_[single, np.bincount(e.pair[used], minlength=len(e.pairs))][e.order])
                words = pa.array(e.words, pa.binary())
                first, second = (words.take(pa.array(x)) for x in (e.pairs // len(e.words), e.pairs % len(e.words)))
                keys = pa.concat_arrays([words, pc.binary_join_element_wise(first, second, b" ")]).take(pa.array(e.order))
                sent = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(np.r_[0, e.ends], e.ends)) if a < b]
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, e.ends], pa.int32()), keys), b"\n")
                columns = [pa.array([chunk.as_py()] * len(sent), pa.int64()), pa.array([i for i, _ in sent], pa.int64())]
                columns += [pa.array([pack(c[part]) for _, part in sent], pa.binary()) for c in counts]
                flags = np.packbits(in_target).tobytes()
                columns.append(pa.array([flags] + [b""] * (len(sent) - 1), pa.binary()))
                columns.append(pa.array([zlib.compress(texts[i].as_buffer(), 1) for i, _ in sent], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "block", "target", "everything", "chosen", "keys"])

    return chunks.select("chunk", "sizes", "vocabulary", "ids", "targets").mapInArrow(run, f"{COUNTS}, keys binary")


def add_up(table: pa.Table) -> pa.Table:
    """The corpus's counts of a block's words and pairs, laid out as each chunk sent them.

    The first row also has how many different words the block holds, and how
    often they occur in the target and in all texts.
    """
    keys = pc.split_pattern(pa.array([zlib.decompress(k) for k in table["keys"].to_pylist()], pa.binary()), b"\n")
    coded = keys.flatten().dictionary_encode()
    codes = np.split(coded.indices.to_numpy(), np.cumsum(pc.list_value_length(keys).to_numpy())[:-1])
    # A pair has a space in it; the empty word only marks where texts start.
    word = pc.and_(pc.invert(pc.match_substring(coded.dictionary, b" ")), pc.not_equal(coded.dictionary, b"")).to_numpy(zero_copy_only=False)
    columns, totals = [table["chunk"], table["block"]], [int(word.sum())]
    for name in ("target", "everything"):
        sums = np.zeros(len(word), np.int64)
        for places, counts in zip(codes, table[name].to_pylist()):
            sums[places] += unpack(counts)  # a chunk names each entry once
        columns.append(pa.array([pack(sums[places]) for places in codes], pa.binary()))
        totals.append(int(sums[word].sum()))
    columns += [table["chosen"], *(pa.array([x] + [0] * (len(table) - 1), pa.int64()) for x in totals)]
    return pa.table(columns, names=["chunk", "block", "target", "everything", "chosen", "words", "target_size", "size"])


def own_counts(text: np.ndarray, *numbers: np.ndarray) -> list[np.ndarray]:
    """How often each number of the first array occurs in its own text; for the others, how often the first array has it there."""
    width = int(max(n.max(initial=0) for n in numbers)) + 1
    keys, inverse, counts = np.unique(text * width + numbers[0], return_inverse=True, return_counts=True)
    return [counts[inverse], *(counts[np.minimum(np.searchsorted(keys, text * width + n), len(keys) - 1)] for n in numbers[1:])]


def score_documents(
    docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", backoff: float = BACKOFF
) -> DataFrame:
    """Cross-entropy difference of every document; ``target_ids`` has the ids of the target's documents.

    Returns doc_id, n_words, target_loss, background_loss and score (means per
    word, lower: more like the target). A null, empty or blank text scores 0
    with losses of 0; repeated rows score alike; without target documents the
    target model knows nothing and all words are equally likely under it.
    """
    spark = docs.sparkSession
    store, targets, sums = (scratch_path(spark, f"word-{x}") for x in ("chunks", "targets", "counts"))
    number_words(docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("text"))).write.parquet(store)
    chunks = spark.read.parquet(store)
    n_words = chunks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, n_words // BLOCK_WORDS)

    wanted = target_ids.select(F.col(target_ids.columns[0]).cast("long").alias("doc_id"))
    marked = chunks.select("chunk", F.posexplode("doc_ids").alias("place", "doc_id")).join(wanted, "doc_id", "left_semi")
    # Places within the chunk take a byte or two, and their size is known once stored: the chunks stay where they are
    # unless the targets are very many.
    marked.groupBy("chunk").agg(F.array_sort(F.collect_set("place")).alias("targets")).write.parquet(targets)
    marked = chunks.join(spark.read.parquet(targets), "chunk", "left")
    added = count_entries(marked, blocks).groupBy("block").applyInArrow(add_up, f"{COUNTS}, words long, target_size long, size long")
    added.write.parquet(sums)
    counts = spark.read.parquet(sums)
    different, target_size, size = (x or 0 for x in counts.agg(F.sum("words"), F.sum("target_size"), F.sum("size")).first())
    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        row = chunk.combine_chunks()
        doc_ids, sizes = (row[c].chunk(0).flatten() for c in ("doc_ids", "sizes"))
        lengths = sizes.to_numpy()
        e = entries(row["vocabulary"][0].as_py(), row["ids"][0].as_py(), lengths, blocks)
        found = found.sort_by("block")
        text = np.repeat(np.arange(len(lengths)), lengths)
        flags = np.frombuffer(b"".join(found["chosen"].to_pylist()), np.uint8)
        in_target = np.unpackbits(flags, count=len(lengths)).astype(np.int64)
        own, own_before = own_counts(text, e.ids, e.before) if len(text) else (text, text)
        own_before = np.where(e.before == 0, 1, own_before)
        (own_pair,) = own_counts(text, e.pair) if len(text) else (text,)
        # Matched models: the background counts as many words as the target. Neither counts the text itself.
        sizes_left = target_size - in_target * lengths
        means = []
        for name, counted, scale in (("target", in_target, np.ones(len(lengths))), ("everything", 1, sizes_left / np.maximum(1, size - lengths))):
            n = np.empty(len(e.order))
            n[e.order] = np.concatenate([unpack(x) for x in found[name].to_pylist()])
            counted, scale = np.broadcast_to(counted, len(lengths))[text], scale[text]
            left = lambda total, mine: (total - counted * mine) * scale
            single = (left(n[e.ids], own) + 1) / (sizes_left[text] + different)
            losses = -np.log((left(n[len(e.words) + e.pair], own_pair) + backoff * single) / (left(n[e.before], own_before) + backoff))
            means.append(np.bincount(text, losses, minlength=len(lengths)) / np.maximum(1, lengths))
        a, b = means
        return pa.table([doc_ids, sizes, *map(pa.array, (a, b, a - b))], names=["doc_id", "n_words", "target_loss", "background_loss", "score"])

    asked = counts.select("chunk", "block", "target", "everything", "chosen").groupBy("chunk")
    return chunks.select("chunk", "doc_ids", "sizes", "vocabulary", "ids").groupBy("chunk").cogroup(asked).applyInArrow(score, SCORES)
