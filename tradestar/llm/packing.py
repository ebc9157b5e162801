"""Pack tokenized documents into fixed-length training sequences with minimum bin slack.

A sequence is filled by taking the longest piece left and then, by subset-sum
over the lengths still available, the combination that fills the rest best.
Only the number of pieces of each length matters for that, so the plan is made
from a histogram of at most ``capacity`` lengths, however many documents there
are: a combination is repeated for as long as its lengths last. Spark then
numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.llm.tokenizing import ID_DTYPE, crc32, default_tokenizer, encoder, text_slices
from tradestar.session import ensure_checkpoint_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize each document, add the end id, and cut what is longer than a sequence.

    One row per piece. All pieces of a cut document are full but the first,
    which holds what is left over. A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        end = np.array([end_id], dtype=ID_DTYPE).tobytes()
        for whole in batches:
            for batch in text_slices(whole):
                rows = []
                texts = [t or b"" for t in batch.column(1).to_pylist()]
                for doc, ids in zip(batch.column(0).to_pylist(), encode(texts)):
                    ids += end
                    n, start, piece = len(ids) // 4, 0, 0
                    stop = (n - 1) % capacity + 1
                    while start < n:
                        rows.append((doc, piece, start, stop - start, crc32(ids[4 * start : 4 * stop])))
                        start, stop, piece = stop, stop + capacity, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(c, type=k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`").cast("binary"))
    return source.mapInArrow(run, PIECES)


def fullest_combination(counts: dict[int, int], space: int) -> dict[int, int]:
    """Lengths, with how often each is used, whose sum comes closest to ``space`` without exceeding it.

    The reachable sums are the bits of one integer, extended length by length
    from the longest; a perfect fill ends the search at once, which keeps the
    short lengths for the gaps that only they can close.
    """
    reach, steps, wanted = 1, [], 1 << space
    within = (1 << (space + 1)) - 1
    for length in sorted((n for n in counts if n <= space), reverse=True):
        left, copies = min(counts[length], space // length), 1
        while left and not reach & wanted:
            take = min(copies, left)
            steps.append((reach, length, take))
            reach |= (reach << (length * take)) & within
            left, copies = left - take, copies * 2
        if reach & wanted:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Where the pieces of each length go.

    Per length, rows of (first rank, first sequence, repeats, offset): the
    pieces from that rank on fill the same place in ``repeats`` sequences.
    """
    counts = {n: c for n, c in histogram.items() if c > 0}
    used, places, sequence = dict.fromkeys(counts, 0), {n: [] for n in counts}, 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest_combination({n: c for n, c in counts.items() if c}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(counts[n] // times for n, times in chosen.items())
        offset = 0
        for n, times in chosen.items():
            for _ in range(times):
                places[n].append((used[n], sequence, repeats, offset))
                used[n], offset = used[n] + repeats, offset + n
            counts[n] -= repeats * times
            if not counts[n]:
                del counts[n]
        sequence += repeats
    return {n: np.array(rows, dtype=np.int64) for n, rows in places.items()}


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into as few sequences of at most ``capacity`` tokens as minimum bin slack finds.

    Returns one row per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id, offset. A null or empty text is a
    document of its end id alone; repeated rows are packed once each; an
    empty table gives no rows. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = cut_documents(docs, tokenizer_path or default_tokenizer(), capacity, end_id, id_col, text_col).checkpoint()
    # A length that a large share of all pieces has is numbered in many parts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)).cast("int"))
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan_sequences(histogram, capacity)

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    first = sizes.select("length", "part", before.alias("first"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("own", own).join(first, ["length", "part"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("own") - 1).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for n in np.unique(length).tolist():
                rows, plan = np.flatnonzero(length == n), places[n]
                at = plan[np.searchsorted(plan[:, 0], rank[rows], side="right") - 1]
                sequence[rows], offset[rows] = at[:, 1] + rank[rows] - at[:, 0], at[:, 3]
            columns = [*batch.columns[:5], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, PIECES + ", sequence_id long, offset long")
