"""Near-duplicate documents by SimHash: fingerprints that differ in few bits belong together.

Pairs are found by a self-join of a binary trie over the distinct
fingerprints. So that Spark can deal the trie out, the 64 bits are cut into
more blocks than may differ: two close fingerprints agree in at least one
block, and within the rest the same holds again. Each fingerprint therefore
goes to one sub-trie per choice of an agreeing block and sub-block, and each
sub-trie is joined with itself on its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.llm.components import connected_components
from tradestar.llm.text_columns import add_text_columns, fold, unfold
from tradestar.session import ensure_checkpoint_dir

BITS = 64

#: Node pairs that are split at once; bounds the memory of a join.
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text: each bit as most of its shingles' XXH64 values have it; 0 without words.

    Words are separated by ASCII white space, A-Z is lower-cased, and a
    shingle counts as often as it occurs. A shorter text is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n, digest = max(1, len(words) - shingle_words + 1), xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], seed) for s, e in zip(starts[:n].tolist(), ends[-n:].tolist())]
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 4096):
        part = np.array(hashes[at : at + 4096], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def trie_links(groups: np.ndarray, prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links between fingerprints of the same group that differ in ``most`` bits or fewer.

    The sorted fingerprints are the leaves of one binary trie per group, and a
    node is a range of them. Pairs of nodes are split together bit by bit; a
    pair gains a differing bit when its halves part, and is dropped once it has
    more than ``most``. Returns links that connect all that are close, not
    every pair of a dense cluster.
    """
    order = np.lexsort((prints, groups))
    groups, prints = groups[order], prints[order]
    fresh = np.r_[True, (groups[1:] != groups[:-1]) | (prints[1:] != prints[:-1])] if len(prints) else np.zeros(0, bool)
    groups, prints = groups[fresh], prints[fresh]
    cuts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True]) if len(prints) else np.zeros(1, np.int64)
    low, high = cuts[:-1], cuts[1:]
    several = high - low > 1
    low, high = low[several], high[several]
    parent = list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links: list[tuple[int, int]] = []
    # (bit, first range, second range, differing bits so far); both ranges are equal for a node with itself.
    stack = [(BITS - 1, low, high, low, high, np.zeros(len(low), np.int64))]
    while stack:
        bit, a0, a1, b0, b1, diff = stack.pop()
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            stack += [(bit, *(x[part] for x in (a0, a1, b0, b1, diff))) for part in (slice(half), slice(half, None))]
            continue
        # Two leaves: the rest of the path is settled by their differing bits.
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[leaves], b0[leaves]
        near = (x != y) & (np.bitwise_count(prints[x] ^ prints[y]) <= most)
        for i, j in zip(x[near].tolist(), y[near].tolist()):
            if (p := root(i)) != (q := root(j)):
                parent[max(p, q)] = min(p, q)
                links.append((int(prints[i]), int(prints[j])))
        a0, a1, b0, b1, diff = (v[~leaves] for v in (a0, a1, b0, b1, diff))
        if bit < 0 or not len(a0):
            continue
        a, b = _split(prints, a0, a1, bit), _split(prints, b0, b1, bit)
        same = (a0 == b0) & (a1 == b1)
        one = diff + 1
        found = [
            np.stack([np.r_[a0, a, a0, a[~same]], np.r_[a, a1, a, a1[~same]], np.r_[b0, b, b, b0[~same]], np.r_[b, b1, b1, b[~same]], np.r_[diff, diff, one, one[~same]]])
        ]
        a0, a1, b0, b1, diff = np.concatenate(found, axis=1)
        alive = (a1 > a0) & (b1 > b0) & (diff <= most)
        if alive.any():
            stack.append((bit - 1, *(v[alive] for v in (a0, a1, b0, b1, diff))))
    return links


def _split(prints: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the given bit turns to 1 in each sorted range whose higher bits agree; by bisection."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        mid = (low + high) // 2
        one = (prints[np.minimum(mid, len(prints) - 1)] >> np.uint64(bit) & np.uint64(1)).astype(bool)
        high = np.where(open_ & one, mid, high)
        low = np.where(open_ & ~one, mid + 1, low)
    return low


def _cut(bits: Sequence[int], parts: int) -> list[list[int]]:
    return [x.tolist() for x in np.array_split(np.array(bits), parts)]


def sub_tries(most: int) -> list[list[int]]:
    """Choices of bits on which close fingerprints may agree: a block, then a part of the remaining bits."""
    choices = []
    for block in _cut(range(BITS), most + 1):
        rest = [b for b in range(BITS) if b not in block]
        choices += [block + part for part in _cut(rest, most + 1)]
    return choices


def close_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``fingerprint``, long) within ``most`` bits."""
    choices = sub_tries(most)
    masks = np.array([_signed(sum(1 << b for b in bits)) for bits in choices], dtype=np.int64).view(np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, mask in enumerate(masks):
                kept = (own & mask).view(np.int64)
                columns = [pa.array(np.full(len(own), k, np.int32)), pa.array(kept), batch.column(0)]
                yield pa.RecordBatch.from_arrays(columns, names=["choice", "kept", "fingerprint"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(rows: pa.Table) -> pa.RecordBatch:
            choice, kept, own = (rows.column(i).to_numpy() for i in range(3))
            fresh = np.r_[True, (choice[1:] != choice[:-1]) | (kept[1:] != kept[:-1])]
            links = trie_links(np.cumsum(fresh), own.view(np.uint64), most)
            sides = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(sides[:, 0]), pa.array(sides[:, 1])], names=["a", "b"])

        # Rows come sorted by group; a batch is joined up to the start of its last group.
        for batch in batches:
            if not batch.num_rows:
                continue
            choice, kept = (batch.column(i).to_numpy() for i in range(2))
            cut = int(np.flatnonzero((choice != choice[-1]) | (kept != kept[-1])).max(initial=-1)) + 1
            if cut:
                yield found(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and (held[-1].column(1)[-1] != batch.column(1)[0] or held[-1].column(0)[-1] != batch.column(0)[0]):
                yield found(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield found(pa.Table.from_batches(held))

    dealt = prints.select("fingerprint").mapInArrow(deal, "choice int, kept long, fingerprint long")
    return dealt.repartition("choice", "kept").sortWithinPartitions("choice", "kept").mapInArrow(join, "a long, b long")


def fingerprints(docs: DataFrame, shingle_words: int, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint`` (the 64 bits as a signed long) in place of the text."""
    return add_text_columns(
        docs, text_col, "fingerprint long",
        lambda: lambda texts: {"fingerprint": [_signed(fingerprint(t, shingle_words)) for t in texts]}, keep_text=False,
    )


def _grouped(docs: DataFrame, shingle_words: int, most_bits: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, row_key, fingerprint, root, component_id) of each row; ``root`` is the group's own fingerprint."""
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), _row_key(id_col, text_col).alias("row_key"), F.col(f"`{text_col}`").alias("text")
    )
    marked = fingerprints(source, shingle_words).checkpoint()
    # Exact copies meet here, before any pair is looked for.
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(close_fingerprints(distinct, most_bits)).checkpoint()
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").drop("least"), "fingerprint")


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart whose ids are null or repeated."""
    return F.xxhash64(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`"))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, most_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group. A null text counts as empty; all texts without words
    have fingerprint zero and are linked like any other. A null id is kept and
    never names a group unless the group has no other. Repeated rows stay.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _grouped(docs, shingle_words, most_bits, id_col, text_col).select("doc_id", digits, "component_id")


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = 3, most_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without near copies: one row of each group stays, the one with the smallest id.

    A row with a null id stays only if its group has no other id. Rows that
    share an id but not a group are judged apart.
    """
    groups = _grouped(docs, shingle_words, most_bits, id_col, text_col)
    first = groups.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first"))
    kept = first.select(F.coalesce("first.doc_id", F.lit(0)).alias("id"), F.col("first.row_key").alias("key"))
    folded = fold(docs, text_col)
    own = F.col("row").getField(id_col).cast("long")
    keyed = folded.select("row", "text", F.coalesce(own, F.lit(0)).alias("id"), F.xxhash64(own, F.col("text")).alias("key"))
    return unfold(keyed.join(kept, ["id", "key"], "left_semi").dropDuplicates(["id", "key"]), docs, text_col)
