"""Near-duplicate vectors within a group: links by cosine, and what the links connect.

Vectors are hashed by the signs of their products with random directions: the
smaller the angle between two, the likelier all signs agree. Several tables of
such hashes, each with directions of its own, bring a close pair together in at
least one of them. There its cosine is computed from the vectors themselves.

Equal vectors are hashed once. Pairs are counted where they are found, never
written out: a pair counts in the first table that brings it together, which
both vectors' hashes tell. A hash that very many vectors share is dealt out in
blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradestar.llm.components import connected_components
from tradestar.session import ensure_checkpoint_dir

#: Share of the pairs right at the threshold that some table brings together; closer pairs are missed more rarely still.
RECALL = 0.995

#: Vectors of the largest group that share a hash on average, and the most that meet in one task from either side.
PER_HASH = 512
BLOCK = 1024


def table_sizes(largest_group: int, least_cosine: float, recall: float = RECALL, per_hash: int = PER_HASH) -> tuple[int, int]:
    """(signs per hash, tables) for a largest group of that many vectors.

    Signs grow with the logarithm of the group, so the vectors per hash stay
    as they are; tables grow as the recall then asks for.
    """
    signs = min(62, max(4, math.ceil(math.log2(max(1, largest_group) / per_hash))))
    together = (1 - math.acos(least_cosine) / math.pi) ** signs
    return signs, max(1, math.ceil(math.log(1 - recall) / math.log(1 - together))) if together < 1 else 1


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision at length 1."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def sign_hashes(unit: np.ndarray, signs: int, tables: int, seed: int = 42) -> np.ndarray:
    """One hash per vector and table; depends on the vector and the seed alone."""
    directions = np.random.default_rng([seed, unit.shape[1]]).standard_normal((unit.shape[1], signs * tables))
    positive = (unit @ directions > 0).reshape(len(unit), tables, signs)
    return positive @ (1 << np.arange(signs, dtype=np.int64))


def near_in_block(unit: np.ndarray, hashes: np.ndarray, table: int, second: np.ndarray | None, least_cosine: float) -> np.ndarray:
    """Which pairs are close and met in no earlier table; with ``second``, only pairs of one from either side."""
    near = unit @ unit.T >= least_cosine
    np.fill_diagonal(near, False)
    if second is not None:
        near &= second[:, None] != second[None, :]
    for earlier in range(table):
        near &= hashes[:, earlier, None] != hashes[None, :, earlier]
    return near


def spanning_links(near: np.ndarray) -> np.ndarray:
    """For each row the one it hangs on, so that all that ``near`` connects stays connected; the first hangs on itself."""
    parent, waiting = np.arange(len(near)), np.ones(len(near), bool)
    for start in range(len(near)):
        if not waiting[start]:
            continue
        waiting[start], reached = False, [start]
        while reached:
            at = reached.pop()
            new = np.flatnonzero(near[at] & waiting)
            waiting[new], parent[new] = False, at
            reached += new.tolist()
    return parent


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(node, part, dims, vector, least, copies) of each different vector that can be compared."""
    usable = vectors.where(
        "part is not null and size(vector) > 0 and exists(vector, x -> x <> 0) "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    alike = usable.groupBy("part", "vector").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    # The checkpoint fixes the numbers.
    return alike.select(F.monotonically_increasing_id().alias("node"), F.size("vector").alias("dims"), "*").checkpoint()


def _hashed(distinct: DataFrame, signs: int, tables: int) -> DataFrame:
    """Each vector with its hashes, one per table."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in set(batch.column("dims").to_pylist()):
                rows = batch.filter(pa.compute.equal(batch.column("dims"), dims))
                unit = unit_rows(rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims))
                hashes = sign_hashes(unit, signs, tables)
                column = pa.ListArray.from_arrays(np.arange(0, hashes.size + 1, tables, dtype=np.int32), hashes.ravel())
                yield pa.RecordBatch.from_arrays([*rows.columns, column], names=[*rows.schema.names, "hashes"])

    source = distinct.select("node", "part", "dims", "copies", "vector")
    return source.mapInArrow(add, T.StructType([*source.schema.fields, T.StructField("hashes", T.ArrayType(T.LongType()))]))


def _found_links(hashed: DataFrame, least_cosine: float, block: int) -> DataFrame:
    """(node, parent, links): what each vector hangs on and how many vectors a table links it to."""
    key = ["part", "dims", "table", "hash"]
    placed = hashed.select("node", "part", "dims", F.posexplode("hashes").alias("table", "hash"))
    crowded = placed.groupBy(*key).count().where(F.col("count") > block)
    crowded = crowded.select(*key, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    # Numbers of blocks go to the vectors before these are repeated per table, so each repeat is shuffled once, by hash and blocks.
    split = placed.join(crowded, key).groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("table", "blocks"))).alias("split"))
    rows = hashed.join(split, "node", "left").select("*", F.posexplode("hashes").alias("table", "hash"))
    rows = rows.withColumn("blocks", F.coalesce(F.try_element_at("split", "table"), F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    meets = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    meets = meets.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def link(rows: pa.Table) -> pa.Table:
        column = lambda name: rows.column(name).combine_chunks()
        node, copies, dims = column("node").to_numpy(), column("copies").to_numpy(), rows.column("dims")[0].as_py()
        if len(node) > 1:
            unit = unit_rows(column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims))
            hashes = column("hashes").flatten().to_numpy().reshape(len(node), -1)
            second = column("own").to_numpy() if rows.column("low")[0] != rows.column("high")[0] else None
            near = near_in_block(unit, hashes, rows.column("table")[0].as_py(), second, least_cosine)
            linked = np.flatnonzero(near.any(axis=1))
            found = node[linked], node[spanning_links(near)[linked]], (near[linked] @ copies)
        else:
            found = (np.zeros(0, np.int64),) * 3
        return pa.table(dict(zip(("node", "parent", "links"), found)))

    dealt = meets.select(*key, "low", "high", "own", "node", "copies", "hashes", "vector")
    return dealt.groupBy(*key, "low", "high").applyInArrow(link, "node long, parent long, links long")


def group_vectors(
    vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", part_col: str = "label",
    recall: float = RECALL, per_hash: int = PER_HASH, block: int = BLOCK,
) -> DataFrame:
    """Link vectors of the same ``part_col`` whose cosine is ``least_cosine`` or more, and group what links connect.

    Returns one row per row: the id, n_links (other rows linked directly),
    component_id (the smallest id that links lead to, its own included) and
    kept (whether that is its own). Equal vectors are linked; repeated rows
    count as rows of their own. A vector that is null, empty, zero or holds a
    null or non-finite component, or whose part is null, is linked to nothing;
    so are vectors of different lengths. Every link is exact; of the pairs right
    at the threshold a share of ``recall`` is found on average.
    """
    if not 0 < least_cosine <= 1:
        raise ValueError("least_cosine lies above 0 and is at most 1")
    ensure_checkpoint_dir(vectors.sparkSession)
    names = {id_col: "id", part_col: "part", vector_col: "vector"}
    source = vectors.select(*[F.col(f"`{old}`").alias(new) for old, new in names.items()])
    distinct = _distinct_vectors(source)
    largest = distinct.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    hashed = _hashed(distinct, *table_sizes(largest, least_cosine, recall, per_hash)).checkpoint()
    found = _found_links(hashed, least_cosine, block).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("node <> parent").select(F.col("node").alias("a"), F.col("parent").alias("b")))
    grouped = distinct.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    grouped = grouped.join(smallest, "root").select(
        "part", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    told = source.join(grouped, ["part", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return told.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"),
    )
