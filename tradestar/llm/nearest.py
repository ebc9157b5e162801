"""Approximate nearest neighbours over balanced posting lists.

Centroids come from splitting a sample in halves until each part is small, so
the lists they stand for are of similar length. Their number grows with the
square root of the table, and so does the length of a list. A vector near a boundary is
entered in every list that is almost as close as its closest. A search walks a
graph of the centroids, which every task holds in memory, and reads the lists
whose distance is within a ratio of the nearest one's. That ratio, and the most
lists to read, are measured: a few vectors are compared with the whole table,
and the limits chosen read the fewest lists of those that find the wanted share
of their neighbours. Clustered tables thus need few lists, and tables without
structure many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.session import ensure_checkpoint_dir

#: Lists per square root of the number of vectors, and vectors of the sample per list.
LISTS_PER_ROOT = 4
SAMPLE_PER_LIST = 12

#: A vector enters lists up to this many times as far as its nearest one, at most so many.
ENTER_RATIO, ENTER_MOST = 1.03, 3

#: Share of true neighbours to find, and vectors whose true neighbours are looked up to measure it.
RECALL = 0.96
TRIALS = 512

#: A search reads lists that hold at least so many vectors, so that small tables are searched whole.
LEAST_READ = 1000

#: Centroids that a hub leads to, hubs where a search begins, and hubs that each centroid leads on to.
HUB_SIZE, STARTS, EXITS = 512, 4, 4

#: Vectors of a list, and queries, that are compared in one go; longer lists are cut into blocks.
BLOCK = 4096


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to all rows of ``b``, up to rounding."""
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def balanced_parts(points: np.ndarray, most: int, seed: int = 11) -> list[np.ndarray]:
    """Row numbers of ``points`` in parts of equal size, fewer than ``2 * most`` each.

    Each part is halved across the line between two distant means.
    """
    rng, out, parts = np.random.default_rng(seed), [], [np.arange(len(points))]
    while parts:
        part = parts.pop()
        if len(part) < 2 * most:
            out.append(part)
            continue
        a, b = points[rng.choice(part, 2, replace=False)]
        for _ in range(8):
            side = part[np.argsort(points[part] @ (b - a), kind="stable")]
            near, far = side[: len(part) // 2], side[len(part) // 2 :]
            a, b = points[near].mean(axis=0), points[far].mean(axis=0)
        parts += [near, far]
    return out


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids in groups around hubs: hub ``h`` leads to centroids ``bounds[h]`` to ``bounds[h + 1]``, each centroid to its ``exits``."""

    centroids: np.ndarray
    hubs: np.ndarray
    bounds: np.ndarray
    exits: np.ndarray

    def within(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, centroid, distance) of the centroids found at most ``ratio`` times as far from a vector as its nearest.

        All vectors walk at once: from the hubs nearest to them to the
        centroids there, and from those in range on to further hubs, until
        nothing in range leads to a new one.
        """
        to_hubs, starts = distances(vectors, self.hubs), min(STARTS, len(self.hubs)) - 1
        ahead = to_hubs <= np.partition(to_hubs, starts, axis=1)[:, starts : starts + 1]
        left, reach, pairs = np.zeros_like(ahead), np.full(len(vectors), np.inf), []
        while ahead.any():
            new = []
            for hub in np.flatnonzero(ahead.any(axis=0)):
                who, first = np.flatnonzero(ahead[:, hub]), self.bounds[hub]
                far = distances(vectors[who], self.centroids[first : self.bounds[hub + 1]])
                reach[who] = np.minimum(reach[who], ratio * far.min(axis=1))
                row, number = np.nonzero(far <= reach[who, None])
                new.append((who[row], number + first, far[row, number]))
            left |= ahead
            row, number, far = (np.concatenate(column) for column in zip(*new))
            near = far <= reach[row]
            pairs.append((row[near], number[near], far[near]))
            ahead = np.zeros_like(left)
            ahead[row[near, None], self.exits[number[near]]] = True
            ahead &= ~left
        row, number, far = (np.concatenate(column) for column in zip(*pairs))
        near = far <= reach[row]
        return row[near], number[near], far[near]


def build_graph(sample: np.ndarray, lists: int, hub_size: int = HUB_SIZE) -> CentroidGraph:
    """About ``lists`` centroids of the different vectors of ``sample``, linked by hubs."""
    points = np.unique(sample, axis=0)
    centroids = np.array([points[part].mean(axis=0) for part in balanced_parts(points, max(1, len(points) // lists))])
    parts = balanced_parts(centroids, hub_size)
    hubs = np.array([centroids[part].mean(axis=0) for part in parts])
    centroids = centroids[np.concatenate(parts)]
    exits = np.argsort(distances(centroids, hubs), axis=1, kind="stable")[:, :EXITS]
    return CentroidGraph(centroids, hubs, np.cumsum([0, *map(len, parts)]), exits)


def chosen_lists(graph: CentroidGraph, vectors: np.ndarray, ratio: float, most: int, held: np.ndarray | None = None, enough: int = 0):
    """(row, list, place) of the ``most`` nearest lists within ``ratio`` for each vector, place 0 for the nearest.

    Where those lists hold fewer than ``enough`` vectors, by the numbers in
    ``held``, the nearest of all lists are taken until they do.
    """

    row, number, far = graph.within(vectors, ratio)
    order = np.lexsort((number, far, row))
    row, number = row[order], number[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, number, place = (column[place < most] for column in (row, number, place))
    if held is None:
        return row, number, place
    short = np.bincount(row, held[number], len(vectors)) < enough
    kept, out = ~short[row], []
    for i in np.flatnonzero(short):
        order = np.argsort(distances(vectors[i : i + 1], graph.centroids)[0], kind="stable")
        order = order[np.cumsum(held[order]) - held[order] < enough]
        out.append((np.full(len(order), i), order, np.arange(len(order))))
    return tuple(np.concatenate(column) for column in zip((row[kept], number[kept], place[kept]), *out))


def reading_limits(graph: CentroidGraph, trials: np.ndarray, neighbours: np.ndarray, recall: float = RECALL) -> tuple[float, int]:
    """(ratio, most lists) with which searches for ``trials`` read a list of ``recall`` of their ``neighbours``, given pair by pair.

    Of all such limits, those that read the fewest lists.
    """
    row, number, _ = chosen_lists(graph, neighbours, ENTER_RATIO, ENTER_MOST)
    far = distances(trials, graph.centroids)
    far /= np.maximum(far.min(axis=1, keepdims=True), 1e-300)
    ratio = np.full(len(trials), np.inf)
    np.minimum.at(ratio, row, far[row, number])
    far.sort(axis=1)
    place = (far < ratio[:, None]).sum(axis=1) + 1
    options, wanted = [], int(np.ceil(recall * len(trials)))
    for limit in np.unique(np.quantile(ratio, np.linspace(recall, 1, 21), method="higher")):
        within = np.sort(place[ratio <= limit])
        most = int(within[wanted - 1])
        options.append((np.minimum((far <= limit).sum(axis=1), most).mean(), float(limit) * (1 + 1e-9), most))
    return min(options)[1:]


def valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector as doubles) of the rows that take part: no nulls, all finite, not all zero."""
    source = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    usable = "vec_id is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x <> 0)"
    return source.where(usable)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False))


def _true_neighbours(rows: DataFrame, sample: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (vector, one of its ``k`` nearest in the whole table) for the first vectors of the sample.

    The k-th nearest in the sample bounds how far the others can be, so few
    rows leave the tasks that compare.
    """
    ids, points = sample.column(0).to_numpy(), _matrix(sample.column(1).combine_chunks())
    trial_ids, trials = ids[:TRIALS], points[:TRIALS]
    bound = []
    for own, vector in zip(trial_ids, trials):
        far = distances(vector[None], points[ids != own])[0]
        bound.append(np.partition(far, k - 1)[k - 1] * (1 + 1e-6) if len(far) >= k else np.inf)
    shared = rows.sparkSession.sparkContext.broadcast((trial_ids, trials, np.array(bound)[:, None]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trial_ids, trials, bound = shared.value
        for batch in batches:
            if batch.num_rows:
                far = distances(trials, _matrix(batch.column(1)))
                trial, row = np.nonzero((far <= bound) & (trial_ids[:, None] != batch.column(0).to_numpy()))
                columns = [pa.array(trial.astype(np.int32)), pa.array(far[trial, row]), *batch.take(pa.array(row)).columns]
                yield pa.RecordBatch.from_arrays(columns, names=["trial", "far", "vec_id", "vector"])

    found = rows.mapInArrow(run, "trial int, far double, vec_id long, vector array<double>")
    nearest = F.row_number().over(Window.partitionBy("trial").orderBy("far", "vec_id"))
    pairs = found.withColumn("rank", nearest).where(F.col("rank") <= k).select("trial", "vector").toArrow()
    if not pairs.num_rows:
        return trials[:0], trials[:0]
    return trials[pairs.column(0).to_numpy()], _matrix(pairs.column(1).combine_chunks())


def _lists(vectors: DataFrame, graph, ratio: float, most: int, held: np.ndarray | None = None, enough: int = 0) -> DataFrame:
    """``vectors`` with the lists they belong to or read: (vec_id, vector, list, place)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                row, number, place = chosen_lists(graph.value, _matrix(batch.column(1)), ratio, most, held, enough)
                for cut in range(0, len(row), BLOCK):
                    part = slice(cut, cut + BLOCK)
                    columns = [*batch.take(pa.array(row[part])).columns, pa.array(number[part].astype(np.int32)), pa.array(place[part].astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "list", "place"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, list int, place int")


def _compare(k: int):
    def run(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        """The k nearest of a block of vectors for each of a block of queries."""
        out: list[tuple[int, int, float]] = []
        if len(queries) and len(stored):
            stored = stored.sort_values("vec_id", kind="stable")
            ids, points = stored["vec_id"].to_numpy(), np.stack(stored["vector"].to_numpy())
            if len(np.unique(ids)) < len(ids):  # a repeated row is one candidate
                once = ~pd.DataFrame(points).assign(id=ids).duplicated().to_numpy()
                ids, points = ids[once], points[once]
            size = (points**2).sum(axis=1).max()
            for at in range(0, len(queries), 256):
                block = queries.iloc[at : at + 256]
                asked, vectors = block["vec_id"].to_numpy(), np.stack(block["vector"].to_numpy())
                # Rounded distances choose who is measured exactly; the margin covers their error.
                rough = np.where(asked[:, None] == ids, np.inf, distances(vectors, points) ** 2)
                last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                last += 1e-12 * (size + (vectors**2).sum(axis=1))
                for query, vector, near in zip(asked.tolist(), vectors, (rough <= last[:, None]) & np.isfinite(rough)):
                    close = np.flatnonzero(near)
                    far = np.sqrt(((points[close] - vector) ** 2).sum(axis=1))
                    best = np.argsort(far, kind="stable")[:k]
                    out += zip([query] * len(best), ids[close[best]].tolist(), far[best].tolist())
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query, without the query's own id.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance
    in double precision; ties go to the smaller id. Every usable vector is
    indexed. Rows whose vector is null, zero, or holds nulls or non-finite
    numbers take no part, nor do those whose length isn't the most common one.
    A row that is repeated as a whole is one candidate.
    Fewer than ``k`` candidates are all returned; an empty table gives no rows.

    The centroids are fitted on a sample that grows with the square root of
    the table: 48,000 of a million vectors, 1.5 million of a billion.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = valid_vectors(vectors, id_col, vector_col)
    asked = valid_vectors(queries, id_col, vector_col).dropDuplicates(["vec_id"])
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.col("count").desc(), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (d.where(F.size("vector") == sizes[0]["size"]) for d in (rows, asked))
    lists = int(np.ceil(LISTS_PER_ROOT * sizes[0]["count"] ** 0.5))
    share = min(1.0, SAMPLE_PER_LIST * lists / sizes[0]["count"])
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = drawn.union(rows.limit(1)).dropDuplicates(["vec_id"]).orderBy(F.xxhash64("vec_id", F.lit(1))).toArrow()
    built = build_graph(_matrix(sample.column(1).combine_chunks()), lists)
    trials, neighbours = _true_neighbours(rows, sample, k)
    ratio, most = reading_limits(built, trials, neighbours) if len(trials) else (np.inf, lists)
    graph = spark.sparkContext.broadcast(built)

    entered = _lists(rows, graph, ENTER_RATIO, ENTER_MOST).checkpoint()
    own = F.count_distinct(F.when(F.col("place") == 0, F.col("vec_id")))
    filled = entered.groupBy("list").agg(F.count(F.lit(1)).alias("n"), own.alias("own")).collect()
    held = np.zeros(len(built.centroids), dtype=np.int64)
    held[[r["list"] for r in filled]] = [r["own"] for r in filled]
    read = _lists(asked, graph, ratio, most, held, max(LEAST_READ, k + 1)).checkpoint()
    # Long lists, and lists that many queries read, are compared block by block.
    spread = spark.createDataFrame([(r["list"], -(-r["n"] // BLOCK)) for r in filled], "list int, vector_blocks long")
    crowd = read.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("query_blocks"))
    blocks = spread.join(crowd, "list").checkpoint()
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    left = read.join(blocks, "list").select("vec_id", "vector", "list", one("query_blocks").alias("q"), every("vector_blocks").alias("v"))
    right = entered.join(blocks, "list").select("vec_id", "vector", "list", every("query_blocks").alias("q"), one("vector_blocks").alias("v"))
    found = left.groupBy("list", "q", "v").cogroup(right.groupBy("list", "q", "v")).applyInPandas(_compare(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
