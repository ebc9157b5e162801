"""Nearest vectors: the share of true neighbours found where a search reads few of the lists."""

from __future__ import annotations

import numpy as np
import pytest

from tradestar.llm import nearest


def clustered(n: int, size: int = 16) -> np.ndarray:
    """Vectors in groups of about 50."""
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(n // 50, size))
    return centres[rng.integers(0, len(centres), n)] + 0.3 * rng.normal(size=(n, size))


def true_neighbours(vectors: np.ndarray, queries: np.ndarray, k: int = 10) -> np.ndarray:
    far = nearest.distances(vectors[queries], vectors)
    far[np.arange(len(queries)), queries] = np.inf
    return np.argsort(far, axis=1)[:, :k]


def share_compared(vectors: np.ndarray) -> float:
    """Share of all vectors that the lists read by a search hold."""
    queries = np.arange(0, len(vectors), len(vectors) // 200)
    lists = int(nearest.LISTS_PER_ROOT * len(vectors) ** 0.5)
    graph = nearest.build_graph(vectors[:: max(1, len(vectors) // (lists * nearest.SAMPLE_PER_LIST))], lists)
    neighbours = true_neighbours(vectors, queries)
    limits = nearest.reading_limits(graph, np.repeat(vectors[queries], 10, axis=0), vectors[neighbours.ravel()])
    _, entered, _ = nearest.chosen_lists(graph, vectors, nearest.ENTER_RATIO, nearest.ENTER_MOST)
    _, read, _ = nearest.chosen_lists(graph, vectors[queries], *limits)
    return np.bincount(entered, minlength=len(graph.centroids))[read].sum() / len(queries) / len(vectors)


def test_searches_that_read_few_lists_find_the_neighbours(spark):
    vectors = clustered(12_000)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id % 50 = 0"), k=10).toPandas()
    queries = np.arange(0, len(vectors), 50)
    assert found.groupby("query_id").size().tolist() == [10] * len(queries)
    near = found.groupby("query_id")["vec_id"].agg(set)
    truth = true_neighbours(vectors, queries)
    assert np.mean([len(near[q] & set(t.tolist())) / 10 for q, t in zip(queries.tolist(), truth)]) >= 0.9
    assert found["score"].to_numpy() == pytest.approx(np.linalg.norm(vectors[found["query_id"]] - vectors[found["vec_id"]], axis=1))
    assert share_compared(vectors) < 0.05


def test_work_of_a_search_grows_slower_than_the_table():
    small, large = clustered(4_000), clustered(64_000)
    assert share_compared(large) * len(large) < 6 * share_compared(small) * len(small)


def test_walks_over_many_hubs_find_the_lists_in_range():
    vectors = clustered(20_000)
    graph = nearest.build_graph(vectors[::2], 800, hub_size=20)
    assert len(graph.hubs) == 16
    row, number, _ = graph.within(vectors[:2000], 1.1)
    far = nearest.distances(vectors[:2000], graph.centroids)
    in_range = far <= 1.1 * far.min(axis=1, keepdims=True)
    assert in_range[row, number].sum() / in_range.sum() > 0.95


def test_searches_go_on_until_their_lists_hold_enough():
    graph = nearest.build_graph(clustered(2_000), 100)
    held = np.ones(len(graph.centroids), dtype=int)
    row, _, _ = nearest.chosen_lists(graph, clustered(100), 1.0, 1, held, enough=11)
    assert np.bincount(row).tolist() == [11] * 100
