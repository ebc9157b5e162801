"""Links and groups of vectors against all pairs, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tradestar.llm import vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def all_pairs(rows: list[tuple], least: float) -> list[tuple]:
    """(id, links, component, kept) of each row, from every pair of its label."""
    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v, *_ in rows]
    unit = [np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if ok else None for ok, (_, v, *_) in zip(usable, rows)]
    linked = [[] for _ in rows]
    for i, (_, _, a, *_) in enumerate(rows):
        for j in range(i):
            if usable[i] and usable[j] and a is not None and a == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least:
                linked[i].append(j)
                linked[j].append(i)
    out = []
    for i in range(len(rows)):
        reached, waiting = {i}, [i]
        while waiting:
            new = set(linked[waiting.pop()]) - reached
            reached |= new
            waiting += new
        least_id = min(rows[j][0] for j in reached)
        out.append((rows[i][0], len(linked[i]), least_id, least_id == rows[i][0]))
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Loose clusters in three labels, equal vectors, and odd ones."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 24))
    out = []
    for i in range(600):
        vector = centres[i % 12] + rng.standard_normal(24) * rng.choice([0.02, 0.2, 0.35, 3])
        out.append((1000 - i, vector.astype(np.float32).tolist(), (1, 1, 1, 2, None)[i % 5], "old"))
    out += [(2000 + i, out[0][1], 1, "old") for i in range(90)] + [out[3]]
    odd = [None, [], [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, out[0][1][:12], [1e-30] * 24, [1e30] * 24]
    return out + [(3000 + i, v, 1, "old") for i, v in enumerate(odd)]


def test_links_and_groups_equal_all_pairs(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = all_pairs(rows, 0.93)
    assert len({r[2] for r in expected}) < len(rows) - 200
    # Small blocks make crowded hashes meet block by block.
    for block in (vector_groups.BLOCK, 16):
        found = vector_groups.group_vectors(vectors, recall=1 - 1e-12, block=block)
        assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
        assert sorted(map(tuple, found.collect())) == expected


def test_usual_recall_finds_nearly_all_links_and_no_false_ones(spark, rows):
    expected = {r[0]: r[1] for r in all_pairs(rows, 0.93)}
    found = vector_groups.group_vectors(spark.createDataFrame(rows, SCHEMA), per_hash=8).collect()
    assert all(r["n_links"] <= expected[r["vec_id"]] for r in found)
    assert sum(r["n_links"] for r in found) >= 0.97 * sum(expected[r["vec_id"]] for r in found)


def test_tables_grow_slowly_and_empty_tables_work(spark, rows):
    sizes = [vector_groups.table_sizes(10**k, 0.93) for k in range(10)]
    # A million times the vectors cost less than their fourth root in tables.
    assert sizes == sorted(sizes) and sizes[9][1] < 10 ** (6 / 4) * sizes[3][1]
    assert vector_groups.group_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = spark.createDataFrame([r for r in rows if r[0] >= 3000], SCHEMA)
    assert all(r["kept"] and not r["n_links"] for r in vector_groups.group_vectors(alone.where("vec_id < 3006")).collect())
