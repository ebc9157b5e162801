"""Runs of repeated words against a search of every period, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tradestar.llm import repeats


def lyndon_by_definition(ranks: list[int]) -> list[int]:
    out = [0] * len(ranks)
    for i in (i for i, r in enumerate(ranks) if r):
        end = i + 1
        while ranks[end] and ranks[end:] > ranks[i:]:
            end += 1
        out[i] = end - i
    return out


def runs_of_every_period(words: list, least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            part = words[start : start + length]
            smallest = all(part[q:] != part[:-q] for q in range(1, period))
            if i > start and length >= max(least_length, least_periods * period) and smallest:
                found.append((start, length, period))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[int]:
    """Few different words, often with a periodic end."""
    words = [rng.randint(1, rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 40))]
    if words and rng.random() < 0.5:
        start = rng.randrange(len(words))
        period = rng.randint(1, len(words) - start)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_lyndon_words_and_runs_equal_their_definitions():
    rng = random.Random(3)
    for _ in range(400):
        words = made_up_words(rng)
        ranks = [0, *words, 0]
        assert repeats.lyndon_lengths(np.array(ranks)).tolist() == lyndon_by_definition(ranks)
        for least in ((6, 4), (2, 2), (3, 3)):
            found = repeats.runs_of_texts([[b"x"], [b"%d" % w for w in words], []], *least)
            assert [tuple(r[1:]) for r in found.tolist()] == runs_of_every_period(words, *least)
            assert set(found[:, 0]) <= {1}


def test_collapsed_texts_tell_each_run_once(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{w}" for w in made_up_words(rng)) for _ in range(60)]
    texts += [None, "", " \n\t ", "one", "é　é " * 7, "no no no no no no", "a b " * 30000, " x  y\nz "]
    rows = [(i % 60, t, "kept", 7) for i, t in enumerate(texts)] + [(0, texts[0], "kept", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long").repartition(3)
    found = repeats.collapse_runs(docs)
    assert set(found.columns) == {"doc_id", "source", "n_words", "runs", "collapsed"}

    def expected(text: str | None) -> tuple:
        words = (text or "").encode().split()
        runs = [(0, 60000, 2)] if len(words) == 60000 else runs_of_every_period(words, 6, 4)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        return len(words), tuple(runs), b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()

    got = Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in found.collect())
    assert got == Counter((i, *expected(t)) for i, t, _, _ in rows)
    assert repeats.collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeats.collapse_runs(docs, least_periods=1)
