"""Stretches of a text that repeat a few words over and over, and the text with each such stretch told once.

A run is a stretch with a smallest period that no neighbouring word extends.
Every run holds a Lyndon word of its period's length under one of two orders of
the words, the second being the first reversed, and that Lyndon word is the
longest one at its position. So the longest Lyndon words at all positions,
under both orders, name every run there can be; each is then stretched to both
sides as far as the words keep repeating.

The longest Lyndon words come from the first phase of a suffix sorter that
groups suffixes from the largest group down: when a group's turn comes, its
members share exactly their longest Lyndon word.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradestar.llm.text_columns import add_text_columns

RUN_TYPE = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    Rank 0 ends a stretch and is smaller than every word; ``ranks`` starts with
    one. Suffixes wait in groups by their first word. The largest group is
    settled first: each member is joined to the nearest waiting position before
    it, whose Lyndon word grows by all members joined to it, and which so moves
    to a new group just above its old one.
    """
    values = ranks.tolist()
    lengths = [0] * len(values)
    starts = np.argsort(ranks, kind="stable")
    cuts = np.flatnonzero(np.diff(ranks[starts])) + 1
    members = [part.tolist() for part in np.split(starts, cuts)]
    group = [0] * len(values)
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    size = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    before = list(range(len(values)))  # leads to the nearest position that still waits
    g = len(members) - 1
    while g > 0:
        own, length = [i for i in members[g] if group[i] == g], size[g]
        for i in own:
            before[i] = i - 1
            lengths[i] = length
        joined: dict[int, int] = {}
        for i in own:
            j = i
            while before[j] != j:
                before[j] = before[before[j]]
                j = before[j]
            if values[j]:
                joined[j] = joined.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in joined.items():
            moved.setdefault((-times, group[j]), []).append(j)
        # More members make a larger suffix, so the groups with most of them are put in first, on top.
        for times, old in sorted(moved):
            new = len(members)
            members.append(moved[times, old])
            for j in members[new]:
                group[j] = new
            size.append(size[old] - times * length)
            below.append(old)
            above.append(above[old])
            below[above[old]], above[old] = new, new
        g = below[g]
    return np.array(lengths, dtype=np.int64)


class CommonWords:
    """How many words two positions have in common, ahead and behind; exact.

    Stretches of 1, 2, 4, ... words are numbered so that equal ones share a
    number, up to the length at which none occurs twice.
    """

    def __init__(self, ranks: np.ndarray) -> None:
        self.levels = [np.asarray(ranks, dtype=np.int32)]
        while (width := 1 << len(self.levels)) <= len(ranks):
            last = self.levels[-1].astype(np.int64)
            pairs = last[: len(last) - width // 2] * (int(last.max()) + 1) + last[width // 2 :]
            different, numbers = np.unique(pairs, return_inverse=True)
            if len(different) == len(pairs):
                break
            self.levels.append(numbers.astype(np.int32))

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, where a < b."""
        found = np.zeros(len(a), np.int64)
        for k, level in reversed(list(enumerate(self.levels))):
            there = b + found < len(level)
            x, y = np.where(there, a + found, 0), np.where(there, b + found, 0)
            found += np.where(there & (level[x] == level[y]), 1 << k, 0)
        return found

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words that end just before ``a`` and ``b``, where a < b."""
        found = np.zeros(len(a), np.int64)
        for k, level in reversed(list(enumerate(self.levels))):
            x, y = a - found - (1 << k), b - found - (1 << k)
            there = x >= 0
            same = level[np.where(there, x, 0)] == level[np.where(there, y, 0)]
            found += np.where(there & same, 1 << k, 0)
        return found


def find_runs(ranks: np.ndarray, least_length: int, least_periods: int) -> np.ndarray:
    """All runs as rows (start, length, period), by start and then period.

    ``ranks`` has a positive number per different word, and 0 before, between
    and after texts. A run has ``least_length`` words and ``least_periods``
    (2 or more) times its period at least.
    """
    ranks = np.asarray(ranks, dtype=np.int64)
    common, found = CommonWords(ranks), []
    for order in (ranks, np.where(ranks > 0, ranks.max(initial=0) + 1 - ranks, 0)):
        length = lyndon_lengths(order)
        at = np.flatnonzero(ranks)
        # The first Lyndon word of a run is followed by its own first word again.
        at = at[ranks[at] == ranks[at + length[at]]]
        period = length[at]
        start = at - common.behind(at, at + period)
        end = at + period + common.ahead(at, at + period)
        found.append(np.stack([start, end - start, period], axis=1))
    runs = np.concatenate(found)
    runs = runs[(runs[:, 1] >= least_length) & (runs[:, 1] >= least_periods * runs[:, 2])]
    runs = np.unique(runs, axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeating_parts(words: np.ndarray, text: np.ndarray, least_length: int, least_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that a run can hold, and a number for the unbroken part that each lies in.

    A run has each of its words once per period, so a word that occurs more
    rarely within its part ends the part there; this is repeated until it
    changes nothing. No run is lost, and ordinary prose all but vanishes.
    """
    at, part = np.arange(len(words)), text
    while len(at):
        key = part * (int(words.max()) + 1) + words[at]
        _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
        keep = (counts[inverse] >= least_periods) & (np.bincount(part)[part] >= least_length)
        if keep.all():
            break
        at, part = at[keep], part[keep]
        part = np.cumsum(np.r_[False, (np.diff(at) > 1) | (np.diff(part) > 0)][: len(at)])
    return at, part


def runs_of_texts(texts: list[list[bytes]], least_length: int, least_periods: int) -> np.ndarray:
    """The runs of several texts, given as words: rows (text, start, length, period)."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    known: dict[bytes, int] = {}
    words = np.fromiter((known.setdefault(w, len(known)) for w in chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    at, part = repeating_parts(words, text, least_length, least_periods)
    if not len(at):
        return np.zeros((0, 4), np.int64)
    place = np.arange(len(at)) + part + 1  # one mark before every part
    ranks = np.zeros(place[-1] + 2, np.int64)
    ranks[place] = np.unique(words[at], return_inverse=True)[1] + 1
    runs = find_runs(ranks, least_length, least_periods)
    origin = np.zeros(len(ranks), np.int64)
    origin[place] = at
    start = origin[runs[:, 0]]
    first = np.cumsum(sizes) - sizes
    return np.stack([text[start], start - first[text[start]], runs[:, 1], runs[:, 2]], axis=1)


def collapse_runs(docs: DataFrame, least_length: int = 6, least_periods: int = 4, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed`` in place of the text.

    Words are separated by ASCII white space and compared byte by byte.
    ``runs`` lists (start, length, period) in words, by start and then period;
    runs may overlap. ``collapsed`` holds the text's words, joined by single
    spaces, without those that any run has after its first period. A null text
    counts as empty: no words, no runs, an empty ``collapsed``. All other columns
    and repeated rows stay; columns with the new names are replaced.
    """
    if least_periods < 2:
        raise ValueError("a run has its period twice at least")
    new = T.StructType(
        [T.StructField("n_words", T.LongType()), T.StructField("runs", RUN_TYPE), T.StructField("collapsed", T.StringType())]
    )

    def compute(texts: list[bytes]) -> dict[str, list]:
        words = [t.split() for t in texts]
        runs: list[list[dict]] = [[] for _ in texts]
        dropped: dict[int, Counter] = {}
        for text, start, length, period in runs_of_texts(words, least_length, least_periods).tolist():
            runs[text].append({"start": start, "length": length, "period": period})
            # How many runs drop a word changes at these two places.
            dropped.setdefault(text, Counter()).update({start + period: 1})
            dropped[text].subtract({start + length: 1})
        told = [b" ".join(w) for w in words]
        for text, steps in dropped.items():
            change = np.zeros(len(words[text]) + 1, np.int64)
            change[list(steps)] = list(steps.values())
            told[text] = b" ".join([words[text][i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])
        return {"n_words": list(map(len, words)), "runs": runs, "collapsed": told}

    return add_text_columns(docs, text_col, new, lambda: compute, keep_text=False)
