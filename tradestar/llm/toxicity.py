"""Toxic documents by a subsequence string kernel, which still knows an insult with gaps or inserted letters.

Two words are alike if they share sequences of three letters, also with other
letters between them; each letter a sequence spans lets it count for less. A
support vector machine on Nyström features of this kernel tells insults from
other words. Labels sit on whole documents, so the words that make a document
toxic are found in turns with the machine: those that best set toxic documents
apart train it, and it then points out better ones.

The kernel is an inner product over letter triples. All landmarks, weighted by
the machine, therefore add up to one table of triples, and scoring a word means
summing the table's entries for its sequences.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.llm.labelled_sample import labelled_sample
from tradestar.llm.text_columns import add_text_columns, fold, unfold

#: Letters a sequence may span, and the factor by which each lets it count for less.
SPAN = 7
DECAY = 0.6

#: a-z, one class for digits, twelve for all other letters; 0 is no letter.
CLASSES = 40

LANDMARKS = 200

#: Words of a text that its score looks at: those most like insults.
TOP = 4

TRAINING_DOCUMENTS = {1: 1000, 0: 2500}
NEGATIVE_WORDS = 6000

#: Words whose scores a worker remembers, about 150 bytes each.
REMEMBERED = 300_000

OFFSETS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
NOT_LETTERS = re.compile(r"[\W_]+")


def letters(word: bytes) -> str:
    """A word in lower case without punctuation, so that marks between letters don't hide it."""
    return NOT_LETTERS.sub("", word.decode("utf-8").lower())


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter classes of all words, each followed by SPAN zeros; where each starts; the norm of each."""
    points = np.frombuffer(("\0" * SPAN).join([*words, ""]).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    latin, digit = (points >= 97) & (points <= 122), (points >= 48) & (points <= 57)
    codes = np.where(latin, points - 96, np.where(digit, 27, np.where(points == 0, 0, 28 + points % 12)))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    norms = sum(np.maximum(0, sizes - b) * DECAY ** (2 * b + 2) for _, b in OFFSETS)
    return codes, np.cumsum(sizes + SPAN) - sizes - SPAN, np.sqrt(np.maximum(norms, 1e-12))


def apply_table(table: np.ndarray, words: list[str]) -> np.ndarray:
    """Sum the table (one or more columns per letter triple) over each word's sequences, normalised."""
    if not words:
        return np.zeros((0, *table.shape[1:]), dtype=np.float32)
    codes, starts, norms = _codes(words)
    n = len(codes) - SPAN
    total = np.zeros((n, *table.shape[1:]), dtype=np.float32)
    for a, b in OFFSETS:
        at = (codes[:n] * CLASSES + codes[a : n + a]) * CLASSES + codes[b : n + b]
        total += np.float32(DECAY ** (b + 1)) * table[at]
    sums = np.add.reduceat(total, np.minimum(starts, n - 1), axis=0) if n > 0 else np.zeros((len(words), *table.shape[1:]))
    sums[np.fromiter(map(len, words), np.int64, len(words)) < 3] = 0
    return sums / norms.reshape(-1, *[1] * (sums.ndim - 1))


def kernel_tables(words: list[str]) -> np.ndarray:
    """For each word a column that holds, per letter triple, its normalised weight in the word."""
    codes, starts, norms = _codes(words)
    table = np.zeros((CLASSES**3, len(words)), dtype=np.float32)
    for j, (word, start) in enumerate(zip(words, starts.tolist())):
        own = np.r_[codes[start : start + len(word)], np.zeros(SPAN, np.int64)]
        for a, b in OFFSETS:
            x, y, z = own[: len(word)], own[a : len(word) + a], own[b : len(word) + b]
            np.add.at(table[:, j], ((x * CLASSES + y) * CLASSES + z)[z > 0], DECAY ** (b + 1) / norms[j])
    return table


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Coefficients, the last for the bias, of a linear SVM with squared hinge loss, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        part, scale = x[active], weight[active, None]
        new = np.linalg.solve(part.T @ (part * scale) + penalty * np.eye(len(w)), part.T @ (y[active] * weight[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Coefficients, the last for the bias, of a logistic regression, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - penalty * w
        w = w + np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + penalty * np.eye(len(w)), slope)
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """A table of letter triples with its bias, and the weights of a text's most insulting words."""

    table: np.ndarray
    bias: float
    top: np.ndarray

    def words(self, words: list[str]) -> np.ndarray:
        return apply_table(self.table, words) + self.bias

    def probability(self, tops: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(tops @ self.top[:-1] + self.top[-1], -30, 30)))


def disguised(word: str) -> list[str]:
    """The word with a letter inserted and with one doubled, as people write to pass a filter."""
    half = len(word) // 2
    return [word[:half] + "x" + word[half:], word[:half] + word[half - 1 :]]


def top_scores(scores: list[float]) -> list[float]:
    """The largest scores first, within -2 and 2; -2 stands for words that aren't there."""
    first = sorted(scores, reverse=True)[:TOP]
    return [min(2.0, max(-2.0, s)) for s in first] + [-2.0] * (TOP - len(first))


def fit_words(insults: dict[str, int], others: list[str]) -> tuple[np.ndarray, float]:
    """The machine that tells insults (with their numbers of documents) from other words: its table and bias."""
    marks = list(insults)[: LANDMARKS // 2] + others[: LANDMARKS // 2]
    tables = kernel_tables(marks)
    values, vectors = np.linalg.eigh(apply_table(tables, marks).astype(float))
    root = vectors @ np.diag(np.where(values > 1e-6, 1 / np.sqrt(np.maximum(values, 1e-6)), 0)) @ vectors.T
    hidden = [v for w in insults for v in disguised(w)]
    words = [*insults, *hidden, *others]
    x = np.concatenate([apply_table(tables, words[i : i + 500]) for i in range(0, len(words), 500)]) @ root
    y = np.r_[np.ones(len(insults) + len(hidden)), -np.ones(len(others))]
    share = np.array(list(insults.values())) / max(1, sum(insults.values()))
    weight = np.r_[share, np.repeat(share, 2) / 4, np.full(len(others), 1 / max(1, len(others)))]
    w = fit_svm(x, y, weight)
    return (tables @ (root @ w[:-1])).astype(np.float32), float(w[-1])


def fit_toxicity(sample: list[tuple[bytes, int]], rounds: int = 3) -> ToxicityModel:
    """Train on texts labelled 1 (toxic) or 0. Without both labels every text gets the same low score.

    Which words of a toxic text insult isn't labelled. Each round asks a machine
    that was trained without the word in question, so that a word by chance in
    toxic texts alone finds no support, while an insult finds it in its kin.
    """
    bags = [(sorted({w for w in map(letters, set(text.lower().split())) if len(w) > 2}), label) for text, label in sample]
    n = Counter(label for _, label in bags)
    if not n[0] or not n[1]:
        return ToxicityModel(np.zeros(CLASSES**3, np.float32), 0.0, np.r_[np.zeros(TOP), -4.0])
    toxic, clean = (Counter(w for words, label in bags if label == k for w in words) for k in (1, 0))
    # How far a word's share of toxic documents is above its share of clean ones, in standard errors.
    stands_out = {
        w: (t / n[1] - clean[w] / n[0]) / ((t + clean[w] + 1) / (n[0] + n[1]) / n[1]) ** 0.5 for w, t in toxic.items()
    }
    shuffled = np.random.default_rng(5).permutation(sorted(toxic.keys() | clean.keys())).tolist()
    order = {w: i for i, w in enumerate(shuffled)}
    plain = [w for w, _ in clean.most_common(NEGATIVE_WORDS // 2)]
    plain = list(dict.fromkeys(plain + sorted(clean, key=order.get)[: NEGATIVE_WORDS // 2]))

    def scores(table: np.ndarray, bias: float, words: list[str]) -> dict[str, float]:
        return dict(zip(words, np.concatenate([apply_table(table, words[i : i + 5000]) for i in range(0, len(words), 5000)] + [[]]) + bias))

    worth, least, hard = stands_out, -np.inf, []
    for step in range(rounds + 1):
        found = Counter(w for words, label in bags if label for w in sorted(words, key=lambda w: -worth[w])[:3] if worth[w] > least)
        # Chance syllables may spell an insult in a few clean documents too.
        insults = {w: k for w, k in found.most_common(1500) if toxic[w] / n[1] > 5 * clean[w] / n[0]} or dict(found)
        others = [w for w in dict.fromkeys(hard + plain) if w not in insults]
        if step == rounds:
            break
        alone: dict[str, float] = {}
        for half in (0, 1):
            seen = {w: k for w, k in insults.items() if order[w] % 2 != half}
            alone |= scores(*fit_words(seen or insults, others), [w for w in shuffled if order[w] % 2 == half])
        # A word counts as found only where the labels don't speak against it.
        worth, least = {v: alone[v] + min(2.0, stands_out[v] / 3) for v in toxic}, 0.0
        hard = sorted(clean, key=lambda v: -alone[v])[:1000]
    table, bias = fit_words(insults, others)
    all_scores = scores(table, bias, shuffled)
    tops = np.array([top_scores([all_scores[w] for w in words]) for words, _ in bags])
    y = np.array([label for _, label in bags], dtype=float)
    return ToxicityModel(table, bias, fit_logistic(tops, y, np.ones(len(y))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic; a text without words scores lowest."""

    def make():
        known: dict[bytes, float] = {}

        def compute(texts: list[bytes]) -> dict[str, np.ndarray]:
            nonlocal known
            bags = [set(t.lower().split()) for t in texts]
            new = list(set().union(*bags).difference(known))
            if len(known) + len(new) > REMEMBERED:
                known, new = {}, list(set().union(*bags))
            for at in range(0, len(new), 20000):
                part = new[at : at + 20000]
                known.update(zip(part, model.words(list(map(letters, part))).tolist()))
            tops = np.array([top_scores(map(known.__getitem__, bag)) for bag in bags]).reshape(-1, TOP)
            return {"score": model.probability(tops).astype(float)}

        return compute

    return add_text_columns(docs, text_col, "score double", make, keep_text)


def fit_on_tables(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train on a sample of at most ``TRAINING_DOCUMENTS`` labelled texts of each class."""
    return fit_toxicity(labelled_sample(docs, labels, label_col, TRAINING_DOCUMENTS, id_col, text_col))


def drop_toxic(docs: DataFrame, model: ToxicityModel, most: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``most``, with their own columns."""
    return unfold(score_toxicity(fold(docs, text_col), model).where(F.col("score") < most), docs, text_col)
