"""Quality classifier: a convolutional network over the bytes of a text, in numpy.

Filters slide over every byte. A text is covered by overlapping chunks, each
chunk keeps the strongest response of each filter, and one layer turns these
into the chunk's logit. The text's probability combines the lowest chunk with
the mean of all, so damage anywhere counts, however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tradestar.llm.labelled_sample import labelled_sample
from tradestar.llm.text_columns import add_text_columns

FILTERS = 16
WIDTH = 6

#: A chunk is two neighbouring blocks of this many bytes; chunks overlap by one block.
BLOCK = 256

TRAINING_DOCUMENTS = {1: 700, 0: 700}

#: Bytes convolved at once; keeps the responses in the processor's cache.
BYTES_AT_ONCE = 1 << 16


@dataclass
class QualityModel:
    """filters: (WIDTH, 256, FILTERS); hidden: bias per filter; chunk: weights, fill weight, bias; text: lowest, mean, bias."""

    filters: np.ndarray
    hidden: np.ndarray
    chunk: np.ndarray
    text: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.chunk, self.text]


def new_model(seed: int = 3) -> QualityModel:
    rng = np.random.default_rng(seed)
    return QualityModel(
        rng.normal(0, 0.4, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        np.r_[np.full(FILTERS, 0.1), 0.0, 0.0].astype(np.float32), np.array([0.5, 0.5, 0.0], np.float32),
    )


def responses(filters: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each filter's response at each byte; zeros follow the end of the text."""
    n = len(text)
    padded = np.r_[text, np.zeros(WIDTH - 1, np.uint8)]
    total = filters[0][padded[:n]]
    for k in range(1, WIDTH):
        total += np.take(filters[k], padded[k : n + k], axis=0)
    return total


def chunk_features(filters: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chunks, filters) strongest responses, and how far each chunk is filled, as a logarithm."""
    blocks = []
    for at in range(0, len(text), BYTES_AT_ONCE):
        # The next bytes let filters look across the cut.
        part = text[at : at + BYTES_AT_ONCE + WIDTH - 1]
        n = min(BYTES_AT_ONCE, len(text) - at)
        found = responses(filters, part)[:n]
        blocks.append(np.maximum.reduceat(found, np.arange(0, n, BLOCK), axis=0))
    best = np.concatenate(blocks)
    sizes = np.full(len(best), BLOCK)
    sizes[-1] = len(text) - BLOCK * (len(best) - 1)
    if len(best) > 1:
        best, sizes = np.maximum(best[1:], best[:-1]), sizes[1:] + sizes[:-1]
    return best, np.log(sizes / (2 * BLOCK)).astype(np.float32)


def chunk_logits(model: QualityModel, best: np.ndarray, fill: np.ndarray) -> np.ndarray:
    return np.maximum(best + model.hidden, 0) @ model.chunk[:FILTERS] + fill * model.chunk[-2] + model.chunk[-1]


def probability(model: QualityModel, text: bytes) -> float:
    """That a text is of good quality; an empty one is judged as a single zero byte."""
    logits = chunk_logits(model, *chunk_features(model.filters, np.frombuffer(text or b"\0", np.uint8)))
    total = model.text @ np.array([logits.min(), logits.mean(), 1], np.float32)
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _best_places(filters: np.ndarray, text: np.ndarray) -> np.ndarray:
    """(chunks, filters) positions of the strongest responses."""
    found = responses(filters, text)
    count = -(-len(text) // BLOCK)
    padded = np.full((count * BLOCK, FILTERS), -np.inf, np.float32)
    padded[: len(text)] = found
    at = padded.reshape(count, BLOCK, FILTERS).argmax(axis=1) + np.arange(count)[:, None] * BLOCK
    if count > 1:
        left, right = at[:-1], at[1:]
        columns = np.arange(FILTERS)
        at = np.where(found[left, columns] >= found[right, columns], left, right)
    return at


def gradients(model: QualityModel, text: np.ndarray, label: int, into: list[np.ndarray]) -> float:
    """Add the loss's slopes for one text to ``into``; returns the loss."""
    at = _best_places(model.filters, text)
    padded = np.r_[text, np.zeros(WIDTH - 1, np.uint8)]
    seen = padded[at[:, :, None] + np.arange(WIDTH)]  # (chunks, filters, width)
    columns = np.arange(FILTERS)[None, :, None]
    best = model.filters[np.arange(WIDTH), seen, columns].sum(axis=2)
    _, fill = chunk_features(np.zeros((WIDTH, 256, 1), np.float32), text)
    active = np.maximum(best + model.hidden, 0)
    logits = active @ model.chunk[:FILTERS] + fill * model.chunk[-2] + model.chunk[-1]
    low = int(logits.argmin())
    summary = np.array([logits[low], logits.mean(), 1], np.float32)
    p = 1 / (1 + np.exp(-np.clip(model.text @ summary, -30, 30)))
    slope = p - label
    into[3] += slope * summary
    each = np.full(len(logits), slope * model.text[1] / len(logits), np.float32)
    each[low] += slope * model.text[0]
    into[2] += np.r_[each @ active, each @ fill, each.sum()]
    back = each[:, None] * model.chunk[:FILTERS] * (active > 0)
    into[1] += back.sum(axis=0)
    np.add.at(into[0], (np.broadcast_to(np.arange(WIDTH), seen.shape), seen, np.broadcast_to(columns, seen.shape)), back[:, :, None])
    return float(-np.log(max(1e-9, p if label else 1 - p)))


def fit_quality(sample: list[tuple[bytes, int]], epochs: int = 14, batch: int = 24, rate: float = 0.02, seed: int = 3) -> QualityModel:
    """Train on whole texts labelled 1 (good) or 0 with Adam. Without texts of both labels the model is untrained."""
    model, rng = new_model(seed), np.random.default_rng(seed)
    texts = [(np.frombuffer(t or b"\0", np.uint8), label) for t, label in sample]
    if len({label for _, label in texts}) < 2:
        return model
    first, second, step = [np.zeros_like(p) for p in model.parts()], [np.zeros_like(p) for p in model.parts()], 0
    epochs = max(epochs, 6000 // len(texts))
    total = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            slopes, step = [np.zeros_like(p) for p in model.parts()], step + 1
            for i in order[at : at + batch]:
                one = [np.zeros_like(p) for p in model.parts()[1:]]
                gradients(model, *texts[i], [slopes[0], *one])
                for s, o in zip(slopes[1:], one):
                    s += o
            for p, g, m, v in zip(model.parts(), slopes, first, second):
                g /= batch
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (1 - step / (total + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, from the whole text."""
    return add_text_columns(
        docs, text_col, "score double", lambda: lambda texts: {"score": [probability(model, t) for t in texts]}, keep_text
    )


def fit_on_tables(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Train on a sample of at most ``TRAINING_DOCUMENTS`` labelled texts of each class."""
    return fit_quality(labelled_sample(docs, labels, label_col, TRAINING_DOCUMENTS, id_col, text_col))
