"""Fill-in-the-middle training texts: a span is moved to the end, and a model learns to fill it in.

A text is cut at the borders of its words. Where the borders lie is kept as a
learned index: straight lines from a border's rank to its offset, each within a
bounded error, and a small remainder per border. A cut is predicted from its
line and corrected by its remainder.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tradestar.llm.text_columns import SLICE_ROWS, struct_of

#: Stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

#: Largest distance of an offset from its line, so that a remainder fits in one byte.
MOST_ERROR = 127

WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

RESULT = struct_of("n long, form string, prefix_chars long, middle_chars long, output string")


@dataclass(frozen=True)
class OffsetIndex:
    """Increasing offsets by rank: lines (first rank, offset there, slope) and what each offset lacks."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    remainder: np.ndarray

    def predict(self, rank: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, rank, side="right") - 1
        return self.base[line] + np.floor(self.slope[line] * (rank - self.first[line])).astype(np.int64)

    def offset(self, rank: np.ndarray) -> np.ndarray:
        return self.predict(rank) + self.remainder[rank]


def fit_offsets(offsets: np.ndarray, starts: np.ndarray, most_error: int = MOST_ERROR) -> OffsetIndex:
    """An index of ``offsets``; no line crosses one of the ranks ``starts``, the first of which is 0.

    A line joins the ends of its ranks. One that leaves an offset too far off is
    halved, so a stretch of even words costs one line, however long.
    """
    low, high = np.asarray(starts, np.int64), np.r_[starts[1:], len(offsets)].astype(np.int64)
    remainder, lines = np.zeros(len(offsets), np.int8), []
    while len(low):
        size = high - low
        slope = (offsets[high - 1] - offsets[low]) / np.maximum(1, size - 1)
        begin = np.cumsum(size) - size
        step = np.arange(int(size.sum())) - np.repeat(begin, size)
        rank = np.repeat(low, size) + step
        error = offsets[rank] - np.repeat(offsets[low], size) - np.floor(np.repeat(slope, size) * step).astype(np.int64)
        fits = np.maximum.reduceat(np.abs(error), begin) <= most_error
        kept = np.repeat(fits, size)
        remainder[rank[kept]] = error[kept]
        lines.append(np.stack([low[fits], offsets[low[fits]], slope[fits]]))
        low, high = low[~fits], high[~fits]
        half = (low + high) // 2
        low, high = np.r_[low, half], np.r_[half, high]
    first, base, slope = np.concatenate(lines, axis=1)
    order = np.argsort(first, kind="stable")
    return OffsetIndex(first[order].astype(np.int64), base[order].astype(np.int64), slope[order], remainder)


def word_borders(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts joined, every border's offset in there, and the rank of each text's first border.

    A unit is a word with the white space before it; white space at the end is
    a unit too. A text of n units has n + 1 borders, from its start to its end.
    """
    joined = b" ".join([*texts, b""])
    white = WHITE[np.frombuffer(joined, np.uint8)]
    size = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    start = np.cumsum(size) - size
    word_ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    end = start + size - 1
    open_ended = end[(size > 1) & white[np.maximum(end - 1, 0)]]
    borders = np.sort(np.concatenate([start, word_ends, open_ended]))
    return joined, borders, np.searchsorted(borders, start)


def rearrange(texts: list[bytes], draws: np.ndarray, fim_percent: int, spm_percent: int) -> list[dict]:
    """The new form of each text; ``draws`` has four unsigned numbers per text: two cuts, whether, and which form."""
    joined, borders, first = word_borders(texts)
    n = np.diff(np.r_[first, len(borders)]) - 1
    index = fit_offsets(borders, first)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1) + first[:, None]
    at = index.offset(cuts)
    marks = [m.encode() for m in MARKS]
    prefix_mark, suffix_mark, middle_mark = marks
    out = []
    for i, text in enumerate(texts):
        row = {"n": int(n[i]), "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
        if text and draws[i, 2] % 100 < fim_percent and not any(m in text for m in marks):
            start = int(borders[first[i]])
            a, b, end = int(at[i, 0]), int(at[i, 1]), start + len(text)
            prefix, middle, suffix = joined[start:a], joined[a:b], joined[b:end]
            if draws[i, 3] % 100 < spm_percent:
                row |= {"form": "spm", "output": b"".join([suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle])}
            else:
                row |= {"form": "psm", "output": b"".join([prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle])}
            row |= {"prefix_chars": len(prefix.decode("utf-8")), "middle_chars": len(middle.decode("utf-8"))}
        out.append(row)
    return out


def fill_in_middle(
    docs: DataFrame, seed: int = 42, fim_percent: int = 50, spm_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rearrange about ``fim_percent`` of the texts; the others stay ``plain``.

    Returns the id column, n (units of the text), form (``plain``, ``psm`` or
    ``spm``: the first letters of prefix, suffix and middle in their order),
    prefix_chars and middle_chars (characters; null if plain) and output. What
    happens to a text depends on the seed and its id alone, so reruns agree and
    repeated rows come out alike. A null text counts as empty; an empty text,
    or one that holds a mark already, stays plain. Null ids share one draw.
    """
    kind = to_arrow_type(RESULT)

    @F.arrow_udf(RESULT)
    def rearranged(text: pa.Array, *draws: pa.Array) -> pa.Array:
        values = np.stack([d.to_numpy(zero_copy_only=False) for d in draws], axis=1)
        parts = []
        for i in range(0, len(text), SLICE_ROWS):
            texts = [t or b"" for t in text[i : i + SLICE_ROWS].cast(pa.binary()).to_pylist()]
            parts.append(pa.array(rearrange(texts, values[i : i + SLICE_ROWS], fim_percent, spm_percent), type=kind))
        return pa.concat_arrays(parts) if parts else pa.array([], type=kind)

    name = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), name), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    made = docs.select(F.col(f"`{id_col}`"), rearranged(F.col(f"`{text_col}`"), *draws).alias("made"))
    return made.select(f"`{id_col}`", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The original text, from the output and its form alone."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)), -1)
    # As a one-element array, the split text is made once however often its parts are named.
    joined = lambda *order: F.transform(F.array(parts), lambda p: F.concat(*[p[i] for i in order]))[0]
    return F.when(form == "plain", output).when(form == "psm", joined(1, 3, 2)).otherwise(joined(2, 3, 1))
