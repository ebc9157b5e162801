"""Quality filter by weak supervision: rules vote or abstain, and their votes are weighed by learned accuracies.

Each rule looks at one measure of the text and calls the document good, bad,
or says nothing. No rule is trusted as such: expectation-maximisation over the
vote patterns of the whole corpus estimates how often each rule says what of
good and of bad documents, and a document is kept if it is more likely good.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tradestar.llm.text_columns import add_text_columns, fold, unfold

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WINDOW = 5

#: A text fails outright below this many words, or above this percentage of words in repeated windows.
LEAST_WORDS = 10
MOST_REPEATED_PCT = 20

#: Rules are set so wide that they fault a good document no more often than this.
MOST_FALSE_ALARMS = 0.01

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Rule:
    """Calls a text bad from ``bad`` on, good up to ``good``, and abstains between."""

    name: str
    measure: Callable[[dict[str, float]], float]
    good: float
    bad: float


RULES = (
    Rule("symbols per word", lambda m: m["n_symbols"] / m["n_words"], 0.05, 0.25),
    Rule("punctuation and symbols per word", lambda m: m["n_marks"] / m["n_words"], 0.3, 0.45),
    Rule("words in repeated windows", lambda m: m["n_repeat_words"] / m["n_words"], 0.05, 0.2),
    Rule("words that repeat the one before", lambda m: m["n_stutters"] / m["n_words"], 0.05, 0.2),
    Rule("capitals per letter", lambda m: m["n_capitals"] / max(1, m["n_letters"]), 0.25, 0.6),
    Rule("exclamation marks per word", lambda m: m["n_exclamations"] / m["n_words"], 0.05, 0.3),
    Rule("repeated lines per line", lambda m: m["n_dup_lines"] / max(1, m["n_lines"]), 0.1, 0.4),
    Rule("characters per word", lambda m: m["word_chars"] / m["n_words"], 12, 20),
)


def repeated_words(words: list[bytes]) -> int:
    """Words covered by windows of five words that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    equal = mixed[order[1:]] == mixed[order[:-1]]
    if not equal.any():
        return 0
    # Equal hashes only suggest equal windows; the words decide.
    suspects = order[np.r_[False, equal] | np.r_[equal, False]].tolist()
    seen: dict[tuple[bytes, ...], list[int]] = {}
    for i in suspects:
        seen.setdefault(tuple(words[i : i + WINDOW]), []).append(i)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for starts in seen.values():
        if len(starts) > 1:
            np.add.at(covered, starts, 1)
            np.add.at(covered, [i + WINDOW for i in starts], -1)
    return int((np.cumsum(covered) > 0).sum())


def measure(text: bytes) -> dict[str, float]:
    """The counts that the rules look at. Words are separated by ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    letters = text.translate(None, bytes(b for b in range(256) if not chr(b).isascii() or not chr(b).isalpha()))
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode("utf-8")),
        "n_symbols": sum(map(text.count, (bytes([s]) for s in SYMBOLS))),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "n_stutters": sum(map(bytes.__eq__, words[1:], words)),
        "n_letters": len(letters),
        "n_capitals": len(letters.translate(None, b"abcdefghijklmnopqrstuvwxyz")),
        "n_marks": len(text) - len(text.translate(None, MARKS)),
        "n_exclamations": text.count(b"!"),
        "n_lines": len(lines),
    }


def votes(measures: dict[str, float]) -> str:
    """One letter per rule: g(ood), b(ad) or - for an abstention; a text without words gets none."""
    if not measures["n_words"]:
        return "-" * len(RULES)
    values = [(rule, rule.measure(measures)) for rule in RULES]
    return "".join("b" if v >= rule.bad else "g" if v <= rule.good else "-" for rule, v in values)


def fit_posteriors(patterns: dict[str, int], steps: int = 100) -> dict[str, float]:
    """The probability of being good for each vote pattern, from how often each occurs.

    Expectation-maximisation of a two-class model in which rules vote
    independently given the class. It starts from rules that seldom fault a
    good document, while each notices one bad document in four: most rules
    look for one kind of damage. An abstention says nothing about the class.
    """
    if not patterns:
        return {}
    keys = list(patterns)
    n = np.array([patterns[k] for k in keys], dtype=float)
    good, bad = (np.array([[c == x for c in k] for k in keys], dtype=float) for x in "gb")
    says_bad = np.tile([[0.001], [0.25]], (1, len(RULES)))  # of good documents, of bad ones
    share = np.array([0.8, 0.2])
    for _ in range(steps):
        score = np.log(share) + bad @ np.log(says_bad).T + good @ np.log1p(-says_bad).T
        of = np.exp(score - score.max(axis=1, keepdims=True))
        of /= of.sum(axis=1, keepdims=True)
        held = of * n[:, None]
        # A pseudo-vote each way keeps rules that never fire away from certainty.
        says_bad = (held.T @ bad + [[0.001], [0.25]]) / (held.T @ (good + bad) + 1)
        says_bad[0] = np.minimum(says_bad[0], MOST_FALSE_ALARMS)
        share = (held.sum(axis=0) + 1) / (n.sum() + 2)
    return dict(zip(keys, of[:, 0].tolist()))


def _measured(docs: DataFrame, text_col: str, ddl: str, finish: Callable[[dict, str], dict], keep_text: bool) -> DataFrame:
    names = [part.split()[0] for part in ddl.split(",")]

    def make():
        def compute(texts: list[bytes]) -> dict[str, list]:
            rows = [finish(m, votes(m)) for m in map(measure, texts)]
            return {name: [r[name] for r in rows] for name in names}

        return compute

    return add_text_columns(docs, text_col, ddl, make, keep_text)


def judge_quality(docs: DataFrame, text_col: str = "text", least: float = 0.5, keep_text: bool = True) -> DataFrame:
    """``docs`` with its measures, base_failed, p_good and kept; columns of these names are replaced.

    The corpus is read once to learn the rules' accuracies from the counts of
    their vote patterns (three to the power of the rules at most) and once to
    judge. A null or empty text has no words and fails. Repeated rows are
    judged alike; an empty table stays empty.
    """
    found = _measured(docs.select(text_col), text_col, "votes string", lambda m, v: {"votes": v}, keep_text=False)
    counts = {r["votes"]: r["count"] for r in found.groupBy("votes").count().collect()}
    posterior = fit_posteriors(counts)

    def finish(m: dict, v: str) -> dict:
        failed = m["n_words"] < LEAST_WORDS or 100 * m["n_repeat_words"] > MOST_REPEATED_PCT * m["n_words"]
        return m | {"base_failed": failed, "p_good": posterior[v], "kept": not failed and posterior[v] >= least}

    return _measured(docs, text_col, MEASURES + ", base_failed boolean, p_good double, kept boolean", finish, keep_text)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their own columns."""
    return unfold(judge_quality(fold(docs, text_col)).where("kept"), docs, text_col)
