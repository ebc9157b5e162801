"""Fill-in-the-middle forms against cuts by a regular expression, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tradestar.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_every_offset_is_found_from_its_line_and_remainder():
    rng = np.random.default_rng(1)
    # Even words, random words, and words long enough to break every line.
    steps = [np.full(5000, 6), rng.integers(1, 12, 20000), rng.choice([1, 100000], 300), np.zeros(0, int), np.ones(1, int)]
    offsets = np.concatenate([np.cumsum(np.r_[0, s]) for s in steps])
    starts = np.cumsum([0] + [len(s) + 1 for s in steps[:-1]])
    index = fill_middle.fit_offsets(offsets, starts)
    ranks = np.arange(len(offsets))
    assert (index.offset(ranks) == offsets).all()
    assert np.abs(index.predict(ranks) - offsets).max() <= fill_middle.MOST_ERROR
    assert set(starts) <= set(index.first) and (index.first < 5001).sum() == 1


def expected(doc_id: int | None, text: str | None, fim: int = 50, spm: int = 80) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= fim:
        return doc_id, len(units), "plain", None, None, text, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm_form = h[3] % 100 < spm
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm_form else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm_form else "psm", len(prefix), len(middle), output, text


def test_forms_and_restored_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["a", "é", "　", "<", ">", "P", "𝄞", "."]) for _ in range(rng.randint(1, 6)))
    texts = ["".join(word() + rng.choice([" ", "  ", "\n", "\t \r\n"]) for _ in range(rng.randint(0, 30))) for _ in range(200)]
    texts += [None, "", "  \n", "one", " one", "has <M> in it", "word " * 50000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(1, texts[1], "x", 1), (None, "no id at all", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)
    for fim, spm in ((50, 80), (100, 50)):
        made = fill_middle.fill_in_middle(docs, fim_percent=fim, spm_percent=spm)
        found = made.withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
        assert Counter(map(tuple, found)) == Counter(expected(r[0], r[1], fim, spm) for r in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
