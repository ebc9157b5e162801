"""Brand groups, codes declared together and price levels against plain recomputations."""

from __future__ import annotations

import itertools
import math
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from tradestar import jobs
from tradestar.plans.brands import brand_name_groups, similar_sets
from tradestar.plans.baskets import frequent_sets
from tradestar.plans.price_levels import best_levels


def groups_by_all_pairs(lines: Counter) -> set[tuple]:
    def form(name: str) -> str:
        marks = unicodedata.normalize("NFKD", name)
        return "".join(c for c in "".join(c for c in marks if not unicodedata.combining(c)).upper() if c.isalnum())

    forms = {name: form(name) for name in lines}
    pairs = {name: {f[i : i + 2] for i in range(len(f) - 1)} for name, f in forms.items()}
    group = {name: {name} for name in lines}
    for a, b in itertools.combinations(lines, 2):
        shared, either = len(pairs[a] & pairs[b]), len(pairs[a] | pairs[b])
        if forms[a] and (forms[a] == forms[b] or either and shared / either >= 0.75) and group[a] is not group[b]:
            group[a] |= group[b]
            for name in group[b]:
                group[name] = group[a]
    return {(n, lines[n], min(group[n], key=lambda m: (-lines[m], m)), len(group[n])) for n in lines}


def test_brand_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    # Made-up brands with typing variants, and names with little or nothing in them.
    stems = ["".join(rng.choice("ABCDEFGHIJ") for _ in range(rng.randint(3, 14))) for _ in range(40)]
    vary = [str.lower, str.title, lambda s: s + " S.A.", lambda s: s[:4] + "-" + s[4:], lambda s: s[:-1], lambda s: s + s[-1], lambda s: "É" + s]
    names = stems + [rng.choice(vary)(rng.choice(stems)) for _ in range(150)] + ["-", "?", "A", "a", "á", "AA", "AAA", "ﬁn", "FIN", "½", ""]
    lines = Counter(rng.choice(names) for _ in range(2000)) | Counter(names)
    silver = spark.createDataFrame([(n,) for n, k in lines.items() for _ in range(k)] + [(None,)] * 3, "marca_item string")
    assert {tuple(r) for r in brand_name_groups(silver).collect()} == groups_by_all_pairs(lines)
    assert brand_name_groups(silver.limit(0)).count() == 0


def test_frequent_sets_equal_counting_all_subsets(spark):
    rng = random.Random(7)
    baskets = {i: set(rng.choices("abcdefgh", weights=range(8, 0, -1), k=rng.randint(1, 6))) for i in range(120)}
    expected = Counter(s for b in baskets.values() for k in range(1, 7) for s in itertools.combinations(sorted(b), k))
    found = frequent_sets(spark.createDataFrame([(i, x) for i, b in baskets.items() for x in b], "basket long, item string"), 6).collect()
    assert {tuple(r["items"]): r["n"] for r in found} == {s: n for s, n in expected.items() if n >= 6}
    assert max(len(r["items"]) for r in found) >= 4


def test_codes_declared_together_over_the_feed(spark, mid_dir):
    declarations = defaultdict(set)
    for r in jobs.load_silver_staging(spark, mid_dir).select("despacho_cifrado", "posicion").dropna().distinct().collect():
        declarations[r[0]].add(r[1])
    n = len(declarations)
    single = Counter(c for codes in declarations.values() for c in codes)
    pairs = Counter(p for codes in declarations.values() for p in itertools.combinations(sorted(codes), 2))
    expected = {" + ".join(p): k for p, k in pairs.items() if k >= max(5, 0.0005 * n)}
    found = {r["codes"]: r for r in jobs.codes_declared_together(spark, mid_dir).collect()}
    assert {c: r["declarations"] for c, r in found.items() if r["size"] == 2} == expected
    for codes, r in found.items():
        chance = math.prod(single[c] / n for c in codes.split(" + "))
        assert r["lift"] == pytest.approx(r["declarations"] / n / chance) and r["support_pct"] == pytest.approx(100 * r["declarations"] / n)


def test_levels_cost_least_of_all_divisions():
    rng = np.random.default_rng(8)

    def cost(values: np.ndarray, cuts: tuple[int, ...]) -> float:
        return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts)) + 0.25 * len(cuts)

    for n in (1, 2, 5, 9):
        for _ in range(20):
            values = rng.normal(size=n) * 0.3 + np.where(np.arange(n) > n // 2, 1, 0)
            divisions = [cuts for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
            assert cost(values, tuple(best_levels(values, 0.25)[1:])) == pytest.approx(min(cost(values, c) for c in divisions))
    assert best_levels(np.array([0.0, 0.0, 0.0]), 0.25) == [0]
    # One level costs 0.25, and so do two.
    assert best_levels(np.array([0.0, 0.5**0.5]), 0.25) == [0]


def test_price_shifts_over_the_feed(spark, mid_dir):
    rows = jobs.price_level_shifts(spark, mid_dir).collect()
    assert rows and len({(r["posicion"], r["anio_mes"]) for r in rows}) == len(rows)
    assert all(r["change_pct"] == pytest.approx(100 * (r["price_after"] / r["price_before"] - 1)) for r in rows)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.75, 1.0])
def test_similar_sets_match_all_pairs_and_are_compared_by_all_tasks(spark, least):
    rng = random.Random(5)
    sets = {i: rng.sample("abcdefgh", rng.randint(1, 7)) for i in range(120)}
    found = similar_sets(spark.createDataFrame(list(sets.items()), "id long, tokens array<string>"), least)
    alike = {(a, b) for a, b in itertools.combinations(sets, 2) if len({*sets[a]} & {*sets[b]}) / len({*sets[a], *sets[b]}) >= least}
    assert {tuple(r) for r in found.collect()} == alike
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
