"""Feed diagnostics against brute-force recomputations in pandas, and operator edge cases."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradestar import jobs
from tradestar.operators.aggregates import collapse_long_tail, top_k
from tradestar.operators.keys import assign_surrogate_key
from tradestar.plans.silver import SILVER_COLUMNS
from tradestar.sources.feed import read_feed_tables


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_feed_tables(spark, jobs.feed_paths(small_dir), SILVER_COLUMNS)


def _pandas_raw(small_dir):
    frames = [pd.read_parquet(p) for p in jobs.feed_paths(small_dir)]
    return pd.concat(frames, ignore_index=True).reindex(columns=list(SILVER_COLUMNS))


def test_surrogate_keys_are_dense_and_repeatable(spark):
    values = spark.createDataFrame([(f"v{i:04d}",) for i in range(0, 2000, 3)], "v string")
    a = assign_surrogate_key(values, "v", "id", buckets=7)
    b = assign_surrogate_key(values.repartition(5), "v", "id", buckets=7)
    ids = sorted(r.id for r in a.collect())
    assert ids == list(range(1, values.count() + 1))
    assert a.exceptAll(b).count() == 0


def test_long_tail_keeps_exactly_one_percent(spark):
    # Made-up agreement totals: 'C' is exactly 1% of the operation, 'D' just under.
    rows = [("IMP", "A", Decimal("8900")), ("IMP", "B", Decimal("1000")), ("IMP", "C", Decimal("100")),
            ("EXP", "A", Decimal("995")), ("EXP", "D", Decimal("5"))]
    df = spark.createDataFrame(rows, "operacion string, acuerdo string, fob decimal(28,2)")
    out = {(r.operacion, r.acuerdo): r.fob for r in collapse_long_tail(df, "operacion", "acuerdo", "fob", "Otros").collect()}
    assert out == {
        ("IMP", "A"): Decimal("8900"), ("IMP", "B"): Decimal("1000"), ("IMP", "C"): Decimal("100"),
        ("EXP", "A"): Decimal("995"), ("EXP", "Otros"): Decimal("5"),
    }


def test_top_k_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "name string, v int")
    got = [(r.name, r["rank"]) for r in top_k(df, [F.col("v").desc(), F.col("name")], 3).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]
