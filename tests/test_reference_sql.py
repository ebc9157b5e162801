"""Each job with reference SQL returns what DuckDB computes from the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pytest

from tradestar import jobs
from tradestar.plans.reference_sql import REFERENCE_SQL
from tradestar.sources.feed import FEED_TABLES, LOOKUP_TABLE


def _norm(v):
    if isinstance(v, float) and abs(v) >= 1e8:  # sums of doubles agree in some 14 digits, whatever their order
        return round(v, 13 - int(math.log10(abs(v))))
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(mid_dir):
    con = duckdb.connect()
    for t in (*FEED_TABLES, LOOKUP_TABLE):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{mid_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, mid_dir, name):
    cur = duck.execute(REFERENCE_SQL[name])
    columns = [c[0] for c in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    df = getattr(jobs, name)(spark, mid_dir)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert df.columns == columns
    assert _sorted(got) == _sorted(expected)
