"""The raw-feed dashboard equals its parts, and every month block equals a run for that month alone."""

from __future__ import annotations

import pytest

from tradestar import jobs
from tradestar.plans import raw_checks
from tradestar.plans.silver import SILVER_COLUMNS
from tradestar.sources.feed import read_feed_tables


@pytest.fixture(scope="module")
def raw(spark, mid_dir):
    return read_feed_tables(spark, jobs.feed_paths(mid_dir), SILVER_COLUMNS)


def _round(rows):
    return {(r[0], r[1], None if r[2] is None else round(float(r[2]), 6), r[3]) for r in rows}


@pytest.mark.parametrize("op", [None, "IMPORTACION", "EXPORTACION"])
def test_month_dashboard_equals_its_parts(raw, op):
    items = raw_checks.raw_item_rows(raw, 2025, [3], [op])
    kpi = raw_checks.raw_kpis(items).collect()[0]
    expected = {("items", None, float(kpi["items"]), None), ("fob", None, kpi.fob, None), ("iva_usd", None, kpi.iva_usd, None)}
    expected |= {("top_countries", r.pais, r.fob, r["rank"]) for r in raw_checks.raw_top_countries(items).collect()}
    expected |= {("top_tariff_codes", r.posicion, r.fob, r["rank"]) for r in raw_checks.raw_top_tariff_codes(items).collect()}
    expected |= {("office_share", r.aduana, r.share_pct, r["rank"]) for r in raw_checks.raw_office_share(items).collect()}
    got = raw_checks.raw_month_verification(raw, 2025, 3, op).collect()
    assert _round(got) == _round(expected)


def test_all_months_blocks_equal_single_runs(raw):
    every = raw_checks.raw_verification_all_months(raw).collect()
    assert {(r.mes, r.operacion) for r in every} == {(m, o) for m in range(1, 13) for o in ("ALL", "IMPORTACION", "EXPORTACION")}
    for month, op in ((1, None), (7, "EXPORTACION")):
        label = op or "ALL"
        block = [(r.panel, r.label, r.value, r["rank"]) for r in every if r.mes == month and r.operacion == label]
        alone = raw_checks.raw_month_verification(raw, 2025, month, op).collect()
        assert _round(block) == _round(alone)
