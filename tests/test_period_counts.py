"""Estimates from stored monthly summaries against exact counts over the lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradestar import jobs


def test_every_range_is_within_five_percent(spark, mid_dir):
    found = {(r.aduana, r.first_month, r.last_month): (r.items_approx, r.codes_approx) for r in jobs.distinct_items_by_period(spark, mid_dir).collect()}
    month = F.date_format("oficializacion", "yyyy-MM").alias("month")
    lines = jobs.load_silver_staging(spark, mid_dir).select("aduana", month, "despacho_cifrado", "item", "posicion").distinct().collect()
    items, codes, offices = {}, {}, set()
    for r in lines:
        if r.month and r.month.startswith("2025"):
            offices.add(r.aduana)
            for first in range(1, int(r.month[5:]) + 1):
                for last in range(int(r.month[5:]), 13):
                    key = (r.aduana, f"2025-{first:02d}", f"2025-{last:02d}")
                    items.setdefault(key, set()).add((r.despacho_cifrado, r.item) if r.despacho_cifrado is not None and r.item is not None else None)
                    codes.setdefault(key, set()).add(r.posicion)
    assert found.keys() == items.keys() and None in offices | {None}
    for exact, i in ((items, 0), (codes, 1)):
        for key, values in exact.items():
            n = len(values - {None})
            assert abs(found[key][i] - n) <= 0.05 * n
