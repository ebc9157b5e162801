"""Lasting changes of a tariff code's import price per kilogram."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.plans.star import Star

SHIFTS = "posicion string, anio_mes string, price_before double, price_after double, change_pct double"


def best_levels(values: np.ndarray, penalty: float) -> list[int]:
    """Where the levels start that fit the values best, 0 included.

    A division costs its squared distances from each level's mean, and
    ``penalty`` for every level after the first; of equally good ones the one
    with the fewest levels wins.
    """
    n = len(values)
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values**2)]
    best, start = [(0.0, 0)], [0]
    for end in range(1, n + 1):
        low = np.arange(end)
        spread = np.maximum(0, squares[end] - squares[low] - (sums[end] - sums[low]) ** 2 / (end - low))
        # Rounding must not decide between equal costs.
        costs = [(round(best[i][0] + s + (penalty if i else 0), 12), best[i][1] + 1, i) for i, s in enumerate(spread.tolist())]
        cost, levels, i = min(costs)
        best.append((cost, levels))
        start.append(i)
    cuts = [start[n]]
    while cuts[-1]:
        cuts.append(start[cuts[-1]])
    return cuts[::-1]


def price_level_shifts(star: Star, penalty: float = 0.25) -> DataFrame:
    """Months in which a tariff code's import price moved to a new level, and by how much.

    The lines are first summed per code and month, so a code reaches its task as
    one row per month, however many items it has.
    """
    items = star.items(None).where("oficializacion IS NOT NULL AND fob_usd > 0 AND kilo_neto > 0")
    items = star.attach(items, "dim_operacion", {"importacion": "es_importacion"}, how="inner").where("importacion")
    items = star.attach(items, "dim_producto", {"posicion": "posicion_ncm"}, how="inner")
    months = items.groupBy("posicion", F.date_format("oficializacion", "yyyy-MM").alias("anio_mes")).agg(
        (F.sum("fob_usd").cast("double") / F.sum("kilo_neto").cast("double")).alias("price")
    )

    def shifts(code: pd.DataFrame) -> pd.DataFrame:
        code = code.sort_values("anio_mes")
        values = np.log(code["price"].to_numpy())
        starts = best_levels(values, penalty)
        means = np.exp([part.mean() for part in np.split(values, starts[1:])])
        return pd.DataFrame({
            "posicion": code["posicion"].iloc[0], "anio_mes": code["anio_mes"].to_numpy()[starts[1:]], "price_before": means[:-1],
            "price_after": means[1:], "change_pct": 100 * (means[1:] / means[:-1] - 1),
        })

    return months.groupBy("posicion").applyInPandas(shifts, SHIFTS)
