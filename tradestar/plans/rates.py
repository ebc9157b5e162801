"""VAT in USD where the feed lacks an exchange rate: the latest earlier rate stands in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.functions import sql
from tradestar.plans.fact import MONEY
from tradestar.plans.reports import DEFAULT_YEAR
from tradestar.plans.star import Star


def daily_rates(star: Star) -> DataFrame:
    """(fecha, rate_date, rate): the exchange rate known on each registration date, and the date it is from.

    A date's own rate is the median of its items' usable rates, the lower of
    the two middle ones if their number is even. A date without one has the
    latest earlier rate. There is one row per date, so the running last value
    orders a calendar, not the lines.
    """
    usable = F.when(F.col("tasa_valoracion") > 0, F.col("tasa_valoracion"))
    dated = star.items(None).where("oficializacion IS NOT NULL").select(F.col("oficializacion").alias("fecha"), usable.alias("usable"))
    own = dated.groupBy("fecha").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY usable)").cast(MONEY).alias("own"))
    so_far = Window.orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("own").isNotNull(), F.struct("fecha", "own")), ignorenulls=True).over(so_far).alias("latest")
    return own.select("fecha", latest).select("fecha", F.col("latest.fecha").alias("rate_date"), F.col("latest.own").alias("rate"))


def vat_with_repaired_rates(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """VAT in USD of each item of the year as stored, and with missing exchange rates repaired.

    ``repaired`` marks items whose own rate is null, zero or negative. They
    take the rate of their registration date or the latest one before it
    (:func:`daily_rates`); without any, rate and repaired VAT are null.
    """
    items = star.items(year).withColumn("repaired", ~F.coalesce(F.col("tasa_valoracion") > 0, F.lit(False)))
    rated = items.join(daily_rates(star), F.col("oficializacion") == F.col("fecha"), "left")
    vat = sql.round_half_up(sql.convert_currency("impuesto_iva", "rate"), 2, MONEY)
    return rated.selectExpr(
        "despacho_id", "item_nro", "oficializacion", "repaired",
        "CASE WHEN repaired THEN rate_date ELSE oficializacion END AS rate_date",
        f"CAST(CASE WHEN repaired THEN rate ELSE tasa_valoracion END AS {MONEY}) AS rate_used",
        "impuesto_iva_real_usd AS vat_usd",
        f"CAST(CASE WHEN repaired THEN {vat} ELSE impuesto_iva_real_usd END AS {MONEY}) AS vat_usd_repaired",
    )
