"""What trade agreements cost in import duty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.functions import sql
from tradestar.functions.text import NO_AGREEMENT
from tradestar.plans.dimensions import AGREEMENT
from tradestar.plans.fact import MONEY, item_lines
from tradestar.plans.reports import DEFAULT_YEAR, TOTAL
from tradestar.plans.star import Star


def duty_forgone_by_agreement(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Duty that imports under each agreement paid, and what they would have paid at their codes' normal rates.

    A tariff code's normal rate is the duty of its items without an agreement
    over their taxable value. Items of codes without such a rate are counted
    as ``unrated_items`` and left out of the amounts. Lines are summed per
    code and agreement first, so the rates are found over those few rows.
    """
    imports = star.dims["dim_operacion"].where("es_importacion")
    items = item_lines(star.silver, year).where("posicion IS NOT NULL").join(imports, F.expr("operacion = operacion_desc"), "left_semi")
    sums = items.groupBy("posicion", F.expr(f"coalesce({AGREEMENT.probe}, {sql.lit(NO_AGREEMENT)})").alias("agreement")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.expr(sql.round_half_up("derecho", 2, MONEY))).alias("duty"),
        F.sum("imponible_gs").cast("double").alias("base"),
    )
    normal = F.col("agreement") == NO_AGREEMENT
    of_code = lambda c: F.sum(F.when(normal, F.col(c))).over(Window.partitionBy("posicion")).cast("double")
    rated = sums.withColumn("rate", of_code("duty") / F.nullif(of_code("base"), F.lit(0.0))).where(~normal)
    has_rate = F.col("rate").isNotNull()
    total = lambda c, dtype: F.coalesce(F.sum(F.when(has_rate, c)), F.lit(0)).cast(dtype)
    return rated.groupBy(F.col("agreement").alias("acuerdo")).agg(
        F.sum("items").alias("items"),
        F.sum(F.when(has_rate, 0).otherwise(F.col("items"))).alias("unrated_items"),
        total(F.col("duty"), TOTAL).alias("duty_gs"),
        total(F.col("base") * F.col("rate"), "double").alias("normal_duty_gs"),
    ).withColumn("duty_forgone_gs", F.col("normal_duty_gs") - F.col("duty_gs").cast("double"))
