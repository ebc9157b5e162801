"""Distinct counts for any range of months, from summaries that are stored once per office and month.

A summary is a sketch: a few kilobytes from which the number of different
values can be estimated, and two of which merge into that of both months. So a
value that occurs in several months still counts once, and no range reads the
lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.plans.reports import DEFAULT_YEAR

#: Registers of a sketch, as a power of 2: a standard error of about 0.6%.
PRECISION = 15


def monthly_summaries(silver: DataFrame) -> DataFrame:
    """(aduana, anio_mes, items, codes): sketches of the items and tariff codes of each office and month."""
    item = F.concat("despacho_cifrado", F.lit(":"), F.col("item").cast("string"))
    dated = silver.where("oficializacion IS NOT NULL")
    return dated.groupBy("aduana", F.date_format("oficializacion", "yyyy-MM").alias("anio_mes")).agg(
        F.hll_sketch_agg(item, PRECISION).alias("items"), F.hll_sketch_agg("posicion", PRECISION).alias("codes")
    )


def distinct_items_by_period(summaries: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Estimated distinct items and tariff codes per office for every range of whole months of the year."""
    months = [f"{year}-{m:02d}" for m in range(1, 13)]
    listed = F.array(*map(F.lit, months))
    own = summaries.where(F.col("anio_mes").isin(months))
    own = own.withColumn("first_month", F.explode(F.filter(listed, lambda m: m <= F.col("anio_mes"))))
    own = own.withColumn("last_month", F.explode(F.filter(listed, lambda m: m >= F.col("anio_mes"))))
    estimate = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double")
    return own.groupBy("aduana", "first_month", "last_month").agg(estimate("items").alias("items_approx"), estimate("codes").alias("codes_approx"))
