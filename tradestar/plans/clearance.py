"""What waits for clearance: per customs office and day, and the declarations to chase."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.plans.reports import DEFAULT_YEAR, TOTAL
from tradestar.plans.star import Star


def open_declarations_by_day(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Open items, their declarations and FOB per customs office on each day of the year.

    An item is open from its registration date until the day before its
    clearance date. Each stay is two events, one that adds and one that takes
    away, so the work grows with the items and not with the days they wait;
    running sums over a year's events per office give the days. Stays of one
    declaration at one office are merged first, as it counts once a day.
    """
    first, end = f"DATE'{year}-01-01'", f"DATE'{year + 1}-01-01'"
    counted = star.items(None).where("oficializacion IS NOT NULL")
    stays = counted.selectExpr(
        "aduana_key", "despacho_id", "fob_usd",
        f"greatest(oficializacion, {first}) AS since", f"least(coalesce(cancelacion, {end}), {end}) AS until",
    ).where("since < until")

    day = Window.partitionBy("aduana_key", "despacho_id").orderBy("since", "until")
    spans = stays.where("despacho_id IS NOT NULL").select("aduana_key", "despacho_id", "since", "until").distinct()
    latest = F.max("until").over(day.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("fresh", F.coalesce((F.col("since") > latest).cast("int"), F.lit(1)))
    spans = spans.withColumn("span", F.sum("fresh").over(day.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("aduana_key", "despacho_id", "span").agg(F.min("since").alias("since"), F.max("until").alias("until"))

    steps = """stack(2, since, 1, until, -1) AS (dia, step)"""
    events = (
        stays.selectExpr("aduana_key", "fob_usd", steps).selectExpr("aduana_key", "dia", "step AS items", "0 AS declarations", "step * fob_usd AS fob")
        .unionByName(spans.selectExpr("aduana_key", steps).selectExpr("aduana_key", "dia", "0 AS items", "step AS declarations", "0 AS fob"))
        .groupBy("aduana_key", "dia").agg(F.sum("items").alias("items"), F.sum("declarations").alias("declarations"), F.sum("fob").alias("fob"))
    )
    offices = counted.select("aduana_key").distinct()
    days = offices.selectExpr("aduana_key", f"explode(sequence({first}, {end} - INTERVAL 1 DAY)) AS dia", "0 AS items", "0 AS declarations", "0 AS fob")
    changes = days.unionByName(events).groupBy("aduana_key", "dia").agg(*[F.sum(c).alias(c) for c in ("items", "declarations", "fob")])
    so_far = Window.partitionBy("aduana_key").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("aduana_key", "dia", *[F.sum(c).over(so_far).alias(c) for c in ("items", "declarations", "fob")]).where(f"dia < {end}")
    return star.attach(totals, "dim_aduana", {"aduana": "aduana_nombre"}).select(
        "aduana", "dia", F.col("items").cast("long").alias("open_items"),
        F.col("declarations").cast("long").alias("open_declarations"), F.col("fob").cast(TOTAL).alias("open_fob"),
    )


def late_clearance_watchlist(star: Star, year: int = DEFAULT_YEAR, as_of: datetime.date | None = None) -> DataFrame:
    """Declarations of the year without any clearance date, by customs office, the oldest first.

    One clearance date on any line of a declaration, in any file, takes all of
    it off the list. Ages are counted up to ``as_of``, by default the year's last day.
    """
    as_of = as_of or datetime.date(year, 12, 31)
    waiting = star.items(year).where("despacho_id IS NOT NULL").groupBy("aduana_key", "despacho_id").agg(
        F.min("oficializacion").alias("oficializacion"), F.count(F.lit(1)).alias("items"), F.sum("fob_usd").cast(TOTAL).alias("fob_usd")
    )
    cleared = star.fact.where("cancelacion IS NOT NULL").select("despacho_id").distinct()
    listed = star.attach(waiting.join(cleared, "despacho_id", "left_anti"), "dim_aduana", {"aduana": "aduana_nombre"})
    age = F.datediff(F.lit(as_of), "oficializacion").cast("int").alias("age_days")
    return listed.select("aduana", "despacho_id", "oficializacion", age, "items", "fob_usd").orderBy("aduana", F.desc("age_days"), "despacho_id")
