"""Tariff codes that are often declared together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.plans.star import Star
from tradestar.session import ensure_checkpoint_dir


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """(items, n): every set of items, singles included, that ``least`` or more baskets hold.

    ``baskets`` has (basket, item), each pair once. Sets grow by one item per
    step, from two frequent ones that differ in their last item alone, and only
    if all their parts are frequent too. Each step keeps which baskets hold which
    sets, so it looks at a basket's frequent sets and not at its items again.
    """
    held = baskets.select("basket", F.array("item").alias("items"))
    count = lambda rows: rows.groupBy("items").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    frequent = count(held).checkpoint()
    found, size = frequent, 1
    head, last = (lambda side: F.slice(f"{side}.items", 1, size - 1)), (lambda side: F.element_at(f"{side}.items", -1))
    while not frequent.isEmpty():
        held = held.join(frequent.select("items"), "items", "left_semi").checkpoint()
        grown = F.concat("a.items", F.array(last("b"))).alias("items")
        follows = (head("a") == head("b")) & (last("a") < last("b"))
        candidates = frequent.alias("a").join(frequent.alias("b"), follows).select(grown)
        if size > 1:
            parts = F.transform(F.sequence(F.lit(1), F.lit(size + 1)), lambda i: F.concat(F.slice("items", F.lit(1), i - 1), F.slice("items", i + 1, F.lit(size + 1))))
            whole = candidates.select("items", F.explode(parts).alias("part")).join(frequent.select(F.col("items").alias("part")), "part")
            candidates = whole.groupBy("items").count().where(F.col("count") == size + 1).select("items")
        together = held.alias("a").join(held.alias("b"), (F.col("a.basket") == F.col("b.basket")) & follows).select("a.basket", grown)
        held = together.join(candidates, "items", "left_semi") if size > 1 else together
        size += 1
        frequent = count(held).checkpoint()
        found = found.unionByName(frequent)
    return found


def codes_declared_together(star: Star, least_declarations: int = 5, least_share: float = 0.0005) -> DataFrame:
    """Sets of two or more tariff codes that occur together in one declaration, with support and lift.

    A set counts from ``least_declarations`` declarations and ``least_share`` of
    all those with a code. Lift compares how often a set occurs with how often it
    would if its codes had nothing to do with each other.
    """
    ensure_checkpoint_dir(star.fact.sparkSession)
    rows = star.attach(star.fact.select("despacho_id", "producto_key"), "dim_producto", {"item": "posicion_ncm"}, how="inner")
    baskets = rows.where("despacho_id IS NOT NULL AND item IS NOT NULL").select(F.col("despacho_id").alias("basket"), "item").distinct().checkpoint()
    n = baskets.select("basket").distinct().count()
    sets = frequent_sets(baskets, max(least_declarations, math.ceil(least_share * n - 1e-9)))
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("n") / n).alias("share"))
    larger = sets.where("size(items) > 1")
    by_chance = larger.select("items", "n", F.explode("items").alias("item")).join(single, "item").groupBy("items", "n").agg(F.product("share").alias("by_chance"))
    return by_chance.select(
        F.array_join("items", " + ").alias("codes"), F.size("items").alias("size"), F.col("n").alias("declarations"),
        (100.0 * F.col("n") / n).alias("support_pct"), (F.col("n") / n / F.col("by_chance")).alias("lift"),
    )
