"""Aggregation, ranking and share operators used by the reports and audits."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestar.functions.columns import as_column


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows in ``order`` with a 1..k rank.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best and
    only those reach the final sort, so the input is never fully sorted.
    ``order`` should end with the group key so ties are decided.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def share_of_total(value, part: Sequence[str] = ()) -> Column:
    """100 × value ÷ the sum of value over ``part`` (the whole frame when empty).

    For aggregated, small frames only: the window has no partition key when
    ``part`` is empty.
    """
    v = as_column(value).cast("double")
    total = F.sum(v).over(Window.partitionBy(*part)) if part else F.sum(v).over(Window.partitionBy())
    return F.when(total != 0, F.lit(100.0) * v / total)


#: Steps per factor of e that values are counted in before a median is looked for.
MEDIAN_STEPS = 1024


def median_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, rows, median): the exact median of positive doubles per key.

    No key's values are gathered in one place. They are counted in narrow
    logarithmic steps, and only the steps that hold the middle are sorted.
    """
    step = F.floor(F.log(value) * MEDIAN_STEPS).alias("step")
    values = df.groupBy(key, F.col(value).alias("value"), step).agg(F.count(F.lit(1)).alias("n"))
    steps = values.groupBy(key, "step").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy(key).orderBy("step")) - F.col("n")
    steps = steps.select("*", before.alias("before"), F.sum("n").over(Window.partitionBy(key)).alias("rows"))
    # Both ranks are the same for an odd number of rows.
    steps = steps.selectExpr("*", "(rows + 1) div 2 AS low", "rows div 2 + 1 AS high")
    middle = steps.where("before < high AND before + n >= low").drop("n")
    reached = F.col("before") + F.sum("n").over(Window.partitionBy(key, "step").orderBy("value"))
    ranked = values.join(middle, [key, "step"]).withColumn("reached", reached)
    ends = [F.min(F.when(F.col("reached") >= F.col(rank), F.col("value"))) for rank in ("low", "high")]
    return ranked.groupBy(key).agg(F.first("rows").alias("rows"), ((ends[0] + ends[1]) / 2).alias("median"))


def collapse_long_tail(
    df: DataFrame,
    part: str,
    label: str,
    value: str,
    other_label: str,
    min_pct: float = 1.0,
) -> DataFrame:
    """Per ``part``: keep labels whose share is ≥ ``min_pct``, fold the rest into one row.

    The folded row is emitted only when its summed value is positive. Returns
    ``part, label, value, share_pct, total`` where ``total`` is the part's sum.
    """
    w = Window.partitionBy(part)
    # Compared as decimals, so that a share of exactly min_pct is kept.
    enough = (F.col("total") > 0) & (F.col(value) * 100 >= F.col("total") * F.lit(Decimal(str(min_pct))))
    with_share = df.withColumn("total", F.sum(value).over(w)).withColumn("__kept", F.coalesce(enough, F.lit(False)))
    kept = with_share.where("__kept").select(part, label, value, "total")
    tail = (
        with_share.where("not __kept")
        .groupBy(part)
        .agg(F.sum(value).alias(value), F.first("total").alias("total"))
        .where(F.col(value) > 0)
        .select(part, F.lit(other_label).alias(label), value, "total")
    )
    out = kept.unionByName(tail)
    return out.withColumn(
        "share_pct", F.when(F.col("total") != 0, F.lit(100.0) * F.col(value).cast("double") / F.col("total").cast("double"))
    ).select(part, label, value, "share_pct", "total")


def unpivot_measures(df: DataFrame, columns: dict[str, str], name_col: str, value_col: str) -> DataFrame:
    """Turn one row of totals into (name, value) rows, dropping null or non-positive values.

    ``columns`` maps the label to emit to the source column.
    """
    staged = df.select(*[F.col(src).cast("double").alias(lbl) for lbl, src in columns.items()])
    long = staged.unpivot([], list(columns), name_col, value_col)
    return long.where(F.col(value_col) > 0)

