"""Independent recomputation of the monthly dashboard straight from the raw feed.

This path shares no table, flag or dimension with the warehouse: it cleans
the feed itself (keeping unreadable numbers as null), filters on operation
and registration month, keeps each item's first line in file order and
converts VAT with the line's own rate. Comparing it with the warehouse
(:func:`reconcile`) checks the whole load.

Every month and operation filter is computed from one read of the feed:
rows fan out to their filter variants ('ALL' plus their own operation), and
all grouping, top-k and shares run per (variant, month) with windows over
already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestar.functions.sql import convert_currency
from tradestar.operators.keys import nulls_last_key, pick_survivor
from tradestar.plans.silver import clean_feed
from tradestar.plans.star import Star
from tradestar.session import ensure_checkpoint_dir

ALL_OPERATIONS = "ALL"
OPERATION_FILTERS = (None, "IMPORTACION", "EXPORTACION")
TOP_COUNTRIES = 10
TOP_CODES = 5
TOP_OFFICES = 5

ITEM_COLUMNS = (
    "despacho_cifrado", "item", "operacion", "pais_origen", "posicion", "mercaderia", "aduana",
    "fob_dolar", "iva", "cotizacion",
)
PANEL_COLUMNS = ("anio", "mes", "operacion", "panel", "label", "value", "rank")


def _op_label(op: str | None) -> str:
    return ALL_OPERATIONS if op is None else op


def _first_line_order() -> list[Column]:
    return [
        nulls_last_key("source_file"),
        nulls_last_key("despacho_cifrado"),
        nulls_last_key("item"),
        nulls_last_key("numero_subitem"),
        # Lines may tie on all of these; the values themselves then decide, so that reruns agree.
        *[nulls_last_key(c) for c in ITEM_COLUMNS],
    ]


def raw_item_rows(raw: DataFrame, year: int, months=None, ops=OPERATION_FILTERS) -> DataFrame:
    """First line per item for every (operation filter, month), from the raw feed.

    Columns: ``variant`` ('ALL' or the operation), ``mes``, the item columns,
    ``source_file`` and ``iva_usd``. Null key parts count as values.
    """
    clean = clean_feed(raw, bad_number=None).where(F.year("oficializacion") == year)
    if months is not None:
        clean = clean.where(F.month("oficializacion").isin(list(months)))
    wanted = [_op_label(o) for o in ops]
    variants = F.array(*[F.lit(ALL_OPERATIONS)] if None in ops else [], F.col("operacion"))
    fanned = (
        clean.withColumn("mes", F.month("oficializacion"))
        .withColumn("variant", F.explode(F.array_distinct(variants)))
        .where(F.col("variant").isin(wanted))
    )
    values = [c for c in (*ITEM_COLUMNS, "source_file") if c not in ("despacho_cifrado", "item")]
    first = pick_survivor(
        fanned, ["variant", "mes", "despacho_cifrado", "item"], _first_line_order(), values, keep_null_keys=True
    )
    return first.withColumn("iva_usd", F.expr(convert_currency("CAST(iva AS DOUBLE)", "CAST(cotizacion AS DOUBLE)")))


def raw_items(raw: DataFrame, year: int = 2025, month: int = 1, op: str | None = None) -> DataFrame:
    """Independent item list of one month and operation filter."""
    rows = raw_item_rows(raw, year, [month], [op])
    return rows.select(*ITEM_COLUMNS, F.col("iva_usd").cast("double").alias("iva_usd"))


def _ranked(sums: DataFrame, part: list[str], label: str, measure: str, k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.col(measure).desc_nulls_last(), F.col(label).asc())
    return sums.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _kpis(items: DataFrame, part: list[str]) -> DataFrame:
    return items.groupBy(*part).agg(
        F.count(F.lit(1)).alias("items"), F.sum("fob_dolar").alias("fob"), F.sum("iva_usd").alias("iva_usd")
    )


def _top_countries(items: DataFrame, part: list[str], k: int = TOP_COUNTRIES) -> DataFrame:
    sums = (
        items.where(F.col("pais_origen").isNotNull())
        .groupBy(*part, F.col("pais_origen").alias("pais"))
        .agg(F.sum("fob_dolar").alias("fob"))
    )
    return _ranked(sums, part, "pais", "fob", k)


def _top_codes(items: DataFrame, part: list[str], k: int = TOP_CODES) -> DataFrame:
    first_desc = F.min_by(
        "mercaderia", F.struct(F.col("mercaderia").isNull(), *_first_line_order()[:3])
    ).alias("descripcion")
    sums = (
        items.where(F.col("posicion").isNotNull())
        .groupBy(*part, "posicion")
        .agg(F.sum("fob_dolar").alias("fob"), first_desc)
    )
    return _ranked(sums, part, "posicion", "fob", k)


def _office_share(items: DataFrame, part: list[str], k: int = TOP_OFFICES) -> DataFrame:
    sums = items.where(F.col("aduana").isNotNull()).groupBy(*part, "aduana").agg(F.sum("fob_dolar").alias("fob"))
    best = _ranked(sums, part, "aduana", "fob", k)
    total = F.sum("fob").over(Window.partitionBy(*part))
    return best.withColumn("share_pct", F.when(total != 0, F.lit(100.0) * F.col("fob").cast("double") / total.cast("double")))


def raw_kpis(items: DataFrame) -> DataFrame:
    """Item count, FOB and USD VAT of an item list."""
    return items.agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("fob_dolar").cast("decimal(38,8)").alias("fob"),
        F.sum("iva_usd").cast("double").alias("iva_usd"),
    )


def raw_top_countries(items: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The k origin countries with the largest FOB of an item list."""
    return _top_countries(items, [], k).select("pais", F.col("fob").cast("decimal(38,8)").alias("fob"), "rank")


def raw_top_tariff_codes(items: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """The k tariff codes with the largest FOB, each with its first description.

    ``items`` must carry ``source_file`` (as :func:`raw_item_rows` gives).
    """
    return _top_codes(items, [], k).select(
        "posicion", "descripcion", F.col("fob").cast("decimal(38,8)").alias("fob"), "rank"
    )


def raw_office_share(items: DataFrame, k: int = TOP_OFFICES) -> DataFrame:
    """The k offices with the largest FOB and their shares of those k."""
    return _office_share(items, [], k).select(
        "aduana", F.col("fob").cast("decimal(38,8)").alias("fob"), "share_pct", "rank"
    )


def _grid(spark, year: int, months, ops) -> DataFrame:
    """Every (anio, mes, operacion) asked for, so empty months still report."""
    return (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(m) for m in months])).alias("mes"))
        .select(F.lit(year).alias("anio"), "mes", F.explode(F.array(*[F.lit(_op_label(o)) for o in ops])).alias("operacion"))
    )


def dashboard_panels(items: DataFrame, grid: DataFrame, year: int, with_descriptions: bool) -> DataFrame:
    """Dashboard rows per (mes, operacion) from an item list, in one grouping-sets pass.

    ``items`` has mes, operacion, pais_origen, posicion, aduana, fob_dolar,
    iva_usd (and, ``with_descriptions``, mercaderia, source_file,
    despacho_cifrado, item). One aggregate gives the month totals and the
    sums per country, tariff code and office; each block then ranks its own
    small rows. ``grid`` lists every (anio, mes, operacion) that must report,
    so a month without items still gives its item count of 0.
    """
    first_desc = (
        "min_by(mercaderia, named_struct('n', mercaderia IS NULL, 'f', source_file IS NULL, 'fv', source_file, "
        "'d', despacho_cifrado IS NULL, 'dv', despacho_cifrado, 'i', item IS NULL, 'iv', item))"
        if with_descriptions
        else "CAST(NULL AS STRING)"
    )
    rank = "CAST(row_number() OVER (PARTITION BY mes, operacion ORDER BY fob DESC NULLS LAST, {0}) AS INT)"
    grouped = f"""
    SELECT mes, operacion, pais_origen AS pais, posicion, aduana, grouping_id() AS gid,
           count(1) AS items, sum(fob_dolar) AS fob, sum(iva_usd) AS iva_usd, {first_desc} AS descripcion
    FROM {{items}}
    GROUP BY GROUPING SETS ((mes, operacion), (mes, operacion, pais_origen), (mes, operacion, posicion),
                            (mes, operacion, aduana))
"""
    # A few rows per month, stored once so that the panels below don't each repeat the aggregate.
    ensure_checkpoint_dir(items.sparkSession)
    grouped = items.sparkSession.sql(grouped, items=items).checkpoint()
    query = f"""
WITH g AS (SELECT * FROM {{g}}), kpis AS (
    SELECT x.anio, x.mes, x.operacion, coalesce(g.items, 0) AS items, g.fob, g.iva_usd
    FROM {{grid}} AS x LEFT JOIN (SELECT * FROM g WHERE gid = 7) AS g ON x.mes = g.mes AND x.operacion = g.operacion
), countries AS (
    SELECT mes, operacion, pais AS label, fob, {rank.format('pais')} AS rank FROM g WHERE gid = 3 AND pais IS NOT NULL
), codes AS (
    SELECT mes, operacion, posicion AS label, fob, {rank.format('posicion')} AS rank
    FROM g WHERE gid = 5 AND posicion IS NOT NULL
), offices AS (
    SELECT mes, operacion, aduana AS label, fob, {rank.format('aduana')} AS rank FROM g WHERE gid = 6 AND aduana IS NOT NULL
), kept_offices AS (
    SELECT *, CASE WHEN sum(fob) OVER (PARTITION BY mes, operacion) <> 0
                   THEN 100.0 * CAST(fob AS DOUBLE) / CAST(sum(fob) OVER (PARTITION BY mes, operacion) AS DOUBLE) END
               AS share
    FROM offices WHERE rank <= {TOP_OFFICES}
)
SELECT anio, mes, operacion, p.panel, CAST(NULL AS STRING) AS label, p.value, CAST(NULL AS INT) AS rank
FROM kpis LATERAL VIEW inline(array(
    named_struct('panel', 'items', 'value', CAST(items AS DOUBLE)),
    named_struct('panel', 'fob', 'value', CAST(fob AS DOUBLE)),
    named_struct('panel', 'iva_usd', 'value', CAST(iva_usd AS DOUBLE)))) p
UNION ALL
SELECT {year}, mes, operacion, 'top_countries', label, CAST(fob AS DOUBLE), rank FROM countries WHERE rank <= {TOP_COUNTRIES}
UNION ALL
SELECT {year}, mes, operacion, 'top_tariff_codes', label, CAST(fob AS DOUBLE), rank FROM codes WHERE rank <= {TOP_CODES}
UNION ALL
SELECT {year}, mes, operacion, 'office_share', label, share, rank FROM kept_offices
"""
    out = items.sparkSession.sql(query, g=grouped, grid=grid)
    return out.selectExpr(
        "CAST(anio AS INT) AS anio", "CAST(mes AS INT) AS mes", "operacion", "panel", "label", "value", "rank"
    )


def raw_dashboard(raw: DataFrame, year: int = 2025, months=range(1, 13), ops=OPERATION_FILTERS) -> DataFrame:
    """Raw-feed dashboard rows (anio, mes, operacion, panel, label, value, rank) for every month and filter."""
    months = list(months)
    ops = list(ops)
    items = raw_item_rows(raw, year, months, ops).drop("operacion").withColumnRenamed("variant", "operacion")
    return dashboard_panels(items, _grid(raw.sparkSession, year, months, ops), year, with_descriptions=True)


def raw_month_verification(raw: DataFrame, year: int = 2025, month: int = 1, op: str | None = None) -> DataFrame:
    """Raw-feed dashboard of one month and operation filter: (panel, label, value, rank)."""
    return raw_dashboard(raw, year, [month], [op]).select("panel", "label", "value", "rank")


def raw_verification_all_months(raw: DataFrame, year: int = 2025) -> DataFrame:
    """Raw-feed dashboard for all twelve months and the three operation filters, one read."""
    return raw_dashboard(raw, year)


def gold_dashboard(star: Star, year: int = 2025, months=range(1, 13), ops=OPERATION_FILTERS) -> DataFrame:
    """The same figures as :func:`raw_dashboard`, computed from the warehouse (ITEMS(year))."""
    months = list(months)
    ops = list(ops)
    rows = star.items(year).where(F.month("oficializacion").isin(months))
    rows = star.attach(rows, "dim_operacion", {"op_desc": "operacion_desc"})
    rows = star.attach(rows, "dim_pais", {"pais_origen": "pais_nombre"})
    rows = star.attach(rows, "dim_producto", {"posicion": "posicion_ncm"})
    rows = star.attach(rows, "dim_aduana", {"aduana": "aduana_nombre"})
    wanted = [_op_label(o) for o in ops]
    variants = F.array(*[F.lit(ALL_OPERATIONS)] if None in ops else [], F.col("op_desc"))
    items = (
        rows.withColumn("mes", F.month("oficializacion"))
        .withColumn("operacion", F.explode(F.array_distinct(variants)))
        .where(F.col("operacion").isin(wanted))
        .select(
            "mes", "operacion", "pais_origen", "posicion", "aduana",
            F.col("fob_usd").alias("fob_dolar"), F.col("impuesto_iva_real_usd").alias("iva_usd"),
        )
    )
    return dashboard_panels(items, _grid(star.fact.sparkSession, year, months, ops), year, with_descriptions=False)


# Allowed |gold − raw|: VAT per item of the month, shares, everything else exact.
VAT_TOLERANCE_PER_ITEM = 0.005
SHARE_TOLERANCE = 1e-9


def reconcile(raw: DataFrame, star: Star, year: int = 2025, months=range(1, 13), ops=OPERATION_FILTERS) -> DataFrame:
    """Raw-feed figures against warehouse figures, per (anio, mes, operacion, panel, label)."""
    keys = ["anio", "mes", "operacion", "panel", "label"]
    raw_side = raw_dashboard(raw, year, months, ops).select(
        *keys, F.col("value").alias("raw_value"), F.lit(True).alias("raw_has")
    )
    gold_side = gold_dashboard(star, year, months, ops).select(
        *keys, F.col("value").alias("gold_value"), F.lit(True).alias("gold_has")
    )
    cond = [raw_side[k].eqNullSafe(gold_side[k]) for k in keys]
    joined = raw_side.join(gold_side, cond, "full_outer").select(
        *[F.coalesce(raw_side[k], gold_side[k]).alias(k) for k in keys], "raw_value", "gold_value", "raw_has", "gold_has"
    )
    month_items = F.max(F.when(F.col("panel") == "items", F.col("raw_value"))).over(
        Window.partitionBy("anio", "mes", "operacion")
    )
    diff = F.col("gold_value") - F.col("raw_value")
    tolerance = (
        F.when(F.col("panel") == "iva_usd", F.lit(VAT_TOLERANCE_PER_ITEM) * F.coalesce(month_items, F.lit(0.0)))
        .when(F.col("panel") == "office_share", F.lit(SHARE_TOLERANCE))
        .otherwise(F.lit(0.0))
    )
    # Both sides must report the figure; two empty sums (a month without
    # items) agree, a value on one side only does not.
    agree = F.when(F.col("raw_value").isNull() & F.col("gold_value").isNull(), True).otherwise(
        F.coalesce(F.abs(diff) <= tolerance, F.lit(False))
    )
    within = F.coalesce(F.col("raw_has"), F.lit(False)) & F.coalesce(F.col("gold_has"), F.lit(False)) & agree
    return joined.select(*keys, "raw_value", "gold_value", diff.alias("difference"), within.alias("within_tolerance"))


def reconcile_raw_vs_gold(raw: DataFrame, star: Star, year: int = 2025, month: int = 1, op: str | None = None) -> DataFrame:
    """Reconciliation of one month and operation filter: (panel, label, raw, gold, difference, within_tolerance)."""
    return reconcile(raw, star, year, [month], [op]).drop("anio", "mes", "operacion")


def reconcile_all_months(raw: DataFrame, star: Star, year: int = 2025) -> DataFrame:
    """Reconciliation for every month of the year and the three operation filters."""
    return reconcile(raw, star, year)
