"""Business reports over the star schema.

Every report counts each item once (flagged rows only) and filters on the
registration date, not on the file an event arrived in. ITEMS(Y) below means
flagged fact rows registered in year Y. Aggregates are partial-then-final,
top-k lists are ``TakeOrderedAndProject`` and labels come from broadcast
dimension joins, so the only shuffle of fact-sized data is the grouped
aggregate's (already combined) partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.functions.numeric import safe_ratio
from tradestar.functions.text import (
    CHANNEL_NAMES,
    NO_AGREEMENT,
    decode_labels,
    default_label,
    format_money,
    truncate_text,
)
from tradestar.operators.aggregates import collapse_long_tail, median_by_key, share_of_total, top_k, unpivot_measures
from tradestar.plans.fact import item_lines
from tradestar.plans.star import Star

DEFAULT_YEAR = 2025
TOTAL = "decimal(28,2)"
OTHER_AGREEMENTS = "Otros acuerdos"
IMPORT = "IMPORTACION"
EXPORT = "EXPORTACION"
PRODUCT_LABEL_LENGTH = 45

# Share of the gross weight that packaging makes up, compared as decimals: more than 20 or 10 percent.
PACKAGING_BAND = """CASE WHEN embalaje * 100 > kilo_bruto * 20 THEN 'intensive'
                         WHEN embalaje * 100 > kilo_bruto * 10 THEN 'moderate' ELSE 'light' END"""

# Taxes of the composition report: label and fact column (guaraníes).
TAXES = {"Derecho": "impuesto_derecho", "IVA": "impuesto_iva", "ISC": "impuesto_isc", "Renta": "anticipo_renta"}


def _sum(col: str, alias: str, dtype: str = TOTAL):
    return F.sum(col).cast(dtype).alias(alias)


def total_fob(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sum of FOB over ITEMS(year); null when there are none."""
    return star.items(year).agg(_sum("fob_usd", "total_fob"))


def total_vat_usd(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sum of the stored, per-row rounded USD VAT over ITEMS(year)."""
    return star.items(year).agg(_sum("impuesto_iva_real_usd", "total_iva_usd"))


def monthly_fob(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """FOB per registration month of ITEMS(year), in date order; empty months absent."""
    cols = {"anio": "anio", "mes_numero": "mes_numero", "mes_nombre": "mes_nombre", "anio_mes": "anio_mes"}
    rows = star.attach(star.items(year), "dim_fecha", cols)
    return (
        rows.groupBy(*cols)
        .agg(_sum("fob_usd", "fob"))
        .orderBy("anio", "mes_numero")
        .select("anio", "mes_numero", "mes_nombre", "anio_mes", "fob")
    )


def _fob_by_label(star: Star, rows: DataFrame, dim_name: str, attr: str, label: str) -> DataFrame:
    labelled = star.attach(rows, dim_name, {label: attr})
    return labelled.where(F.col(label).isNotNull()).groupBy(label).agg(_sum("fob_usd", "fob"))


def top_origin_countries(star: Star, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The k origin countries with the largest FOB over ITEMS(year), ties by name."""
    sums = _fob_by_label(star, star.items(year), "dim_pais", "pais_nombre", "pais")
    return top_k(sums, [F.col("fob").desc(), F.col("pais").asc()], k)


def top_products(star: Star, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The k goods descriptions with the largest FOB; codes sharing a description merge."""
    sums = _fob_by_label(star, star.items(year), "dim_producto", "mercaderia", "mercaderia")
    best = top_k(sums, [F.col("fob").desc(), F.col("mercaderia").asc()], k)
    return best.select(
        "mercaderia", truncate_text("mercaderia", PRODUCT_LABEL_LENGTH, "...").alias("label"), "fob", "rank"
    )


def customs_office_share(star: Star, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The k offices with the largest FOB and each one's share of those k."""
    sums = _fob_by_label(star, star.items(year), "dim_aduana", "aduana_nombre", "aduana")
    best = top_k(sums, [F.col("fob").desc(), F.col("aduana").asc()], k)
    return best.select("aduana", "fob", share_of_total("fob").alias("share_pct"), "rank")


# Dashboard panels computed from one grouping-sets aggregate:
# panel → (grouping column, rows kept).
_DASHBOARD_RANKED = {"top_origins": ("pais", 10), "top_products": ("mercaderia", 5), "office_share": ("aduana", 5)}


def dashboard_dataset(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """The six dashboard panels as (panel, label, value, rank) rows.

    All panels come from one pass over ITEMS(year): the four labels are
    attached by broadcast joins and one ``GROUPING SETS`` aggregate yields
    the totals, the months, and the sums per country, description and
    office at once; each panel then ranks its own (small) rows.
    """
    rows = star.items(year)
    rows = star.attach(rows, "dim_fecha", {"anio_mes": "anio_mes"})
    rows = star.attach(rows, "dim_pais", {"pais": "pais_nombre"})
    rows = star.attach(rows, "dim_producto", {"mercaderia": "mercaderia"})
    rows = star.attach(rows, "dim_aduana", {"aduana": "aduana_nombre"})
    query = f"""
WITH summed AS (
    SELECT anio_mes, pais, mercaderia, aduana, fob_usd, impuesto_iva_real_usd FROM {{rows}}
    -- Gives the totals their row when the year has no items.
    UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL
), g AS (
    SELECT coalesce(anio_mes, pais, mercaderia, aduana) AS label, grouping_id(anio_mes, pais, mercaderia, aduana) AS gid,
           CAST(sum(fob_usd) AS {TOTAL}) AS fob, CAST(sum(impuesto_iva_real_usd) AS {TOTAL}) AS vat
    FROM summed
    GROUP BY GROUPING SETS ((), (anio_mes), (pais), (mercaderia), (aduana))
), panels AS (
    SELECT p.panel, g.label, p.value FROM g LATERAL VIEW inline(CASE gid
        WHEN 15 THEN array(named_struct('panel', 'total_fob', 'value', fob), named_struct('panel', 'total_vat_usd', 'value', vat))
        ELSE array(named_struct('panel', CASE gid WHEN 7 THEN 'monthly_fob' WHEN 11 THEN 'top_origins'
            WHEN 13 THEN 'top_products' ELSE 'office_share' END, 'value', fob)) END) p
    WHERE gid = 15 OR label IS NOT NULL
), ranked AS (
    SELECT *, CAST(CASE
        WHEN panel = 'monthly_fob' THEN row_number() OVER (PARTITION BY panel ORDER BY label)
        WHEN label IS NOT NULL THEN row_number() OVER (PARTITION BY panel ORDER BY value DESC, label)
    END AS INT) AS rank
    FROM panels
)
SELECT panel, label, value, rank FROM ranked
WHERE rank IS NULL OR panel = 'monthly_fob'
   OR rank <= CASE panel {' '.join(f"WHEN '{p}' THEN {k}" for p, (_, k) in _DASHBOARD_RANKED.items())} END
"""
    # One panel per row of the grouping sets, so the panel windows are small.
    return star.fact.sparkSession.sql(query, rows=rows)


def import_export_split(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Item count and FOB per operation with shares; null operations left out."""
    rows = star.attach(star.items(year), "dim_operacion", {"operacion": "operacion_desc"})
    sums = (
        rows.where(F.col("operacion").isNotNull())
        .groupBy("operacion")
        .agg(F.count(F.lit(1)).alias("items"), _sum("fob_usd", "fob"))
    )
    return sums.select(
        "operacion", "items", "fob", share_of_total("items").alias("items_pct"), share_of_total("fob").alias("fob_pct")
    )


def tax_composition(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """USD totals of the four taxes on imports (rate > 0), each divided by its row's rate."""
    rows = star.attach(star.items(year), "dim_operacion", {"operacion": "operacion_desc"})
    imports = rows.where((F.col("operacion") == IMPORT) & (F.col("tasa_valoracion") > 0))
    rate = F.col("tasa_valoracion").cast("double")
    sums = imports.agg(*[F.sum(F.col(src).cast("double") / rate).alias(src) for src in TAXES.values()])
    taxes = unpivot_measures(sums, TAXES, "tributo", "amount_usd")
    total = F.sum("amount_usd").over(Window.partitionBy())
    return taxes.select(
        "tributo", "amount_usd", (F.lit(100.0) * F.col("amount_usd") / total).alias("share_pct"), total.alias("total_usd")
    )


def top_categories(star: Star, k: int = 8) -> DataFrame:
    """The k categories with the largest FOB over all flagged rows (no date filter), with the total."""
    sums = _fob_by_label(star, star.items(None), "dim_producto", "rubro", "rubro")
    # One row per category, so the frame-wide window is small.
    sums = sums.withColumn("total_all", F.sum("fob").over(Window.partitionBy()).cast(TOTAL))
    best = top_k(sums, [F.col("fob").desc(), F.col("rubro").asc()], k)
    return best.select("rubro", "fob", "rank", "total_all")


def clearance_by_channel(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Clearance-day statistics per channel over ITEMS(year) with both dates and > 0 days."""
    rows = star.items(year).where(
        F.col("oficializacion").isNotNull() & F.col("cancelacion").isNotNull() & (F.col("dias_despacho") > 0)
    )
    rows = star.attach(rows, "dim_canal", {"canal": "canal_cod"})
    stats = rows.groupBy("canal").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("dias_despacho").cast("double").alias("avg_days"),
        F.min("dias_despacho").cast("int").alias("min_days"),
        F.max("dias_despacho").cast("int").alias("max_days"),
    )
    return stats.select(
        "canal",
        decode_labels("canal", CHANNEL_NAMES).alias("nombre"),
        "items",
        "avg_days",
        "min_days",
        "max_days",
        F.bround(share_of_total("items"), 1).alias("share_pct"),
    ).orderBy("avg_days", "canal")


def clearance_by_office(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Clearance-day statistics per office and channel, with each office's mean over all its items.

    Counts the items that :func:`clearance_by_channel` counts; a missing
    office or channel is a group of its own.
    """
    rows = star.items(year).where(F.col("cancelacion").isNotNull() & (F.col("dias_despacho") > 0))
    sums = rows.groupBy("aduana_key", "canal_key").agg(
        F.count(F.lit(1)).alias("items"), F.sum("dias_despacho").alias("days"),
        F.min("dias_despacho").cast("int").alias("min_days"), F.max("dias_despacho").cast("int").alias("max_days"),
    )
    # A few rows per office from here on.
    office = Window.partitionBy("aduana_key")
    means = sums.withColumn("avg_days", F.col("days") / F.col("items")).withColumn(
        "office_avg_days", F.sum("days").over(office) / F.sum("items").over(office)
    )
    named = star.attach(star.attach(means, "dim_aduana", {"aduana": "aduana_nombre"}), "dim_canal", {"canal": "canal_cod"})
    return named.select("aduana", "canal", "items", "avg_days", "min_days", "max_days", "office_avg_days")


def destination_regime_mix(star: Star, lookup: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Item FOB per regime type of the destination dictionary and operation, with shares of each operation.

    An item's destination is that of its flagged line. Items without a code,
    or whose code or type the dictionary lacks, share one row per operation.
    """
    items = item_lines(star.silver, year).join(lookup, F.col("destinacion") == F.col("cod_destinacion"), "left")
    sums = items.groupBy(F.col("tipo_regimen_base").alias("tipo_regimen"), "operacion").agg(
        F.count(F.lit(1)).alias("items"), _sum("fob_usd", "fob")
    )
    return sums.withColumn("share_pct", share_of_total("fob", ["operacion"]))


def trade_balance_by_partner(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Import and export items and FOB per partner country: origin of imports, destination of exports."""
    rows = item_lines(star.silver, year).join(
        star.dims["dim_operacion"], F.col("operacion") == F.col("operacion_desc")
    ).where("es_importacion or es_exportacion")
    rows = rows.withColumn("pais", F.expr("if(es_importacion, pais_origen, pais_procedenciadestino)"))
    side = lambda flag: F.coalesce(F.sum(F.when(F.col(flag), F.col("fob_usd"))), F.lit(0)).cast(TOTAL)
    return rows.groupBy("pais").agg(
        F.count_if("es_importacion").alias("import_items"), side("es_importacion").alias("import_fob"),
        F.count_if("es_exportacion").alias("export_items"), side("es_exportacion").alias("export_fob"),
    ).withColumn("balance", (F.col("export_fob") - F.col("import_fob")).cast(TOTAL))


def unit_value_vs_median(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each import item's USD per kilogram beside the median of its tariff code, to find odd valuations.

    Covers ITEMS(year) with a tariff code, a FOB and a net weight above zero.
    """
    rows = star.attach(star.items(year).where("fob_usd > 0 AND kilo_neto > 0"), "dim_operacion", {"es_importacion": "es_importacion"})
    rows = star.attach(rows.where("es_importacion"), "dim_producto", {"posicion": "posicion_ncm"}).where("posicion IS NOT NULL")
    rows = star.attach(rows, "dim_pais", {"pais_origen": "pais_nombre"})
    per_kg = F.col("fob_usd").cast("double") / F.col("kilo_neto").cast("double")
    items = rows.select("despacho_id", "item_nro", "posicion", "pais_origen", per_kg.alias("usd_per_kg"))
    medians = median_by_key(items, "posicion", "usd_per_kg").select("posicion", F.col("rows").alias("code_items"), F.col("median").alias("code_median"))
    return items.join(medians, "posicion").select(
        "despacho_id", "item_nro", "posicion", "pais_origen", "usd_per_kg", "code_items", "code_median",
        (F.col("usd_per_kg") / F.col("code_median")).alias("ratio"),
    )


def packaging_by_category(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """Weights, packaging ratio, freight per kg and band per category over ITEMS(year)."""
    rows = star.items(year).where((F.col("kilo_bruto") > 0) & (F.col("kilo_neto") > 0))
    rows = star.attach(rows, "dim_producto", {"rubro": "rubro"}).where(F.col("rubro").isNotNull())
    sums = rows.groupBy("rubro").agg(
        _sum("kilo_bruto", "kilo_bruto"),
        _sum("kilo_neto", "kilo_neto"),
        _sum("flete_usd", "flete_usd"),
        F.count(F.lit(1)).alias("items"),
    )
    embalaje = (F.col("kilo_bruto") - F.col("kilo_neto")).cast(TOTAL)
    # In hundredths both weights are whole numbers, so equal ratios give equal doubles.
    ratio = F.expr("100.0D * (CAST(embalaje * 100 AS DOUBLE) / CAST(kilo_bruto * 100 AS DOUBLE))")
    out = sums.withColumn("embalaje", embalaje).withColumn("ratio_pct", ratio)
    return out.select(
        "rubro",
        "kilo_bruto",
        "kilo_neto",
        "flete_usd",
        "items",
        "embalaje",
        "ratio_pct",
        safe_ratio("flete_usd", "kilo_bruto").alias("flete_por_kg"),
        F.expr(PACKAGING_BAND).alias("band"),
    )


# Packaging rankings: tag, measure and list length.
PACKAGING_RANKINGS = (("gross_weight", "kilo_bruto", 12), ("ratio", "ratio_pct", 12), ("packaging", "embalaje", 10))


def packaging_rankings(packaging: DataFrame) -> DataFrame:
    """Top 12 by gross weight, top 12 by packaging ratio and top 10 by packaging weight."""
    parts = []
    for tag, measure, k in PACKAGING_RANKINGS:
        best = top_k(packaging, [F.col(measure).desc(), F.col("rubro").asc()], k)
        parts.append(best.select(F.lit(tag).alias("ranking"), "rubro", "rank", F.col(measure).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def packaging_kpis(packaging: DataFrame) -> DataFrame:
    """Highest-ratio category, heaviest-packaging category and the plain mean of ratios."""
    by_ratio = F.struct(-F.col("ratio_pct"), F.col("rubro"))
    by_packaging = F.struct(-F.col("embalaje"), F.col("rubro"))
    return packaging.agg(
        F.min_by("rubro", by_ratio).alias("top_ratio_rubro"),
        F.min_by("ratio_pct", by_ratio).cast("double").alias("top_ratio_pct"),
        F.min_by("rubro", by_packaging).alias("top_packaging_rubro"),
        F.min_by("embalaje", by_packaging).cast("double").alias("top_packaging_kg"),
        F.avg("ratio_pct").cast("double").alias("mean_ratio_pct"),
    )


def fob_by_agreement(star: Star, year: int = DEFAULT_YEAR) -> DataFrame:
    """FOB per (operation, agreement); a missing agreement counts as 'Sin Acuerdo'."""
    rows = star.attach(star.items(year), "dim_operacion", {"operacion": "operacion_desc"})
    rows = star.attach(rows, "dim_acuerdo", {"acuerdo": "acuerdo_desc"})
    rows = rows.withColumn("acuerdo", default_label("acuerdo", NO_AGREEMENT))
    return (
        rows.groupBy("operacion", "acuerdo")
        .agg(_sum("fob_usd", "fob"))
        .orderBy(F.col("operacion").asc_nulls_last(), F.col("fob").desc(), "acuerdo")
    )


def agreement_share(by_agreement: DataFrame, min_pct: float = 1.0) -> DataFrame:
    """Per operation, agreement shares with those under ``min_pct`` folded into 'Otros acuerdos'."""
    ops = by_agreement.where(F.col("operacion").isin(IMPORT, EXPORT))
    out = collapse_long_tail(ops, "operacion", "acuerdo", "fob", OTHER_AGREEMENTS, min_pct)
    return out.select(
        "operacion", "acuerdo", F.col("fob").cast(TOTAL).alias("fob"), "share_pct", F.col("total").cast(TOTAL).alias("total")
    )


def item_analysis_view(star: Star) -> DataFrame:
    """Flagged fact rows with year, month name, origin and office; all years, both operations."""
    rows = star.items(None)
    rows = star.attach(rows, "dim_fecha", {"anio": "anio", "mes_nombre": "mes_nombre"}, how="inner")
    rows = star.attach(rows, "dim_pais", {"origen": "pais_nombre"}, how="inner")
    rows = star.attach(rows, "dim_aduana", {"aduana": "aduana_nombre"}, how="inner")
    return rows.select("id_fact", "anio", "mes_nombre", "origen", "aduana", "fob_usd", "impuesto_iva", "kilo_neto")


def monthly_revenue_table(view: DataFrame) -> DataFrame:
    """FOB, VAT in guaraníes and item count per (year, month name) of the item view."""
    return view.groupBy("anio", "mes_nombre").agg(
        _sum("fob_usd", "total_fob"),
        _sum("impuesto_iva", "total_iva"),
        F.count(F.lit(1)).alias("cantidad_despachos"),
    )


def top_origins_all_time(view: DataFrame, k: int = 5) -> DataFrame:
    """The k origins with the largest FOB in the item view, all years, with a money label."""
    sums = view.groupBy("origen").agg(_sum("fob_usd", "total"))
    best = top_k(sums, [F.col("total").desc(), F.col("origen").asc()], k)
    return best.select("origen", "total", format_money("total").alias("total_label"), "rank")
