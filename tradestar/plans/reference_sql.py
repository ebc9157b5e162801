"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables ``customs_lines``,
``customs_lines_next`` and ``destination_codes`` registered as views. It
restates a job's semantics in a second engine, independently of the Spark
plans, and the test suite compares the two. They are checks, not the
implementation: nothing in the library runs them.

The shared prefix cleans the feed the way Silver staging does, flags each
item's first sub-item line, and picks each tariff code's product survivor.
"""

from __future__ import annotations

REPORT_YEAR = 2025

# Feed cleaning, fact flag and product survivor, as DuckDB CTEs.
_COUNTRY = r"replace(regexp_replace(regexp_replace({c}, '^.* - ', ''), '^\s+|\s+$', '', 'g'), 'ESPA\A', 'ESPAÑA')"
_DATE = r"try_strptime(nullif(regexp_extract({c}, '^\s*(\d{{1,2}}/\d{{1,2}}/\d{{4}})(\s.*)?$', 1), ''), '%d/%m/%Y')::DATE"
_DECIMALS = (
    "cotizacion", "cantidad_estadistica", "kilo_neto", "kilo_bruto", "fob_dolar", "flete_dolar",
    "seguro_dolar", "imponible_dolar", "imponible_gs", "ajuste_a_incluir", "ajuste_a_deducir",
    "cantidad_subitem", "precion_unitario_subitem", "derecho", "isc", "servicio", "renta", "iva", "total",
)
_TEXT = (
    "despacho_cifrado", "operacion", "aduana", "canal", "regimen", "medio_transporte", "uso",
    "unidad_medida_estadistica", "marca_item", "acuerdo", "posicion", "rubro", "desc_capitulo",
    "desc_partida", "desc_posicion", "source_file",
)


def _clean_select(bad_number: str) -> str:
    cols = [*_TEXT]
    cols.append("substr(mercaderia, 1, 50) AS mercaderia")
    cols += [f"{_COUNTRY.format(c=c)} AS {c}" for c in ("pais_origen", "pais_procedenciadestino")]
    cols += [f"{_DATE.format(c=c)} AS {c}" for c in ("oficializacion", "cancelacion")]
    cols += [f"try_cast({c} AS INTEGER) AS {c}" for c in ("item", "numero_subitem")]
    for c in _DECIMALS:
        parsed = f"try_cast(replace({c}, ',', '.') AS DECIMAL(28,8))"
        cols.append(f"{parsed if bad_number == 'null' else f'coalesce({parsed}, 0)'} AS {c}")
    return ",\n        ".join(cols)


# Per-row USD VAT rounded half up to cents, in exact integer arithmetic.
_VAT_USD = (
    "CASE WHEN cotizacion = 0 THEN NULL ELSE "
    "sign(iva) * sign(cotizacion) * ((200 * abs(iva * 100000000)::HUGEINT + abs(cotizacion * 100000000)::HUGEINT) "
    "// (2 * abs(cotizacion * 100000000)::HUGEINT))::DECIMAL(38,0) / 100 END"
)

FEED_CTES = f"""
WITH feed AS (
    SELECT * FROM customs_lines
    UNION ALL BY NAME
    SELECT * FROM customs_lines_next
),
silver AS (
    SELECT
        {_clean_select('zero')}
    FROM feed
),
raw_clean AS (
    SELECT
        {_clean_select('null')}
    FROM feed
),
fact AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY despacho_cifrado, item
            ORDER BY numero_subitem NULLS LAST, source_file NULLS LAST, fob_dolar NULLS LAST, iva NULLS LAST
        ) = 1 AS es_primer_subitem,
        CAST(fob_dolar AS DECIMAL(18,2)) AS fob_usd,
        CAST(flete_dolar AS DECIMAL(18,2)) AS flete_usd,
        CAST(kilo_neto AS DECIMAL(18,2)) AS kilo_neto_2,
        CAST(kilo_bruto AS DECIMAL(18,2)) AS kilo_bruto_2,
        CAST(iva AS DECIMAL(18,2)) AS impuesto_iva,
        CAST(derecho AS DECIMAL(18,2)) AS impuesto_derecho,
        CAST(isc AS DECIMAL(18,2)) AS impuesto_isc,
        CAST(renta AS DECIMAL(18,2)) AS anticipo_renta,
        CAST(cotizacion AS DECIMAL(18,2)) AS tasa_valoracion,
        CAST(ajuste_a_incluir AS DECIMAL(18,2)) AS ajuste_incluir,
        CAST(ajuste_a_deducir AS DECIMAL(18,2)) AS ajuste_deducir,
        CAST({_VAT_USD} AS DECIMAL(18,2)) AS impuesto_iva_real_usd,
        CASE WHEN upper(acuerdo) = 'SIN ACUERDO' THEN 'Sin Acuerdo' ELSE acuerdo END AS acuerdo_canon,
        date_diff('day', oficializacion, cancelacion) AS dias_despacho
    FROM silver
),
items AS (
    SELECT * FROM fact
    WHERE es_primer_subitem AND oficializacion BETWEEN DATE '{REPORT_YEAR}-01-01' AND DATE '{REPORT_YEAR}-12-31'
),
product AS (
    SELECT posicion, rubro, mercaderia FROM (
        SELECT *, row_number() OVER (
            PARTITION BY posicion
            ORDER BY length(mercaderia) DESC NULLS LAST, mercaderia NULLS LAST, rubro NULLS LAST,
                     desc_capitulo NULLS LAST, desc_partida NULLS LAST, desc_posicion NULLS LAST
        ) AS rn
        FROM silver WHERE posicion IS NOT NULL
    ) WHERE rn = 1
)"""

TOTAL_FOB_SQL = FEED_CTES + """
SELECT CAST(sum(fob_usd) AS DECIMAL(28,2)) AS total_fob FROM items
"""

TOTAL_VAT_USD_SQL = FEED_CTES + """
SELECT CAST(sum(impuesto_iva_real_usd) AS DECIMAL(28,2)) AS total_iva_usd FROM items
"""

MONTHLY_FOB_SQL = FEED_CTES + """
SELECT CAST(year(oficializacion) AS INTEGER) AS anio, CAST(month(oficializacion) AS INTEGER) AS mes_numero,
       strftime(oficializacion, '%B') AS mes_nombre, strftime(oficializacion, '%Y-%m') AS anio_mes,
       CAST(sum(fob_usd) AS DECIMAL(28,2)) AS fob
FROM items GROUP BY 1, 2, 3, 4 ORDER BY 1, 2
"""


def _top(label_expr: str, label: str, source: str, k: int, where: str = "") -> str:
    return f"""
SELECT {label}, fob, CAST(row_number() OVER (ORDER BY fob DESC, {label}) AS INTEGER) AS rank FROM (
    SELECT {label_expr} AS {label}, CAST(sum(fob_usd) AS DECIMAL(28,2)) AS fob
    FROM {source} WHERE {label_expr} IS NOT NULL {where} GROUP BY 1
) ORDER BY fob DESC, {label} LIMIT {k}
"""


TOP_ORIGIN_COUNTRIES_SQL = FEED_CTES + _top("pais_origen", "pais", "items", 10)

TOP_PRODUCTS_SQL = FEED_CTES + """
SELECT mercaderia,
       CASE WHEN length(mercaderia) > 45 THEN substr(mercaderia, 1, 45) || '...' ELSE mercaderia END AS label,
       fob, rank
FROM (""" + _top("p.mercaderia", "mercaderia", "items i LEFT JOIN product p ON i.posicion = p.posicion", 5) + ")"

CUSTOMS_OFFICE_SHARE_SQL = FEED_CTES + """
SELECT aduana, fob, 100.0 * CAST(fob AS DOUBLE) / sum(CAST(fob AS DOUBLE)) OVER () AS share_pct, rank
FROM (""" + _top("aduana", "aduana", "items", 5) + ")"

IMPORT_EXPORT_SPLIT_SQL = FEED_CTES + """
SELECT operacion, items, fob,
       100.0 * items / sum(items) OVER () AS items_pct,
       100.0 * CAST(fob AS DOUBLE) / sum(CAST(fob AS DOUBLE)) OVER () AS fob_pct
FROM (
    SELECT operacion, count(*) AS items, CAST(sum(fob_usd) AS DECIMAL(28,2)) AS fob
    FROM items WHERE operacion IS NOT NULL GROUP BY 1
)
"""

UNIT_VALUE_VS_MEDIAN_SQL = FEED_CTES + """
, valued AS (
    SELECT despacho_cifrado AS despacho_id, item AS item_nro, posicion, pais_origen,
           CAST(fob_usd AS DOUBLE) / CAST(CAST(kilo_neto AS DECIMAL(18,2)) AS DOUBLE) AS usd_per_kg
    FROM items
    WHERE operacion LIKE 'IMPORT%' AND posicion IS NOT NULL AND fob_usd > 0 AND CAST(kilo_neto AS DECIMAL(18,2)) > 0
)
SELECT despacho_id, item_nro, posicion, pais_origen, usd_per_kg,
       count(*) OVER code AS code_items, median(usd_per_kg) OVER code AS code_median,
       usd_per_kg / median(usd_per_kg) OVER code AS ratio
FROM valued WINDOW code AS (PARTITION BY posicion)
"""

TAX_COMPOSITION_SQL = FEED_CTES + """
, sums AS (
    SELECT
        sum(CAST(impuesto_derecho AS DOUBLE) / CAST(tasa_valoracion AS DOUBLE)) AS Derecho,
        sum(CAST(impuesto_iva AS DOUBLE) / CAST(tasa_valoracion AS DOUBLE)) AS IVA,
        sum(CAST(impuesto_isc AS DOUBLE) / CAST(tasa_valoracion AS DOUBLE)) AS ISC,
        sum(CAST(anticipo_renta AS DOUBLE) / CAST(tasa_valoracion AS DOUBLE)) AS Renta
    FROM items WHERE operacion = 'IMPORTACION' AND tasa_valoracion > 0
), taxes AS (
    SELECT tributo, amount_usd FROM (UNPIVOT sums ON Derecho, IVA, ISC, Renta INTO NAME tributo VALUE amount_usd)
    WHERE amount_usd > 0
)
SELECT tributo, amount_usd, 100.0 * amount_usd / sum(amount_usd) OVER () AS share_pct,
       sum(amount_usd) OVER () AS total_usd
FROM taxes
"""

TOP_CATEGORIES_SQL = FEED_CTES + """
, sums AS (
    SELECT p.rubro, CAST(sum(f.fob_usd) AS DECIMAL(28,2)) AS fob
    FROM fact f LEFT JOIN product p ON f.posicion = p.posicion
    WHERE f.es_primer_subitem AND p.rubro IS NOT NULL GROUP BY 1
)
SELECT rubro, fob, CAST(row_number() OVER (ORDER BY fob DESC, rubro) AS INTEGER) AS rank,
       CAST((SELECT sum(fob) FROM sums) AS DECIMAL(28,2)) AS total_all
FROM sums ORDER BY fob DESC, rubro LIMIT 8
"""

CLEARANCE_BY_CHANNEL_SQL = FEED_CTES + """
SELECT canal,
       CASE canal WHEN 'V' THEN 'Verde' WHEN 'N' THEN 'Naranja' WHEN 'R' THEN 'Rojo' END AS nombre,
       items, avg_days, min_days, max_days,
       round_even(100.0 * items / sum(items) OVER (), 1) AS share_pct
FROM (
    SELECT canal, count(*) AS items, avg(dias_despacho) AS avg_days,
           CAST(min(dias_despacho) AS INTEGER) AS min_days, CAST(max(dias_despacho) AS INTEGER) AS max_days
    FROM items
    WHERE oficializacion IS NOT NULL AND cancelacion IS NOT NULL AND dias_despacho > 0
    GROUP BY canal
)
"""

PACKAGING_BY_CATEGORY_SQL = FEED_CTES + """
SELECT rubro, kilo_bruto, kilo_neto, flete_usd, items, embalaje,
       100.0 * CAST(embalaje AS DOUBLE) / CAST(kilo_bruto AS DOUBLE) AS ratio_pct,
       CAST(flete_usd AS DOUBLE) / CAST(kilo_bruto AS DOUBLE) AS flete_por_kg,
       CASE WHEN 100.0 * CAST(embalaje AS DOUBLE) / CAST(kilo_bruto AS DOUBLE) > 20 THEN 'intensive'
            WHEN 100.0 * CAST(embalaje AS DOUBLE) / CAST(kilo_bruto AS DOUBLE) > 10 THEN 'moderate'
            ELSE 'light' END AS band
FROM (
    SELECT p.rubro,
           CAST(sum(i.kilo_bruto_2) AS DECIMAL(28,2)) AS kilo_bruto,
           CAST(sum(i.kilo_neto_2) AS DECIMAL(28,2)) AS kilo_neto,
           CAST(sum(i.flete_usd) AS DECIMAL(28,2)) AS flete_usd,
           count(*) AS items,
           CAST(sum(i.kilo_bruto_2) - sum(i.kilo_neto_2) AS DECIMAL(28,2)) AS embalaje
    FROM items i LEFT JOIN product p ON i.posicion = p.posicion
    WHERE i.kilo_bruto_2 > 0 AND i.kilo_neto_2 > 0 AND p.rubro IS NOT NULL
    GROUP BY 1
)
"""

FOB_BY_AGREEMENT_SQL = FEED_CTES + """
SELECT operacion, coalesce(acuerdo_canon, 'Sin Acuerdo') AS acuerdo, CAST(sum(fob_usd) AS DECIMAL(28,2)) AS fob
FROM items GROUP BY 1, 2
"""

AGREEMENT_SHARE_SQL = FEED_CTES + """
, by_agreement AS (
    SELECT operacion, coalesce(acuerdo_canon, 'Sin Acuerdo') AS acuerdo, CAST(sum(fob_usd) AS DECIMAL(28,2)) AS fob
    FROM items WHERE operacion IN ('IMPORTACION', 'EXPORTACION') GROUP BY 1, 2
), shared AS (
    SELECT *, sum(fob) OVER (PARTITION BY operacion) AS total,
           100.0 * CAST(fob AS DOUBLE) / CAST(sum(fob) OVER (PARTITION BY operacion) AS DOUBLE) AS pct
    FROM by_agreement
), folded AS (
    SELECT operacion, acuerdo, fob, total FROM shared WHERE pct >= 1
    UNION ALL
    SELECT operacion, 'Otros acuerdos', sum(fob), any_value(total) FROM shared WHERE NOT (pct >= 1) OR pct IS NULL
    GROUP BY operacion HAVING sum(fob) > 0
)
SELECT operacion, acuerdo, CAST(fob AS DECIMAL(28,2)) AS fob,
       100.0 * CAST(fob AS DOUBLE) / CAST(total AS DOUBLE) AS share_pct, CAST(total AS DECIMAL(28,2)) AS total
FROM folded
"""

_ITEM_VIEW = """
, item_view AS (
    SELECT CAST(year(oficializacion) AS INTEGER) AS anio, strftime(oficializacion, '%B') AS mes_nombre,
           pais_origen AS origen, aduana, fob_usd, impuesto_iva
    FROM fact
    WHERE es_primer_subitem AND oficializacion IS NOT NULL AND pais_origen IS NOT NULL AND aduana IS NOT NULL
)"""

TOP_ORIGINS_ALL_TIME_SQL = FEED_CTES + _ITEM_VIEW + """
SELECT origen, total, '$' || format('{:,}', CAST(round_even(total, 0) AS HUGEINT)) AS total_label,
       CAST(row_number() OVER (ORDER BY total DESC, origen) AS INTEGER) AS rank
FROM (SELECT origen, CAST(sum(fob_usd) AS DECIMAL(28,2)) AS total FROM item_view GROUP BY 1)
ORDER BY total DESC, origen LIMIT 5
"""

MONTHLY_REVENUE_TABLE_SQL = FEED_CTES + _ITEM_VIEW + """
SELECT anio, mes_nombre, CAST(sum(fob_usd) AS DECIMAL(28,2)) AS total_fob,
       CAST(sum(impuesto_iva) AS DECIMAL(28,2)) AS total_iva, count(*) AS cantidad_despachos
FROM item_view GROUP BY 1, 2
"""

DEDUP_INFLATION_SQL = FEED_CTES + f"""
, sums AS (
    SELECT count(*) AS rows_all, count(*) FILTER (WHERE es_primer_subitem) AS rows_items,
           CAST(sum(fob_usd) AS DECIMAL(28,2)) AS fob_all,
           CAST(sum(fob_usd) FILTER (WHERE es_primer_subitem) AS DECIMAL(28,2)) AS fob_items,
           CAST(sum(impuesto_iva_real_usd) AS DECIMAL(28,2)) AS vat_all,
           CAST(sum(impuesto_iva_real_usd) FILTER (WHERE es_primer_subitem) AS DECIMAL(28,2)) AS vat_items
    FROM fact WHERE oficializacion BETWEEN DATE '{REPORT_YEAR}-01-01' AND DATE '{REPORT_YEAR}-12-31'
)
SELECT *, CAST(rows_all AS DOUBLE) / nullif(rows_items, 0) AS ratio_rows,
       CAST(fob_all AS DOUBLE) / nullif(CAST(fob_items AS DOUBLE), 0) AS ratio_fob,
       CAST(vat_all AS DOUBLE) / nullif(CAST(vat_items AS DOUBLE), 0) AS ratio_vat
FROM sums
"""

WORST_FANOUT_ITEMS_SQL = FEED_CTES + """
SELECT despacho_cifrado AS despacho_id, item AS item_nro, sub_items, fob_real, fob_inflated,
       CASE WHEN fob_real > 0 THEN CAST(fob_inflated AS DOUBLE) / CAST(fob_real AS DOUBLE) ELSE 0.0 END AS ratio,
       CAST(row_number() OVER (ORDER BY sub_items DESC, despacho_cifrado NULLS LAST, item NULLS LAST) AS INTEGER) AS rank
FROM (
    SELECT despacho_cifrado, item, count(*) AS sub_items, max(fob_usd) AS fob_real,
           CAST(sum(fob_usd) AS DECIMAL(28,2)) AS fob_inflated
    FROM fact GROUP BY 1, 2
) ORDER BY sub_items DESC, despacho_cifrado NULLS LAST, item NULLS LAST LIMIT 5
"""

DIM_FECHA_SQL = FEED_CTES + """
SELECT CAST(strftime(fecha, '%Y%m%d') AS INTEGER) AS id_fecha, fecha, CAST(year(fecha) AS INTEGER) AS anio,
       CAST(month(fecha) AS INTEGER) AS mes_numero, strftime(fecha, '%B') AS mes_nombre,
       CAST(quarter(fecha) AS INTEGER) AS trimestre, strftime(fecha, '%Y-%m') AS anio_mes
FROM (SELECT oficializacion AS fecha FROM silver UNION SELECT cancelacion FROM silver) WHERE fecha IS NOT NULL
"""

_RAW_ITEMS = f"""
, raw_items AS (
    SELECT *, CASE WHEN cotizacion <> 0 THEN CAST(iva AS DOUBLE) / CAST(cotizacion AS DOUBLE) END AS iva_usd FROM (
        SELECT *, row_number() OVER (
            PARTITION BY despacho_cifrado, item
            ORDER BY source_file NULLS LAST, despacho_cifrado NULLS LAST, item NULLS LAST, numero_subitem NULLS LAST
        ) AS rn
        FROM raw_clean
        WHERE oficializacion >= DATE '{REPORT_YEAR}-01-01' AND oficializacion < DATE '{REPORT_YEAR}-02-01'
    ) WHERE rn = 1
)"""

RAW_ITEMS_SQL = FEED_CTES + _RAW_ITEMS + """
SELECT despacho_cifrado, item, operacion, pais_origen, posicion, mercaderia, aduana, fob_dolar, iva, cotizacion,
       iva_usd
FROM raw_items
"""

RAW_KPIS_SQL = FEED_CTES + _RAW_ITEMS + """
SELECT count(*) AS items, CAST(sum(fob_dolar) AS DECIMAL(38,8)) AS fob, sum(iva_usd) AS iva_usd FROM raw_items
"""

RAW_TOP_COUNTRIES_SQL = FEED_CTES + _RAW_ITEMS + """
SELECT pais, fob, CAST(row_number() OVER (ORDER BY fob DESC NULLS LAST, pais) AS INTEGER) AS rank FROM (
    SELECT pais_origen AS pais, CAST(sum(fob_dolar) AS DECIMAL(38,8)) AS fob
    FROM raw_items WHERE pais_origen IS NOT NULL GROUP BY 1
) ORDER BY fob DESC NULLS LAST, pais LIMIT 10
"""

RAW_TOP_TARIFF_CODES_SQL = FEED_CTES + _RAW_ITEMS + """
SELECT posicion, descripcion, fob, CAST(row_number() OVER (ORDER BY fob DESC NULLS LAST, posicion) AS INTEGER) AS rank
FROM (
    SELECT posicion, CAST(sum(fob_dolar) AS DECIMAL(38,8)) AS fob,
           arg_min(mercaderia, (mercaderia IS NULL, source_file, despacho_cifrado, item)) AS descripcion
    FROM raw_items WHERE posicion IS NOT NULL GROUP BY 1
) ORDER BY fob DESC NULLS LAST, posicion LIMIT 5
"""

RAW_OFFICE_SHARE_SQL = FEED_CTES + _RAW_ITEMS + """
SELECT aduana, fob, 100.0 * CAST(fob AS DOUBLE) / sum(CAST(fob AS DOUBLE)) OVER () AS share_pct, rank FROM (
    SELECT aduana, fob, CAST(row_number() OVER (ORDER BY fob DESC NULLS LAST, aduana) AS INTEGER) AS rank FROM (
        SELECT aduana, CAST(sum(fob_dolar) AS DECIMAL(38,8)) AS fob
        FROM raw_items WHERE aduana IS NOT NULL GROUP BY 1
    ) ORDER BY fob DESC NULLS LAST, aduana LIMIT 5
)
"""

LATE_FILING_SUMMARY_SQL = FEED_CTES + """
SELECT source_file, event_month,
       CASE WHEN event_month IS NULL THEN 'no_date' WHEN event_month = load_month THEN 'on_time'
            WHEN event_month < load_month THEN 'late' ELSE 'ahead' END AS status,
       lines, items
FROM (
    SELECT source_file, strftime(oficializacion, '%Y-%m') AS event_month,
           replace(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 0), '_', '-') AS load_month,
           count(*) AS lines,
           count(DISTINCT CASE WHEN despacho_cifrado IS NOT NULL AND item IS NOT NULL THEN (despacho_cifrado, item) END)
               AS items
    FROM silver GROUP BY 1, 2, 3
)
"""

AUDIT_NULL_KEYS_SQL = FEED_CTES + """
, counts AS (
    SELECT count(*) FILTER (WHERE aduana IS NULL) AS aduana_key,
           count(*) FILTER (WHERE canal IS NULL) AS canal_key,
           count(*) FILTER (WHERE regimen IS NULL) AS regimen_key,
           count(*) FILTER (WHERE medio_transporte IS NULL) AS transporte_key,
           count(*) FILTER (WHERE unidad_medida_estadistica IS NULL) AS umedida_key,
           count(*) FILTER (WHERE marca_item IS NULL) AS marca_key,
           count(*) FILTER (WHERE uso IS NULL) AS destino_key,
           count(*) FILTER (WHERE acuerdo IS NULL) AS acuerdo_key,
           count(*) FILTER (WHERE operacion IS NULL) AS operacion_key,
           count(*) FILTER (WHERE pais_origen IS NULL) AS pais_key,
           count(*) FILTER (WHERE posicion IS NULL) AS producto_key,
           count(*) FILTER (WHERE oficializacion IS NULL) AS fecha_key
    FROM silver
)
SELECT 'null_key' AS "check", subject, CAST(n AS VARCHAR) AS value, n = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME subject VALUE n)
"""

AUDIT_ITEM_GRAIN_SQL = FEED_CTES + """
, s AS (
    SELECT count(*) FILTER (WHERE es_primer_subitem) AS flagged,
           count(DISTINCT CASE WHEN despacho_cifrado IS NOT NULL AND item IS NOT NULL THEN (despacho_cifrado, item) END)
               AS items,
           CAST(sum(fob_usd) FILTER (WHERE es_primer_subitem) AS DECIMAL(28,2)) AS fob
    FROM fact
)
SELECT 'item_grain' AS "check", 'flagged_rows' AS subject, CAST(flagged AS VARCHAR) AS value, flagged = items AS passed
FROM s
UNION ALL SELECT 'item_grain', 'distinct_items', CAST(items AS VARCHAR), flagged = items FROM s
UNION ALL SELECT 'item_grain', 'flagged_fob', CAST(fob AS VARCHAR), NULL FROM s
"""

AUDIT_MEASURES_SQL = FEED_CTES + """
, s AS (
    SELECT CAST(sum(ajuste_incluir) AS DECIMAL(28,2)) AS inc, CAST(sum(ajuste_deducir) AS DECIMAL(28,2)) AS ded,
           count(*) FILTER (WHERE fob_usd > 0) AS pos
    FROM fact
)
SELECT 'measures' AS "check", 'sum_ajuste_incluir' AS subject, CAST(inc AS VARCHAR) AS value, CAST(NULL AS BOOLEAN) AS passed
FROM s
UNION ALL SELECT 'measures', 'sum_ajuste_deducir', CAST(ded AS VARCHAR), NULL FROM s
UNION ALL SELECT 'measures', 'rows_fob_positive', CAST(pos AS VARCHAR), NULL FROM s
"""

AUDIT_BUSINESS_KEYS_SQL = FEED_CTES + """
, s AS (SELECT count(*) FILTER (WHERE despacho_cifrado IS NULL) AS d, count(*) FILTER (WHERE item IS NULL) AS i FROM silver)
SELECT 'business_key' AS "check", 'null_despacho' AS subject, CAST(d AS VARCHAR) AS value, d = 0 AS passed FROM s
UNION ALL SELECT 'business_key', 'null_item', CAST(i AS VARCHAR), i = 0 FROM s
"""

UNKNOWN_DESTINATION_CODES_SQL = """
SELECT destinacion AS cod_destinacion, count(*) AS lines, count(DISTINCT despacho_cifrado) AS declarations,
       count(DISTINCT source_file) AS files
FROM (SELECT * FROM customs_lines UNION ALL BY NAME SELECT * FROM customs_lines_next)
WHERE destinacion IS NOT NULL AND destinacion NOT IN (SELECT CD FROM destination_codes)
GROUP BY 1
"""

_ALL_FEED_COLUMNS = (
    "despacho_cifrado", "operacion", "destinacion", "regimen", "oficializacion", "cancelacion", "anio", "mes",
    "aduana", "cotizacion", "medio_transporte", "canal", "item", "pais_origen", "pais_procedenciadestino", "uso",
    "unidad_medida_estadistica", "cantidad_estadistica", "kilo_neto", "kilo_bruto", "fob_dolar", "flete_dolar",
    "seguro_dolar", "imponible_dolar", "imponible_gs", "ajuste_a_incluir", "ajuste_a_deducir", "posicion", "rubro",
    "desc_capitulo", "desc_partida", "desc_posicion", "mercaderia", "marca_item", "acuerdo", "numero_subitem",
    "cantidad_subitem", "precion_unitario_subitem", "sub_item_desc", "sub_item_marca", "derecho", "isc", "servicio",
    "renta", "iva", "otros", "total", "observaciones",
)

DUPLICATE_FEED_LINES_SQL = f"""
SELECT despacho_cifrado, item, numero_subitem, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT source_file) = 1 AS same_file
FROM (SELECT * FROM customs_lines UNION ALL BY NAME SELECT * FROM customs_lines_next)
GROUP BY {', '.join(_ALL_FEED_COLUMNS)}
HAVING count(*) > 1
"""


def _coercion_for(table: str, columns: tuple[str, ...]) -> str:
    parts = []
    for c in columns:
        if c in ("oficializacion", "cancelacion"):
            fails = f"{c} IS NOT NULL AND {_DATE.format(c=c)} IS NULL"
        elif c in ("item", "numero_subitem"):
            fails = f"{c} IS NOT NULL AND try_cast({c} AS INTEGER) IS NULL"
        else:
            fails = f"{c} IS NOT NULL AND try_cast(replace({c}, ',', '.') AS DECIMAL(28,8)) IS NULL"
        parts.append(
            f"SELECT source_file, '{c}' AS column_name, count({c}) AS non_null, count(*) FILTER (WHERE {fails}) AS failed "
            f"FROM {table} GROUP BY source_file"
        )
    return "\nUNION ALL\n".join(parts)


_CHECKED = (*_DECIMALS, "oficializacion", "cancelacion", "item", "numero_subitem")

COERCION_REPORT_SQL = (
    _coercion_for("customs_lines", _CHECKED) + "\nUNION ALL\n" + _coercion_for("customs_lines_next", _CHECKED) + "\n"
)

AUDIT_CALENDAR_SQL = FEED_CTES + """
, dates AS (SELECT oficializacion AS fecha FROM silver UNION SELECT cancelacion FROM silver)
SELECT 'calendar' AS "check", 'null_dates' AS subject, '0' AS value, true AS passed
UNION ALL SELECT 'calendar', 'min_date', strftime(min(fecha), '%Y-%m-%d'), NULL FROM dates
UNION ALL SELECT 'calendar', 'max_date', strftime(max(fecha), '%Y-%m-%d'), NULL FROM dates
UNION ALL SELECT 'calendar', 'distinct_years', CAST(count(DISTINCT year(fecha)) AS VARCHAR), NULL FROM dates
"""

AUDIT_OPERATION_FLAGS_SQL = FEED_CTES + """
, ops AS (SELECT DISTINCT operacion FROM silver WHERE operacion IS NOT NULL)
SELECT 'operation_flags' AS "check", 'importacion' AS subject,
       CAST(count(*) FILTER (WHERE starts_with(operacion, 'IMPORT')) AS VARCHAR) AS value,
       count(*) FILTER (WHERE starts_with(operacion, 'IMPORT')) = 1 AS passed
FROM ops
UNION ALL
SELECT 'operation_flags', 'exportacion', CAST(count(*) FILTER (WHERE starts_with(operacion, 'EXPORT')) AS VARCHAR),
       count(*) FILTER (WHERE starts_with(operacion, 'EXPORT')) = 1
FROM ops
"""

INCREMENTAL_WAREHOUSE_LOAD_SQL = FEED_CTES + """
SELECT despacho_cifrado AS despacho_id, item AS item_nro, numero_subitem AS sub_item_nro, es_primer_subitem, oficializacion, fob_usd,
       impuesto_iva_real_usd, operacion, aduana, pais_origen, f.posicion, p.rubro, p.mercaderia
FROM fact f LEFT JOIN product p ON f.posicion = p.posicion
"""

VAT_WITH_REPAIRED_RATES_SQL = FEED_CTES + """,
rates AS (
    SELECT oficializacion AS fecha, quantile_disc(tasa_valoracion, 0.5) AS rate
    FROM fact WHERE es_primer_subitem AND tasa_valoracion > 0 AND oficializacion IS NOT NULL GROUP BY 1
),
rated AS (
    SELECT *, coalesce(tasa_valoracion, 0) <= 0 AS repaired,
           (SELECT max(fecha) FROM rates WHERE fecha <= i.oficializacion) AS latest
    FROM items i
)
SELECT despacho_cifrado AS despacho_id, item AS item_nro, oficializacion, repaired,
       CASE WHEN repaired THEN latest ELSE oficializacion END AS rate_date,
       CASE WHEN repaired THEN rate ELSE tasa_valoracion END AS rate_used, impuesto_iva_real_usd AS vat_usd,
       CASE WHEN repaired THEN CAST(round(CAST(impuesto_iva AS DOUBLE) / CAST(rate AS DOUBLE), 2) AS DECIMAL(18,2)) ELSE impuesto_iva_real_usd END
           AS vat_usd_repaired
FROM rated LEFT JOIN rates ON latest = fecha
"""

# Every day against every item, which the job avoids.
OPEN_DECLARATIONS_BY_DAY_SQL = FEED_CTES + f""",
counted AS (SELECT * FROM fact WHERE es_primer_subitem AND oficializacion IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '{REPORT_YEAR}-01-01', DATE '{REPORT_YEAR}-12-31', INTERVAL 1 DAY)) AS DATE) AS dia)
SELECT o.aduana, dia, count(fob_usd) AS open_items, count(DISTINCT despacho_cifrado) AS open_declarations,
       CAST(coalesce(sum(fob_usd), 0) AS DECIMAL(28,2)) AS open_fob
FROM (SELECT DISTINCT aduana FROM counted) o CROSS JOIN days
LEFT JOIN counted c ON c.aduana IS NOT DISTINCT FROM o.aduana AND oficializacion <= dia AND (cancelacion IS NULL OR cancelacion > dia)
GROUP BY 1, 2
"""

LATE_CLEARANCE_WATCHLIST_SQL = FEED_CTES + f"""
SELECT aduana, despacho_cifrado AS despacho_id, min(oficializacion) AS oficializacion,
       CAST(date_diff('day', min(oficializacion), DATE '{REPORT_YEAR}-12-31') AS INTEGER) AS age_days,
       count(*) AS items, CAST(sum(fob_usd) AS DECIMAL(28,2)) AS fob_usd
FROM items
WHERE despacho_cifrado IN (SELECT despacho_cifrado FROM fact WHERE despacho_cifrado IS NOT NULL GROUP BY 1 HAVING count(cancelacion) = 0)
GROUP BY 1, 2
"""

# Columns of both layouts that a line sent again is compared in.
_COMPARED = (
    "operacion", "regimen", "oficializacion", "cancelacion", "aduana", "cotizacion", "medio_transporte", "canal", "pais_origen",
    "pais_procedenciadestino", "uso", "unidad_medida_estadistica", "cantidad_estadistica", "kilo_neto", "kilo_bruto", "fob_dolar",
    "flete_dolar", "seguro_dolar", "imponible_dolar", "imponible_gs", "ajuste_a_incluir", "ajuste_a_deducir", "posicion", "rubro",
    "desc_capitulo", "desc_partida", "desc_posicion", "mercaderia", "marca_item", "acuerdo", "cantidad_subitem",
    "precion_unitario_subitem", "derecho", "isc", "servicio", "renta", "iva", "total",
)
_EACH_COLUMN = " UNION ALL ".join(
    f"SELECT d, i, s, source_file, '{c}' AS column_name, list_sort(list(DISTINCT {c}), 'ASC', 'NULLS LAST') AS found FROM lines GROUP BY 1, 2, 3, 4"
    for c in _COMPARED
)
FEED_CORRECTIONS_SQL = FEED_CTES + f""",
lines AS (
    SELECT *, despacho_cifrado AS d, try_cast(item AS INTEGER) AS i, try_cast(numero_subitem AS INTEGER) AS s FROM feed
    WHERE despacho_cifrado IS NOT NULL AND try_cast(item AS INTEGER) IS NOT NULL AND try_cast(numero_subitem AS INTEGER) IS NOT NULL
),
sets AS ({_EACH_COLUMN}),
pairs AS (
    SELECT *, lag(source_file) OVER w AS earlier_file, lag(found) OVER w AS old_values FROM sets
    WINDOW w AS (PARTITION BY d, i, s, column_name ORDER BY source_file)
)
SELECT d AS despacho_cifrado, i AS item, s AS numero_subitem, column_name, earlier_file, source_file AS later_file, old_values, found AS new_values
FROM pairs WHERE earlier_file IS NOT NULL AND old_values IS DISTINCT FROM found
"""

DUTY_FORGONE_BY_AGREEMENT_SQL = FEED_CTES + """,
covered AS (
    SELECT posicion, coalesce(acuerdo_canon, 'Sin Acuerdo') AS acuerdo, impuesto_derecho AS duty, imponible_gs AS base
    FROM items WHERE starts_with(operacion, 'IMPORT') AND posicion IS NOT NULL
),
normal AS (
    SELECT posicion, CAST(sum(duty) AS DOUBLE) / nullif(CAST(sum(base) AS DOUBLE), 0) AS rate
    FROM covered WHERE acuerdo = 'Sin Acuerdo' GROUP BY 1
)
SELECT acuerdo, count(*) AS items, count(*) - count(rate) AS unrated_items,
       CAST(coalesce(sum(duty) FILTER (rate IS NOT NULL), 0) AS DECIMAL(28,2)) AS duty_gs,
       coalesce(sum(CAST(base AS DOUBLE) * rate), 0) AS normal_duty_gs,
       coalesce(sum(CAST(base AS DOUBLE) * rate - CAST(duty AS DOUBLE)), 0) AS duty_forgone_gs
FROM covered LEFT JOIN normal USING (posicion) WHERE acuerdo <> 'Sin Acuerdo' GROUP BY 1
"""

MONTH_COMPLETENESS_BY_FILE_SQL = FEED_CTES + """,
known AS (
    SELECT strftime(oficializacion, '%Y-%m') AS anio_mes, source_file AS since, fob_dolar AS fob FROM (
        SELECT *, row_number() OVER (
            PARTITION BY despacho_cifrado, item
            ORDER BY source_file, numero_subitem NULLS LAST, oficializacion NULLS FIRST, fob_dolar NULLS FIRST
        ) AS n FROM silver WHERE despacho_cifrado IS NOT NULL AND item IS NOT NULL
    ) WHERE n = 1 AND oficializacion IS NOT NULL
)
SELECT anio_mes, source_file, count(*) FILTER (since = source_file) AS new_items, count(*) FILTER (since <= source_file) AS known_items,
       CAST(coalesce(sum(fob) FILTER (since <= source_file), 0) AS DECIMAL(38,8)) AS known_fob,
       100 * CAST(coalesce(sum(fob) FILTER (since <= source_file), 0) AS DOUBLE) / nullif(CAST(sum(fob) AS DOUBLE), 0) AS complete_pct
FROM known CROSS JOIN (SELECT DISTINCT source_file FROM silver) GROUP BY 1, 2
"""

# Job name → reference SQL.
REFERENCE_SQL = {
    "total_fob": TOTAL_FOB_SQL,
    "total_vat_usd": TOTAL_VAT_USD_SQL,
    "monthly_fob": MONTHLY_FOB_SQL,
    "top_origin_countries": TOP_ORIGIN_COUNTRIES_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "customs_office_share": CUSTOMS_OFFICE_SHARE_SQL,
    "import_export_split": IMPORT_EXPORT_SPLIT_SQL,
    "tax_composition": TAX_COMPOSITION_SQL,
    "unit_value_vs_median": UNIT_VALUE_VS_MEDIAN_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "clearance_by_channel": CLEARANCE_BY_CHANNEL_SQL,
    "packaging_by_category": PACKAGING_BY_CATEGORY_SQL,
    "fob_by_agreement": FOB_BY_AGREEMENT_SQL,
    "agreement_share": AGREEMENT_SHARE_SQL,
    "top_origins_all_time": TOP_ORIGINS_ALL_TIME_SQL,
    "monthly_revenue_table": MONTHLY_REVENUE_TABLE_SQL,
    "dedup_inflation": DEDUP_INFLATION_SQL,
    "worst_fanout_items": WORST_FANOUT_ITEMS_SQL,
    "dim_fecha": DIM_FECHA_SQL,
    "raw_items": RAW_ITEMS_SQL,
    "raw_kpis": RAW_KPIS_SQL,
    "raw_top_countries": RAW_TOP_COUNTRIES_SQL,
    "raw_top_tariff_codes": RAW_TOP_TARIFF_CODES_SQL,
    "raw_office_share": RAW_OFFICE_SHARE_SQL,
    "late_filing_summary": LATE_FILING_SUMMARY_SQL,
    "audit_null_keys": AUDIT_NULL_KEYS_SQL,
    "audit_item_grain": AUDIT_ITEM_GRAIN_SQL,
    "audit_measures": AUDIT_MEASURES_SQL,
    "audit_business_keys": AUDIT_BUSINESS_KEYS_SQL,
    "unknown_destination_codes": UNKNOWN_DESTINATION_CODES_SQL,
    "duplicate_feed_lines": DUPLICATE_FEED_LINES_SQL,
    "coercion_report": COERCION_REPORT_SQL,
    "audit_calendar": AUDIT_CALENDAR_SQL,
    "audit_operation_flags": AUDIT_OPERATION_FLAGS_SQL,
    "incremental_warehouse_load": INCREMENTAL_WAREHOUSE_LOAD_SQL,
    "vat_with_repaired_rates": VAT_WITH_REPAIRED_RATES_SQL,
    "open_declarations_by_day": OPEN_DECLARATIONS_BY_DAY_SQL,
    "late_clearance_watchlist": LATE_CLEARANCE_WATCHLIST_SQL,
    "feed_corrections": FEED_CORRECTIONS_SQL,
    "duty_forgone_by_agreement": DUTY_FORGONE_BY_AGREEMENT_SQL,
    "month_completeness_by_file": MONTH_COMPLETENESS_BY_FILE_SQL,
}
