"""Silver staging: the cleaned, typed feed, one row per sub-item line.

Cleaning is one narrow projection next to the scan (no shuffle): countries
lose their code prefix and get the Ñ repair, the goods description is cut to
50 characters, dates are parsed day first, item numbers become integers and
the 19 money, weight and quantity columns become exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradestar.functions import sql
from tradestar.functions.sql import SILVER_DECIMAL, quote

# Columns parsed as decimal-comma numbers, in Silver order.
DECIMAL_COLUMNS = (
    "cotizacion", "cantidad_estadistica", "kilo_neto", "kilo_bruto", "fob_dolar", "flete_dolar",
    "seguro_dolar", "imponible_dolar", "imponible_gs", "ajuste_a_incluir", "ajuste_a_deducir",
    "cantidad_subitem", "precion_unitario_subitem", "derecho", "isc", "servicio", "renta", "iva", "total",
)
DATE_COLUMNS = ("oficializacion", "cancelacion")
INT_COLUMNS = ("item", "numero_subitem")
COUNTRY_COLUMNS = ("pais_origen", "pais_procedenciadestino")
DESCRIPTION_LENGTH = 50

# Silver staging columns in stored order. Everything not typed above stays text.
SILVER_COLUMNS = (
    "despacho_cifrado", "operacion", "destinacion", "regimen", "oficializacion", "cancelacion", "anio", "mes",
    "aduana", "cotizacion", "medio_transporte", "canal", "item", "pais_origen", "pais_procedenciadestino", "uso",
    "unidad_medida_estadistica", "cantidad_estadistica", "kilo_neto", "kilo_bruto", "fob_dolar", "flete_dolar",
    "seguro_dolar", "imponible_dolar", "imponible_gs", "ajuste_a_incluir", "ajuste_a_deducir", "posicion", "rubro",
    "desc_capitulo", "desc_partida", "desc_posicion", "mercaderia", "marca_item", "acuerdo", "numero_subitem",
    "cantidad_subitem", "precion_unitario_subitem", "sub_item_desc", "sub_item_marca", "derecho", "isc", "servicio",
    "renta", "iva", "otros", "total", "observaciones", "source_file",
)


def silver_type(name: str) -> str:
    if name in DECIMAL_COLUMNS:
        return SILVER_DECIMAL
    if name in DATE_COLUMNS:
        return "date"
    if name in INT_COLUMNS:
        return "int"
    return "string"


def silver_schema_ddl() -> str:
    return ", ".join(f"{c} {silver_type(c)}" for c in SILVER_COLUMNS)


def clean_feed_sql(present, bad_number=0, columns=SILVER_COLUMNS) -> list[str]:
    """The Silver projection as SQL text, one expression per column.

    ``present`` names the raw columns that exist; an absent column is a null
    string. ``bad_number`` is what an unreadable or empty number becomes.
    """
    out = []
    for c in columns:
        src = quote(c) if c in present else "CAST(NULL AS STRING)"
        if c in DECIMAL_COLUMNS:
            expr = sql.parse_decimal_comma(src, default=bad_number)
        elif c in DATE_COLUMNS:
            expr = sql.parse_day_first_date(src)
        elif c in INT_COLUMNS:
            expr = sql.parse_int_text(src)
        elif c in COUNTRY_COLUMNS:
            expr = sql.clean_country(src)
        elif c == "mercaderia":
            expr = sql.truncate_text(src, DESCRIPTION_LENGTH)
        else:
            expr = src
        out.append(f"CAST({expr} AS {silver_type(c)}) AS {quote(c)}")
    return out


def clean_feed(raw: DataFrame, bad_number=0, columns=SILVER_COLUMNS) -> DataFrame:
    """Clean an aligned raw feed (all text columns) into typed Silver columns.

    ``bad_number`` is what an unreadable or empty number becomes: 0 for the
    warehouse, ``None`` to keep null for independent checks. Rows are never
    dropped; the projection is narrow (no shuffle).
    """
    return raw.selectExpr(*clean_feed_sql(set(raw.columns), bad_number, columns))


def build_silver(raw: DataFrame) -> DataFrame:
    """Silver staging rows from the aligned raw feed: bad numbers become 0."""
    return clean_feed(raw, bad_number=0)
