"""fact_aduana: one row per Silver row, at sub-item grain.

Item amounts (FOB, taxes, weights) repeat on every sub-item line, so each
row carries ``es_primer_subitem``, true on exactly one row per
(declaration, item); every total counts only flagged rows. The flag is set
before any filter. Keys come from lookups into the small dimensions, and the
measures are rounded, before rows meet anything else, so that what moves
between tasks is short rows of ids and numbers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tradestar.functions import sql
from tradestar.functions.sql import quote
from tradestar.operators.keys import flag_first_row, order_tuple_sql
from tradestar.plans.dimensions import ALL_DIMENSIONS, CALENDAR

MONEY = "decimal(18,2)"
UNIT_PRICE = "decimal(18,4)"

# Fact measure: (fact column, Silver column, type), rounded half up.
MEASURES = (
    ("fob_usd", "fob_dolar", MONEY),
    ("flete_usd", "flete_dolar", MONEY),
    ("seguro_usd", "seguro_dolar", MONEY),
    ("kilo_neto", "kilo_neto", MONEY),
    ("kilo_bruto", "kilo_bruto", MONEY),
    ("sub_item_cantidad", "cantidad_subitem", MONEY),
    ("sub_item_precio_un", "precion_unitario_subitem", UNIT_PRICE),
    ("ajuste_incluir", "ajuste_a_incluir", MONEY),
    ("ajuste_deducir", "ajuste_a_deducir", MONEY),
    ("impuesto_iva", "iva", MONEY),
    ("impuesto_derecho", "derecho", MONEY),
    ("impuesto_isc", "isc", MONEY),
    ("anticipo_renta", "renta", MONEY),
    ("tasa_valoracion", "cotizacion", MONEY),
)


FACT_COLUMNS = (
    "id_fact", "fecha_key", "producto_key", "marca_key", "destino_key", "aduana_key", "pais_key", "canal_key",
    "operacion_key", "regimen_key", "transporte_key", "acuerdo_key", "umedida_key", "despacho_id", "item_nro",
    "sub_item_nro", "es_primer_subitem", "oficializacion", "cancelacion", "dias_despacho", "fob_usd", "flete_usd",
    "seguro_usd", "kilo_neto", "kilo_bruto", "sub_item_cantidad", "sub_item_precio_un", "ajuste_incluir",
    "ajuste_deducir", "impuesto_iva", "impuesto_derecho", "impuesto_isc", "anticipo_renta", "tasa_valoracion",
    "impuesto_iva_real_usd", "batch_id", "fecha_carga",
)

KEY_COLUMNS = tuple(c for c in FACT_COLUMNS if c.endswith("_key"))

# Stored type of every fact column.
FACT_SCHEMA_DDL = ", ".join(
    f"{c} {t}"
    for c, t in (
        ("id_fact", "bigint"),
        *[(k, "int") for k in KEY_COLUMNS],
        ("despacho_id", "string"),
        ("item_nro", "int"),
        ("sub_item_nro", "int"),
        ("es_primer_subitem", "boolean"),
        ("oficializacion", "date"),
        ("cancelacion", "date"),
        ("dias_despacho", "int"),
        *[(name, dtype) for name, _, dtype in MEASURES],
        ("impuesto_iva_real_usd", MONEY),
        ("batch_id", "string"),
        ("fecha_carga", "timestamp"),
    )
)

ITEM_KEYS = ("despacho_cifrado", "item")

# Lowest sub-item number first, nulls last. File, FOB and VAT, then the line's
# position in storage, break ties between lines with the same sub-item
# number, so exactly one line wins and the choice is repeatable.
FIRST_SUBITEM_ORDER = ("numero_subitem", "source_file", "fob_dolar", "iva")


def with_line_position(silver: DataFrame) -> DataFrame:
    """Silver with each line's storage position (file, row index) as ``__file``, ``__pos``.

    A stored table gives its Parquet file path and row index, which are the
    same on every read. Other inputs fall back to a generated id and must be
    materialised (a stored table or a checkpoint) so that every read of them
    numbers the lines alike.
    """
    try:
        return silver.selectExpr("*", "_metadata.file_path AS __file", "_metadata.row_index AS __pos")
    except AnalysisException:
        return silver.selectExpr("*", "'' AS __file", "monotonically_increasing_id() AS __pos")

# The dimensions the fact looks up by join; the calendar key is computed.
LOOKUPS = tuple(d for d in ALL_DIMENSIONS if d is not CALENDAR)


# Room for the lines of one Silver file, and for the lines of one load.
FILE_LINES = 2**28
LOAD_LINES = 2**48

# A line's number within its load: Spark numbers the files of a write, and a file's lines keep their places.
# Lines that are in no such file get negative numbers.
LINE_NUMBER = f"CASE WHEN s.__file_no >= 0 THEN s.__file_no * {FILE_LINES} + s.__pos ELSE -1 - monotonically_increasing_id() END"


# Lines that one bitmap covers; Spark's have a fixed size.
BLOCK_LINES = 2**15


def _lines_by_file(silver: DataFrame) -> DataFrame:
    """Silver with line positions and two short stand-ins for a file's path.

    ``__file_no`` orders the files of a load as their paths do; ``__file_id``
    tells files of several loads apart.
    """
    number = "coalesce(try_cast(regexp_extract(__file, 'part-([0-9]+)[^/]*$', 1) AS BIGINT), -1)"
    return with_line_position(silver).selectExpr("*", f"{number} AS __file_no", "xxhash64(__file) AS __file_id")


def first_lines(silver: DataFrame) -> DataFrame:
    """Which lines are the first of their item: (file_id, block, bits), a bit per line.

    The first line comes from an aggregate, not a window: the smallest ordering
    tuple per (declaration, item) is found with a map-side-combined ``min``. So
    a hot item key (say every line with a null declaration) reaches the reducer
    as one row per task.
    """
    order = (*FIRST_SUBITEM_ORDER, "__file_no", "__file_id", "__pos")
    file_id, pos = (f"first.v{order.index(c)}" for c in ("__file_id", "__pos"))
    query = f"""
SELECT {file_id} AS file_id, {pos} div {BLOCK_LINES} AS block, bitmap_construct_agg({pos} % {BLOCK_LINES}) AS bits
FROM (SELECT min({order_tuple_sql(order)}) AS first FROM {{lines}} GROUP BY {', '.join(ITEM_KEYS)})
GROUP BY {file_id}, {pos} div {BLOCK_LINES}
"""
    return silver.sparkSession.sql(query, lines=_lines_by_file(silver))


def build_fact(
    silver: DataFrame,
    dims: dict[str, DataFrame],
    batch_id: str,
    first_id: int = 0,
    firsts: DataFrame | None = None,
) -> DataFrame:
    """The 37 fact columns from Silver staging and the twelve dimensions.

    ``firsts`` may pass a stored copy of :func:`first_lines`. At one bit per line
    it is small enough to be sent to the lines, which then stay where they are;
    where it isn't, the lines get there as finished fact rows, without the texts
    that ids stand for. Each of the eleven lookups is a left join of
    its own, so a dimension that outgrows a broadcast is shuffled without
    taking the small ones along. The calendar
    key is the registration date as yyyyMMdd, which is the calendar's id,
    so it needs no join. ``id_fact`` follows from the line's place in stored
    Silver, so a repeated task gives its rows the same ids; ``first_id`` sets the
    ids of several loads apart.
    """
    probes, joins, keys, frames = [], [], {}, {}
    for i, spec in enumerate(LOOKUPS):
        alias = f"d{i}"
        frames[f"dim{i}"] = dims[spec.name]
        probes.append(f"{spec.probe} AS __p{i}")
        joins.append(f"LEFT JOIN {{dim{i}}} AS {alias} ON s.__p{i} = {alias}.{quote(spec.natural)}")
        keys[spec.fact_key] = f"CAST({alias}.{quote(spec.id_col)} AS INT) AS {spec.fact_key}"
    frames["lines"] = _lines_by_file(silver).selectExpr("*", *probes)
    measures = [
        f"{sql.round_half_up('s.' + quote(src), 2 if dtype == MONEY else 4, dtype)} AS {name}" for name, src, dtype in MEASURES
    ]
    query = f"""
SELECT
    {first_id} + {LINE_NUMBER} AS id_fact,
    {sql.date_key('s.oficializacion')} AS fecha_key,
    {', '.join(keys[k] for k in KEY_COLUMNS if k in keys)},
    s.despacho_cifrado AS despacho_id,
    s.item AS item_nro,
    s.numero_subitem AS sub_item_nro,
    s.__file_id,
    s.__pos,
    s.oficializacion,
    s.cancelacion,
    CAST(datediff(s.cancelacion, s.oficializacion) AS INT) AS dias_despacho,
    {', '.join(measures)},
    {sql.round_half_up(sql.convert_currency('s.iva', 's.cotizacion'), 2, MONEY)} AS impuesto_iva_real_usd,
    {sql.lit(batch_id)} AS batch_id,
    current_timestamp() AS fecha_carga
FROM {{lines}} AS s
{' '.join(joins)}
"""
    rows = silver.sparkSession.sql(query, **frames)
    # The byte of a line's bit, then the bit.
    byte = f"CAST(conv(hex(substring(f.bits, CAST(r.__pos % {BLOCK_LINES} div 8 AS INT) + 1, 1)), 16, 10) AS INT)"
    flag = f"coalesce(getbit({byte}, CAST(r.__pos % 8 AS INT)) = 1, false) AS es_primer_subitem"
    query = f"""
SELECT {', '.join(flag if c == 'es_primer_subitem' else f'r.{c}' for c in FACT_COLUMNS)}
FROM {{rows}} AS r LEFT JOIN {{firsts}} AS f ON r.__file_id = f.file_id AND r.__pos div {BLOCK_LINES} = f.block
"""
    return silver.sparkSession.sql(query, rows=rows, firsts=first_lines(silver) if firsts is None else firsts)


def item_lines(silver: DataFrame, year: int) -> DataFrame:
    """The flagged Silver line of each item registered in ``year``, with its FOB as the fact stores it.

    For reports on columns that the fact doesn't carry; ``silver`` must be a
    stored table or a checkpoint, as in :func:`build_fact`.
    """
    flagged = flag_first_row(with_line_position(silver), ITEM_KEYS, (*FIRST_SUBITEM_ORDER, "__file", "__pos"), "es_primer_subitem")
    items = flagged.where(f"es_primer_subitem AND {sql.in_year('oficializacion', year)}")
    return items.selectExpr("*", f"{sql.round_half_up('fob_dolar', 2, MONEY)} AS fob_usd")
