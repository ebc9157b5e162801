"""The twelve dimensions of the customs star schema, built from Silver staging.

Each is rebuilt in full from the distinct non-null natural-key values; there
is no history and no "unknown" member, so a null attribute gives a null key
in the fact. The ten dimensions that are plain value lists are found in one
scan of Silver: every row emits its (dimension, value) pairs, a map-side
distinct shrinks them to one row per pair and task (so the busiest office
costs one row per task), and one bucketed numbering gives every dimension
its ids. The product survivor and the calendar are separate aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.functions import sql
from tradestar.functions.sql import lit, quote
from tradestar.operators.keys import surrogate_key_sql


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension maps to Silver and to the fact.

    ``natural`` is the member's natural-key column, ``fact_key`` the fact
    column holding its id, and ``probe`` the Silver expression (SQL) whose
    value is looked up.
    """

    name: str
    id_col: str
    natural: str
    fact_key: str
    source: str

    @property
    def probe(self) -> str:
        if self.name == "dim_acuerdo":
            return sql.canonicalize_label(quote(self.source))
        return quote(self.source)


# The seven dimensions that are just the distinct values of one Silver column.
SIMPLE_DIMENSIONS = (
    DimensionSpec("dim_aduana", "id_aduana", "aduana_nombre", "aduana_key", "aduana"),
    DimensionSpec("dim_canal", "id_canal", "canal_cod", "canal_key", "canal"),
    DimensionSpec("dim_regimen", "id_regimen", "regimen_cod", "regimen_key", "regimen"),
    DimensionSpec("dim_transporte", "id_transporte", "medio_transporte_desc", "transporte_key", "medio_transporte"),
    DimensionSpec("dim_umedida", "id_umedida", "unidad_medida_desc", "umedida_key", "unidad_medida_estadistica"),
    DimensionSpec("dim_marca", "id_marca", "marca", "marca_key", "marca_item"),
    DimensionSpec("dim_destino", "id_destino", "uso_estado", "destino_key", "uso"),
)
AGREEMENT = DimensionSpec("dim_acuerdo", "id_acuerdo", "acuerdo_desc", "acuerdo_key", "acuerdo")
OPERATION = DimensionSpec("dim_operacion", "id_operacion", "operacion_desc", "operacion_key", "operacion")
COUNTRY = DimensionSpec("dim_pais", "id_pais", "pais_nombre", "pais_key", "pais_origen")
PRODUCT = DimensionSpec("dim_producto", "id_producto", "posicion_ncm", "producto_key", "posicion")
CALENDAR = DimensionSpec("dim_fecha", "id_fecha", "fecha", "fecha_key", "oficializacion")

ALL_DIMENSIONS = (*SIMPLE_DIMENSIONS, AGREEMENT, OPERATION, COUNTRY, PRODUCT, CALENDAR)
DIMENSION_NAMES = tuple(d.name for d in ALL_DIMENSIONS)
SPECS = {d.name: d for d in ALL_DIMENSIONS}
VALUE_LIST_DIMENSIONS = (*SIMPLE_DIMENSIONS, AGREEMENT, OPERATION, COUNTRY)

PRODUCT_ATTRIBUTES = ("rubro", "desc_capitulo", "desc_partida", "desc_posicion", "mercaderia")

# (dimension, Silver expression) pairs feeding the value-list dimensions; the
# country catalogue takes names from both the origin and the
# provenance/destination column.
_MEMBER_SOURCES = (
    *[(d.name, d.probe) for d in (*SIMPLE_DIMENSIONS, AGREEMENT, OPERATION)],
    (COUNTRY.name, quote("pais_origen")),
    (COUNTRY.name, quote("pais_procedenciadestino")),
)


def dimension_members(silver: DataFrame) -> DataFrame:
    """(dimension, id, member) for the ten value-list dimensions, from one scan of Silver."""
    pairs = ", ".join(f"{lit(name)}, {expr}" for name, expr in _MEMBER_SOURCES)
    values = (
        "(SELECT DISTINCT dimension, member FROM ("
        f"SELECT stack({len(_MEMBER_SOURCES)}, {pairs}) AS (dimension, member) FROM {{silver}}"
        ") WHERE member IS NOT NULL)"
    )
    query = surrogate_key_sql(values, "member", "id", group="dimension")
    return silver.sparkSession.sql(query, silver=silver).select("dimension", "id", "member")


def members_of(members: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One value-list dimension out of :func:`dimension_members`."""
    dim = members.where(F.col("dimension") == spec.name).select(
        F.col("id").alias(spec.id_col), F.col("member").alias(spec.natural)
    )
    if spec is OPERATION:
        dim = dim.selectExpr(
            spec.id_col,
            spec.natural,
            f"coalesce(startswith({spec.natural}, 'IMPORT'), false) AS es_importacion",
            f"coalesce(startswith({spec.natural}, 'EXPORT'), false) AS es_exportacion",
        )
    return dim


# Which row gives a tariff code its attributes: the one with the smallest of these.
PRODUCT_ORDER = ", ".join(
    ["-coalesce(char_length(mercaderia), -1)"]
    + [f"{c} IS NULL, {c}" for c in ("mercaderia", "rubro", "desc_capitulo", "desc_partida", "desc_posicion")]
)


def build_product_dimension(silver: DataFrame) -> DataFrame:
    """One member per tariff code; every attribute from the longest-description row.

    Ties go to the smallest description, then the smallest category and
    tariff descriptions, nulls last. ``min_by`` combines map-side, so the hot
    code (a tenth of all rows) reaches the reducer as one row per task.
    """
    attrs = ", ".join(PRODUCT_ATTRIBUTES)
    survivors = (
        f"(SELECT posicion AS posicion_ncm, min_by(struct({attrs}), struct({PRODUCT_ORDER})) AS best "
        "FROM {silver} WHERE posicion IS NOT NULL GROUP BY posicion)"
    )
    numbered = surrogate_key_sql(survivors, "posicion_ncm", PRODUCT.id_col)
    cols = ", ".join(f"best.{c} AS {c}" for c in PRODUCT_ATTRIBUTES)
    query = f"SELECT {PRODUCT.id_col}, posicion_ncm, {cols} FROM ({numbered})"
    return silver.sparkSession.sql(query, silver=silver)


def build_date_dimension(silver: DataFrame) -> DataFrame:
    """The dates seen as registration or clearance dates; the id is yyyyMMdd."""
    query = f"""
SELECT {sql.date_key('fecha')} AS id_fecha, fecha, year(fecha) AS anio, month(fecha) AS mes_numero,
       {sql.month_name('fecha')} AS mes_nombre, quarter(fecha) AS trimestre, {sql.year_month('fecha')} AS anio_mes
FROM (SELECT DISTINCT fecha FROM (SELECT explode(array(oficializacion, cancelacion)) AS fecha FROM {{silver}})
      WHERE fecha IS NOT NULL)
"""
    return silver.sparkSession.sql(query, silver=silver)


def build_all_dimensions(silver: DataFrame, members: DataFrame | None = None) -> dict[str, DataFrame]:
    """All twelve dimensions, keyed by table name.

    ``members`` may pass a stored copy of :func:`dimension_members`, so the
    ten value-list dimensions are cut from one materialised table.
    """
    members = dimension_members(silver) if members is None else members
    dims = {spec.name: members_of(members, spec) for spec in VALUE_LIST_DIMENSIONS}
    dims[PRODUCT.name] = build_product_dimension(silver)
    dims[CALENDAR.name] = build_date_dimension(silver)
    return {name: dims[name] for name in DIMENSION_NAMES}


def build_dimension(silver: DataFrame, name: str) -> DataFrame:
    """Build one dimension by table name."""
    if name == PRODUCT.name:
        return build_product_dimension(silver)
    if name == CALENDAR.name:
        return build_date_dimension(silver)
    return members_of(dimension_members(silver), SPECS[name])


# Stored schema of every dimension.
DIMENSION_SCHEMAS = {
    **{d.name: f"{d.id_col} int, {d.natural} string" for d in (*SIMPLE_DIMENSIONS, AGREEMENT, COUNTRY)},
    OPERATION.name: "id_operacion int, operacion_desc string, es_importacion boolean, es_exportacion boolean",
    PRODUCT.name: "id_producto int, posicion_ncm string, " + ", ".join(f"{c} string" for c in PRODUCT_ATTRIBUTES),
    CALENDAR.name: "id_fecha int, fecha date, anio int, mes_numero int, mes_nombre string, trimestre int, anio_mes string",
}
