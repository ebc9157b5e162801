"""End to end on a nine-line feed written as a cp1252 CSV file, with values worked by hand.

The lines are made up for the test. They cover a decimal comma, an
unreadable amount ('1.234,56'), an unreadable rate ('x'), an impossible date
(31/02), sub-item numbers that sort differently as text and as numbers, an
event of the previous year and every casing of 'sin acuerdo'.
"""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tradestar.plans import reports
from tradestar.plans.silver import build_silver
from tradestar.plans.star import star_from_silver
from tradestar.sources.feed import scan_csv_batch

HEADER = (
    "DESPACHO CIFRADO,ITEM,NUMERO SUBITEM,OPERACION,OFICIALIZACION,CANCELACION,CANAL,PAIS ORIGEN,"
    "FOB DOLAR,IVA,COTIZACION,ACUERDO,ADUANA,POSICION,RUBRO,MERCADERIA,KILO NETO,KILO BRUTO"
)
LINES = [
    'A,1,1,IMPORTACION,05/01/2025,08/01/2025,V,CN - CHINA,"100,50",70000,7000,MERCOSUR',
    'A,1,2,IMPORTACION,05/01/2025,08/01/2025,V,CN - CHINA,"100,50",70000,7000,MERCOSUR',
    'A,1,10,IMPORTACION,05/01/2025,08/01/2025,V,CN - CHINA,"100,50",70000,7000,MERCOSUR',
    'A,2,1,IMPORTACION,05/01/2025,08/01/2025,V,"ES - ESPA\\A",200,35000,7000,SIN ACUERDO',
    "B,1,10,EXPORTACION,31/12/2025,31/12/2025,R,PY - PARAGUAY,1000,0,7500,",
    "B,1,2,EXPORTACION,31/12/2025,31/12/2025,R,PY - PARAGUAY,1000,0,7500,",
    "C,1,1,IMPORTACION,30/12/2024,02/01/2025,N,CN - CHINA,400,78000,7800,sin acuerdo",
    'E,1,1,IMPORTACION,10/02/2025,,N,BR - BRASIL,"1.234,56",500,x,MERCOSUR',
    "F,1,1,IMPORTACION,31/02/2025,,V,,50,0,7000,",
]
CONSTANTS = ',ADUANA CENTRAL,8471.30.19,INFORMATICA,"LAMPARA €, 12V","1,00","2,00"'


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = Path(tmp_path_factory.mktemp("feed"))
    text = "\r\n".join([HEADER, *[line + CONSTANTS for line in LINES]]) + "\r\n"
    (folder / "2025_01.csv").write_bytes(text.encode("cp1252"))
    raw = scan_csv_batch(spark, [str(folder / "2025_01.csv")])
    return star_from_silver(build_silver(raw))


def _scalar(df):
    return df.collect()[0][0]


def test_row_counts_and_flags(star):
    fact = star.fact
    assert fact.count() == 9
    assert fact.where("es_primer_subitem").count() == 6
    assert star.items(2025).count() == 4
    flagged_b = fact.where("despacho_id = 'B' AND es_primer_subitem").select("sub_item_nro").collect()
    assert [r[0] for r in flagged_b] == [2]


def test_totals(star):
    assert _scalar(reports.total_fob(star)) == Decimal("1300.50")
    assert _scalar(reports.total_vat_usd(star)) == Decimal("15.00")
    grain = star.items(None).agg(F.sum("fob_usd")).collect()[0][0]
    assert grain == Decimal("1750.50")


def test_monthly_and_countries(star):
    months = {r.anio_mes: r.fob for r in reports.monthly_fob(star).collect()}
    assert months == {"2025-01": Decimal("300.50"), "2025-02": Decimal("0.00"), "2025-12": Decimal("1000.00")}
    countries = [(r.pais, r.fob) for r in reports.top_origin_countries(star).orderBy("rank").collect()]
    assert countries == [
        ("PARAGUAY", Decimal("1000.00")), ("ESPAÑA", Decimal("200.00")), ("CHINA", Decimal("100.50")), ("BRASIL", Decimal("0.00")),
    ]


def test_clearance_and_agreements(star):
    rows = reports.clearance_by_channel(star).collect()
    assert [(r.canal, r.items, r.avg_days) for r in rows] == [("V", 2, 3.0)]
    by_agreement = {(r.operacion, r.acuerdo): r.fob for r in reports.fob_by_agreement(star).collect()}
    assert by_agreement == {
        ("IMPORTACION", "Sin Acuerdo"): Decimal("200.00"),
        ("IMPORTACION", "MERCOSUR"): Decimal("100.50"),
        ("EXPORTACION", "Sin Acuerdo"): Decimal("1000.00"),
    }


def test_dimensions_and_null_keys(star):
    assert star.dims["dim_acuerdo"].count() == 2
    assert star.dims["dim_fecha"].count() == 6
    nulls = star.fact.agg(
        F.count_if(F.col("acuerdo_key").isNull()), F.count_if(F.col("pais_key").isNull()), F.count_if(F.col("fecha_key").isNull())
    ).collect()[0]
    assert tuple(nulls) == (3, 1, 1)


def test_csv_text_survives(star):
    descriptions = {r[0] for r in star.silver.select("mercaderia").distinct().collect()}
    assert descriptions == {"LAMPARA €, 12V"}
    assert star.silver.select("source_file").distinct().collect()[0][0] == "2025_01.csv"
