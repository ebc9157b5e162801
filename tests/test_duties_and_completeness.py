"""Duty forgone and month completeness on small feeds worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

from tradestar.plans.duties import duty_forgone_by_agreement
from tradestar.plans.star import Star

DAY = datetime.date(2025, 3, 4)


def test_duty_is_measured_against_the_codes_normal_rate(spark):
    # item, sub-item, operation, code, agreement, duty, taxable value
    rows = [
        (1, 1, "IMPORTACION", "01", None, 10, 100),
        (2, 1, "IMPORTACION", "01", "SIN ACUERDO", 30, 100),  # normal rate of 01: 40 / 200
        (3, 1, "IMPORTACION", "01", "MERCOSUR", 5, 100),
        (3, 2, "IMPORTACION", "01", "MERCOSUR", 5, 100),  # the item's amounts again
        (4, 1, "IMPORTACION", "01", "MERCOSUR", 90, 200),
        (5, 1, "IMPORTACION", "02", "MERCOSUR", 7, 100),  # nothing of 02 comes without an agreement
        (6, 1, "IMPORTACION", "03", "Sin Acuerdo", 7, 0),
        (7, 1, "IMPORTACION", "03", "ACE 14", 7, 100),  # normal items of 03 have no value
        (8, 1, "EXPORTACION", "01", "MERCOSUR", 1000, 100),
        (9, 1, "IMPORTACION", None, "MERCOSUR", 1000, 100),
        (10, 1, None, "01", "MERCOSUR", 1000, 100),
    ]
    silver = spark.createDataFrame(
        [("d", i, s, "f", DAY, o, p, a, Decimal(d), Decimal(b), Decimal(1), Decimal(1)) for i, s, o, p, a, d, b in rows],
        "despacho_cifrado string, item int, numero_subitem int, source_file string, oficializacion date, operacion string, posicion string,"
        " acuerdo string, derecho decimal(28,8), imponible_gs decimal(28,8), fob_dolar decimal(28,8), iva decimal(28,8)",
    ).checkpoint()
    operations = spark.createDataFrame(
        [("IMPORTACION", True), ("EXPORTACION", False)], "operacion_desc string, es_importacion boolean"
    )
    star = Star(fact=silver, dims={"dim_operacion": operations}, silver=silver)
    found = {r.acuerdo: tuple(r)[1:] for r in duty_forgone_by_agreement(star).collect()}
    assert found == {"MERCOSUR": (3, 1, Decimal(95), 60.0, -35.0), "ACE 14": (1, 1, Decimal(0), 0.0, 0.0)}
    assert duty_forgone_by_agreement(star, 2024).count() == 0
