"""Column expressions on small hand-made rows, including malformed values."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from tradestar.functions import (
    canonicalize_label,
    clean_country,
    decode_labels,
    format_money,
    format_weight,
    normalize_header,
    parse_day_first_date,
    parse_decimal_comma,
    parse_int_text,
    threshold_band,
    truncate_text,
)


@pytest.mark.parametrize(
    "header,name",
    [
        ("DESPACHO CIFRADO", "despacho_cifrado"),
        ("Despacho Cifrado ", "despacho_cifrado"),
        ("PAIS PROCEDENCIA/DESTINO", "pais_procedenciadestino"),
        ("Pais Procedencia-Destino", "pais_procedenciadestino"),
        ("DESCRIPCIÓN", "descripcin"),
        ("SUSPENSIVO / DEFINITIVO / TEMPORAL", "suspensivo__definitivo__temporal"),
    ],
)
def test_normalize_header(header, name):
    assert normalize_header(header) == name


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_parse_decimal_comma(spark):
    values = ["7312,45", "1.234,56", "S/D", "0", None, "0,005", "-3,2"]
    assert _one(spark, lambda c: parse_decimal_comma(c, 0), values) == [
        Decimal("7312.45"), Decimal("0"), Decimal("0"), Decimal("0"), Decimal("0"), Decimal("0.005"), Decimal("-3.2"),
    ]
    assert _one(spark, parse_decimal_comma, ["1.234,56", None, "12,5"]) == [None, None, Decimal("12.5")]


def test_parse_day_first_date(spark):
    values = ["16/01/2025", "7/1/2025", "07/01/2025 00:00:00", "31/02/2025", "2025-03-04", "?", None]
    d = datetime.date
    assert _one(spark, parse_day_first_date, values) == [
        d(2025, 1, 16), d(2025, 1, 7), d(2025, 1, 7), None, None, None, None,
    ]


def test_parse_int_text(spark):
    assert _one(spark, parse_int_text, ["07", "1", "x", None]) == [7, 1, None, None]


def test_clean_country(spark):
    values = ["CN - CHINA", " PY - PARAGUAY  ", "CN-CHINA", "CHINA", "ES - ESPA\\A", "KR - COREA - REPUBLICA DE", None, "\tBR - BRASIL\t"]
    assert _one(spark, clean_country, values) == [
        "CHINA", "PARAGUAY", "CN-CHINA", "CHINA", "ESPAÑA", "REPUBLICA DE", None, "BRASIL",
    ]


def test_truncate_text_counts_code_points(spark):
    text = "é" * 60
    assert _one(spark, lambda c: truncate_text(c, 50), [text]) == ["é" * 50]
    assert _one(spark, lambda c: truncate_text(c, 45, "..."), ["a" * 45, "a" * 46]) == ["a" * 45, "a" * 45 + "..."]


def test_canonicalize_label(spark):
    values = ["SIN ACUERDO", "sin acuerdo", "Sin Acuerdo", "SIN ACUERDO ", "MERCOSUR", None]
    assert _one(spark, canonicalize_label, values) == [
        "Sin Acuerdo", "Sin Acuerdo", "Sin Acuerdo", "SIN ACUERDO ", "MERCOSUR", None,
    ]


def test_labels_and_bands(spark):
    assert _one(spark, lambda c: decode_labels(c, {"V": "Verde", "N": "Naranja", "R": "Rojo"}), ["V", "v", "R", None]) == [
        "Verde", None, "Rojo", None,
    ]
    assert _one(spark, threshold_band, [20.0, 20.01, 10.0, 10.5, -3.0], "double") == [
        "moderate", "intensive", "light", "moderate", "light",
    ]


def test_formats(spark):
    assert _one(spark, format_money, [Decimal("1234567.50"), Decimal("1234568.50")], "decimal(28,2)") == [
        "$1,234,568", "$1,234,568",
    ]
    assert _one(spark, format_weight, [2_500_000.0, 2_500.0, 12.4], "double") == ["2.50M kg", "2.5K kg", "12 kg"]
