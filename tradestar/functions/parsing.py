"""Parsing of the feed's raw text into typed values.

The feed delivers every field as text: numbers with a decimal comma, dates
day first, item numbers as text. These are built-in Spark SQL expressions
(see :mod:`tradestar.functions.sql`), so they run in whole-stage codegen
next to the scan; each helper takes a column name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradestar.functions import sql
from tradestar.functions.columns import ref
from tradestar.functions.sql import SILVER_DECIMAL

_HEADER_DROP = re.compile(r"[^A-Za-z0-9_]")

__all__ = [
    "SILVER_DECIMAL",
    "date_parse_fails",
    "decimal_parse_fails",
    "int_parse_fails",
    "normalize_header",
    "parse_day_first_date",
    "parse_decimal_comma",
    "parse_int_text",
]


def normalize_header(header: str) -> str:
    """Normalise one source header into a column name.

    In order: trim both ends, lower-case, each space to ``_``, then delete
    every character outside ASCII letters, digits and ``_``. Accented letters
    vanish (``DESCRIPCIÓN`` gives ``descripcin``).
    """
    name = header.strip().lower().replace(" ", "_")
    return _HEADER_DROP.sub("", name)


def parse_decimal_comma(col: str, default=None, dtype: str = SILVER_DECIMAL) -> Column:
    """Read a decimal-comma number; unreadable (``1.234,56``, ``S/D``) or null gives ``default``."""
    return F.expr(sql.parse_decimal_comma(ref(col), default, dtype))


def decimal_parse_fails(col: str) -> Column:
    """True where a non-null raw value would not parse as a decimal-comma number."""
    return F.expr(sql.decimal_parse_fails(ref(col)))


def parse_day_first_date(col: str) -> Column:
    """Parse ``d/M/yyyy`` text, ignoring any time part; anything else is null."""
    return F.expr(sql.parse_day_first_date(ref(col)))


def date_parse_fails(col: str) -> Column:
    """True where a non-null raw value is not a valid day-first date."""
    return F.expr(sql.date_parse_fails(ref(col)))


def parse_int_text(col: str) -> Column:
    """Integer value of a text field (``07`` gives 7); otherwise null."""
    return F.expr(sql.parse_int_text(ref(col)))


def int_parse_fails(col: str) -> Column:
    """True where a non-null raw value is not an integer."""
    return F.expr(sql.int_parse_fails(ref(col)))
