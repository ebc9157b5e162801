"""Calendar expressions (each takes a column name)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradestar.functions import sql
from tradestar.functions.columns import ref


def date_key(col: str) -> Column:
    """Date as the integer yyyyMMdd."""
    return F.expr(sql.date_key(ref(col)))


def month_name(col: str) -> Column:
    """Full English month name (``September``)."""
    return F.expr(sql.month_name(ref(col)))


def year_month_label(col: str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.expr(sql.year_month(ref(col)))


def calendar_parts(col: str) -> dict[str, Column]:
    """Year, month number, month name, quarter and ``yyyy-MM`` of a date."""
    c = ref(col)
    return {
        "anio": F.expr(f"year({c})"),
        "mes_numero": F.expr(f"month({c})"),
        "mes_nombre": F.expr(sql.month_name(c)),
        "trimestre": F.expr(f"quarter({c})"),
        "anio_mes": F.expr(sql.year_month(c)),
    }


def days_between(start: str, end: str) -> Column:
    """Signed whole days from ``start`` to ``end``; null if either is null."""
    return F.expr(f"datediff({ref(end)}, {ref(start)})")


def in_year(col: str, year: int) -> Column:
    """Date inside calendar year ``year`` (null dates are out)."""
    return F.expr(sql.in_year(ref(col), year))


def in_month(col: str, year: int, month: int) -> Column:
    """Date inside month ``month`` of ``year``."""
    c = ref(col)
    return F.expr(f"({c} >= make_date({year}, {month}, 1) AND {c} < add_months(make_date({year}, {month}, 1), 1))")
