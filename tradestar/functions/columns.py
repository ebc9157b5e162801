"""Small helpers shared by the Column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradestar.functions.sql import quote


def ref(col: str) -> str:
    """SQL text for a column name (``a.b`` stays a qualified reference)."""
    return ".".join(quote(part) for part in col.split("."))


def as_column(col) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col
