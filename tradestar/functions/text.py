"""Text cleaning and labelling expressions (each takes a column name)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradestar.functions import sql
from tradestar.functions.columns import ref
from tradestar.functions.sql import NO_AGREEMENT, TEXT_REPAIRS

# Inspection channel codes and their names: green, orange, red.
CHANNEL_NAMES = {"V": "Verde", "N": "Naranja", "R": "Rojo"}

__all__ = [
    "CHANNEL_NAMES",
    "NO_AGREEMENT",
    "TEXT_REPAIRS",
    "canonicalize_label",
    "clean_country",
    "decode_labels",
    "default_label",
    "format_money",
    "format_weight",
    "repair_text",
    "strip_code_prefix",
    "threshold_band",
    "truncate_text",
]


def strip_code_prefix(col: str, sep: str = " - ") -> Column:
    """Text after the last ``sep``, trimmed of white space; ``CN - CHINA`` gives ``CHINA``."""
    return F.expr(sql.strip_code_prefix(ref(col), sep))


def repair_text(col: str, repairs=TEXT_REPAIRS) -> Column:
    """Apply literal substring repairs in order."""
    return F.expr(sql.repair_text(ref(col), repairs))


def clean_country(col: str) -> Column:
    """Country name as the Silver cleaning defines it: strip the code, repair."""
    return F.expr(sql.clean_country(ref(col)))


def truncate_text(col: str, n: int, suffix: str = "") -> Column:
    """First ``n`` characters; ``suffix`` is appended only when text was cut."""
    return F.expr(sql.truncate_text(ref(col), n, suffix))


def canonicalize_label(col: str, canonical: str = NO_AGREEMENT) -> Column:
    """Any casing of ``canonical`` becomes ``canonical``; no trimming, null stays null."""
    return F.expr(sql.canonicalize_label(ref(col), canonical))


def default_label(col: str, label: str) -> Column:
    """Null becomes ``label``."""
    return F.expr(f"coalesce({ref(col)}, {sql.lit(label)})")


def decode_labels(col: str, mapping: dict[str, str]) -> Column:
    """Look a code up in a small literal map; unknown codes give null."""
    return F.expr(sql.decode_labels(ref(col), mapping))


def threshold_band(col: str, cuts=((20, "intensive"), (10, "moderate")), otherwise: str = "light") -> Column:
    """Band a value: the first cut it is strictly above wins, else ``otherwise``."""
    return F.expr(sql.threshold_band(ref(col), cuts, otherwise))


def format_money(col: str) -> Column:
    """Whole dollars, rounded half to even, as ``$1,234,568``."""
    return F.expr(sql.format_money(ref(col)))


def format_weight(col: str) -> Column:
    """Weights as ``x.xxM kg`` from a million, ``x.xK kg`` from a thousand, else whole kg."""
    c = f"CAST({ref(col)} AS DOUBLE)"
    return F.expr(
        f"CASE WHEN abs({c}) >= 1e6 THEN format_string('%.2fM kg', bround({c} / 1e6, 2)) "
        f"WHEN abs({c}) >= 1e3 THEN format_string('%.1fK kg', bround({c} / 1e3, 1)) "
        f"ELSE format_string('%.0f kg', bround({c}, 0)) END"
    )
