"""Column expressions: parsing, text cleaning, calendar, money and labels.

All are built-in Spark expressions, so they compile into whole-stage codegen.
"""

from tradestar.functions.dates import (
    calendar_parts,
    date_key,
    days_between,
    in_month,
    in_year,
    month_name,
    year_month_label,
)
from tradestar.functions.parsing import (
    SILVER_DECIMAL,
    normalize_header,
    parse_day_first_date,
    parse_decimal_comma,
    parse_int_text,
)
from tradestar.functions.text import (
    CHANNEL_NAMES,
    NO_AGREEMENT,
    canonicalize_label,
    clean_country,
    decode_labels,
    default_label,
    format_money,
    format_weight,
    repair_text,
    strip_code_prefix,
    threshold_band,
    truncate_text,
)

__all__ = [
    "CHANNEL_NAMES",
    "NO_AGREEMENT",
    "SILVER_DECIMAL",
    "calendar_parts",
    "canonicalize_label",
    "clean_country",
    "date_key",
    "days_between",
    "decode_labels",
    "default_label",
    "format_money",
    "format_weight",
    "in_month",
    "in_year",
    "month_name",
    "normalize_header",
    "parse_day_first_date",
    "parse_decimal_comma",
    "parse_int_text",
    "repair_text",
    "strip_code_prefix",
    "threshold_band",
    "truncate_text",
    "year_month_label",
]
