"""Spark SQL text for the cleaning and labelling expressions.

Each builder takes a column reference (a name, or any SQL expression) and
returns Spark SQL text. The Column helpers in this package wrap the same
text with ``F.expr``, and the plans embed it in ``selectExpr`` and
``spark.sql`` statements, so one definition serves both. A whole projection
written as SQL text is analysed in one step, which keeps plan construction
cheap next to building it expression by expression.
"""

from __future__ import annotations

# Silver type of every decimal measure: exact, wide enough for guaraníes.
SILVER_DECIMAL = "decimal(28,8)"

# Day/month/year with one or two digits for day and month; a time of day may
# follow and is ignored, any other text makes the value unreadable.
DAY_FIRST_PATTERN = r"^\s*(\d{1,2}/\d{1,2}/\d{4})(\s+\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?\s*$"

# The feed writes the Ñ of ESPAÑA as a backslash; this is the one repair the
# cleaning applies, as (broken text, repaired text).
TEXT_REPAIRS = (("ESPA\\A", "ESPAÑA"),)

# Every character that Unicode counts as white space.
WHITE_SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

# Canonical spelling of "no agreement"; any casing of it is merged into this.
NO_AGREEMENT = "Sin Acuerdo"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def lit(value) -> str:
    """A Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def parse_decimal_comma(expr: str, default=None, dtype: str = SILVER_DECIMAL) -> str:
    """Comma to dot, then a safe cast; a failure or null gives ``default``."""
    parsed = f"try_cast(replace({expr}, ',', '.') AS {dtype})"
    return parsed if default is None else f"coalesce({parsed}, CAST({lit(default)} AS {dtype}))"


def decimal_parse_fails(expr: str) -> str:
    return f"({expr} IS NOT NULL AND try_cast(translate({expr}, ',', '.') AS {SILVER_DECIMAL}) IS NULL)"


def parse_day_first_date(expr: str) -> str:
    """``d/M/yyyy`` text, any time part ignored; anything else (or an impossible date) is null."""
    return f"try_to_date(nullif(regexp_extract({expr}, {lit(DAY_FIRST_PATTERN)}, 1), ''), 'd/M/yyyy')"


def date_parse_fails(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {parse_day_first_date(expr)} IS NULL)"


def parse_int_text(expr: str) -> str:
    """Integer value of a text field (``07`` gives 7); otherwise null."""
    return f"try_cast({expr} AS INT)"


def int_parse_fails(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {parse_int_text(expr)} IS NULL)"


def strip_code_prefix(expr: str, sep: str = " - ") -> str:
    """Text after the last ``sep``, white space trimmed at both ends; the whole value without one."""
    return f"trim(BOTH '{WHITE_SPACE}' FROM substring_index({expr}, {lit(sep)}, -1))"


def repair_text(expr: str, repairs=TEXT_REPAIRS) -> str:
    out = expr
    for broken, fixed in repairs:
        out = f"replace({out}, {lit(broken)}, {lit(fixed)})"
    return out


def clean_country(expr: str) -> str:
    """Country name as Silver stores it: code prefix removed, Ñ repaired."""
    return repair_text(strip_code_prefix(expr))


def truncate_text(expr: str, n: int, suffix: str = "") -> str:
    """First ``n`` characters; ``suffix`` is appended only when text was cut."""
    cut = f"substring({expr}, 1, {n})"
    if not suffix:
        return cut
    return f"CASE WHEN char_length({expr}) > {n} THEN concat({cut}, {lit(suffix)}) ELSE {expr} END"


def canonicalize_label(expr: str, canonical: str = NO_AGREEMENT) -> str:
    """Values whose upper-case form equals ``canonical.upper()`` become ``canonical``; no trimming."""
    return f"CASE WHEN upper({expr}) = {lit(canonical.upper())} THEN {lit(canonical)} ELSE {expr} END"


def decode_labels(expr: str, mapping: dict[str, str]) -> str:
    """Look a code up in a literal map; other codes give null."""
    pairs = ", ".join(f"{lit(k)}, {lit(v)}" for k, v in mapping.items())
    return f"try_element_at(map({pairs}), {expr})"


def threshold_band(expr: str, cuts=((20, "intensive"), (10, "moderate")), otherwise: str = "light") -> str:
    """The label of the first cut the value is strictly above, else ``otherwise``."""
    whens = " ".join(f"WHEN {expr} > {bound} THEN {lit(label)}" for bound, label in cuts)
    return f"CASE {whens} ELSE {lit(otherwise)} END"


def format_money(expr: str) -> str:
    """Whole dollars rounded half to even, as ``$1,234,568``."""
    return f"concat('$', format_number(bround({expr}, 0), 0))"


def year_month(expr: str) -> str:
    return f"date_format({expr}, 'yyyy-MM')"


def month_name(expr: str) -> str:
    return f"date_format({expr}, 'MMMM')"


def date_key(expr: str) -> str:
    return f"CAST(date_format({expr}, 'yyyyMMdd') AS INT)"


def in_year(expr: str, year: int) -> str:
    return f"({expr} BETWEEN make_date({year}, 1, 1) AND make_date({year}, 12, 31))"


def convert_currency(amount: str, rate: str) -> str:
    """Amount divided by the row's own rate; null for a zero or null rate."""
    return f"CASE WHEN {rate} <> 0 THEN try_divide({amount}, {rate}) END"


def round_half_up(expr: str, scale: int, dtype: str) -> str:
    """Round half up and store as ``dtype``; overflow gives null."""
    return f"try_cast(round({expr}, {scale}) AS {dtype})"


def safe_ratio(num: str, den: str) -> str:
    """num / den as double; null when den is 0 or null."""
    return f"CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def pct(num: str, den: str) -> str:
    return f"(100.0 * {safe_ratio(num, den)})"
