"""Post-load data-quality audits of the warehouse.

Every audit returns rows of (check, subject, value, passed): value is text
(counts as plain digits, money with two decimals, dates as yyyy-MM-dd) and a
false ``passed`` marks a finding without stopping the job.

A fact profile computes every fact figure: rows, null and orphan keys,
adjustment sums, positive FOB, flagged rows and flagged FOB in one pass, and
distinct items in a second over two columns. Silver and the dimensions get one
profile each. The individual audits explode their rows from these one-row
profiles, and :func:`post_load_audit` builds every row from one profile of
each table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tradestar.functions.sql import lit, quote
from tradestar.plans.dimensions import ALL_DIMENSIONS
from tradestar.plans.fact import KEY_COLUMNS
from tradestar.session import run_concurrently

AUDIT_COLUMNS = ("check", "subject", "value", "passed")
_SPECS_BY_KEY = {d.fact_key: d for d in ALL_DIMENSIONS}


def _row(check: str, subject: str, value: str, passed: str | None) -> str:
    """SQL struct for one audit row over a one-row profile."""
    ok = "CAST(NULL AS BOOLEAN)" if passed is None else f"CAST({passed} AS BOOLEAN)"
    return (
        f"named_struct('check', {lit(check)}, 'subject', {lit(subject)}, "
        f"'value', CAST({value} AS STRING), 'passed', {ok})"
    )


def _explode(profile: DataFrame, rows: list[str]) -> DataFrame:
    return profile.selectExpr(f"inline(array({', '.join(rows)}))")


def _money(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(28,2)) AS STRING)"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Profiles ------------------------------------------------------------------


def fact_profile(fact: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row of every fact figure the audits need; orphan counts only when ``dims`` is given.

    Distinct items are counted on their own, over two columns, so that the
    other figures are summed next to the scan instead of item by item.
    """
    frames = {"fact": fact}
    joins, orphans = [], []
    for i, key in enumerate(KEY_COLUMNS if dims else ()):
        spec = _SPECS_BY_KEY[key]
        frames[f"dim{i}"] = dims[spec.name]
        joins.append(f"LEFT JOIN (SELECT DISTINCT {quote(spec.id_col)} AS id FROM {{dim{i}}}) AS m{i} ON f.{key} = m{i}.id")
        orphans.append(f"count_if(f.{key} IS NOT NULL AND m{i}.id IS NULL) AS orphan_{key}")
    nulls = [f"count_if(f.{k} IS NULL) AS null_{k}" for k in KEY_COLUMNS]
    query = f"""
SELECT
    count(1) AS rows,
    {', '.join(nulls + orphans)},
    sum(f.ajuste_incluir) AS sum_ajuste_incluir,
    sum(f.ajuste_deducir) AS sum_ajuste_deducir,
    count_if(f.fob_usd > 0) AS rows_fob_positive,
    count_if(f.es_primer_subitem) AS flagged_rows,
    (SELECT count(DISTINCT despacho_id, item_nro) FROM {{fact}}) AS distinct_items,
    sum(CASE WHEN f.es_primer_subitem THEN f.fob_usd END) AS flagged_fob
FROM {{fact}} AS f {' '.join(joins)}
"""
    return fact.sparkSession.sql(query, **frames)


def silver_profile(silver: DataFrame) -> DataFrame:
    return silver.selectExpr(
        "count(1) AS rows",
        "count_if(despacho_cifrado IS NULL) AS null_despacho",
        "count_if(item IS NULL) AS null_item",
    )


def dimension_profile(dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: rows, repeated natural keys and repeated ids, from one union of all twelve."""
    parts = [
        dims[d.name].selectExpr(
            f"{lit(d.name)} AS dimension", f"CAST({quote(d.natural)} AS STRING) AS natural", f"{quote(d.id_col)} AS id"
        )
        for d in ALL_DIMENSIONS
    ]
    members = _union(parts)
    query = """
SELECT dimension, sum(n) AS rows,
       count_if(natural IS NOT NULL AND n > 1) AS duplicate_natural_key
FROM (SELECT dimension, natural, count(1) AS n FROM {members} GROUP BY dimension, natural)
GROUP BY dimension
"""
    natural = members.sparkSession.sql(query, members=members)
    ids = members.sparkSession.sql(
        "SELECT dimension, count_if(id IS NOT NULL AND n > 1) AS duplicate_id "
        "FROM (SELECT dimension, id, count(1) AS n FROM {members} GROUP BY dimension, id) GROUP BY dimension",
        members=members,
    )
    # An empty dimension has no members to group; it must be reported all the same.
    names = members.sparkSession.createDataFrame([(d.name,) for d in ALL_DIMENSIONS], "dimension string")
    return names.join(natural, "dimension", "left").join(ids, "dimension", "left").na.fill(0)


# Audits -------------------------------------------------------------------


def _row_count_rows(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "inline(array(named_struct('check', 'row_count', 'subject', subject, "
        "'value', CAST(n AS STRING), 'passed', n > 0)))"
    )


def audit_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every stored table; passed when above 0."""
    counted = [df.selectExpr(f"{lit(name)} AS subject", "count(1) AS n") for name, df in tables.items()]
    return _row_count_rows(_union(counted))


def _null_key_rows(profile: DataFrame) -> DataFrame:
    return _explode(profile, [_row("null_key", k, f"null_{k}", f"null_{k} = 0") for k in KEY_COLUMNS])


def _orphan_rows(profile: DataFrame) -> DataFrame:
    return _explode(profile, [_row("orphan_key", k, f"orphan_{k}", f"orphan_{k} = 0") for k in KEY_COLUMNS])


def _measure_rows(profile: DataFrame) -> DataFrame:
    return _explode(
        profile,
        [
            _row("measures", "sum_ajuste_incluir", _money("sum_ajuste_incluir"), None),
            _row("measures", "sum_ajuste_deducir", _money("sum_ajuste_deducir"), None),
            _row("measures", "rows_fob_positive", "rows_fob_positive", None),
        ],
    )


def _grain_rows(profile: DataFrame) -> DataFrame:
    same = "flagged_rows = distinct_items"
    return _explode(
        profile,
        [
            _row("item_grain", "flagged_rows", "flagged_rows", same),
            _row("item_grain", "distinct_items", "distinct_items", same),
            _row("item_grain", "flagged_fob", _money("flagged_fob"), None),
        ],
    )


def _business_rows(profile: DataFrame) -> DataFrame:
    return _explode(
        profile,
        [
            _row("business_key", "null_despacho", "null_despacho", "null_despacho = 0"),
            _row("business_key", "null_item", "null_item", "null_item = 0"),
        ],
    )


def _duplicate_rows(profile: DataFrame) -> DataFrame:
    return profile.selectExpr(
        "inline(array("
        "named_struct('check', 'duplicate_natural_key', 'subject', dimension, "
        "'value', CAST(duplicate_natural_key AS STRING), 'passed', duplicate_natural_key = 0), "
        "named_struct('check', 'duplicate_id', 'subject', dimension, "
        "'value', CAST(duplicate_id AS STRING), 'passed', duplicate_id = 0)))"
    )


def audit_null_keys(fact: DataFrame) -> DataFrame:
    """Fact rows with a null value in each dimension key; passed when 0."""
    return _null_key_rows(fact_profile(fact))


def audit_orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null key matches no member, for all twelve relationships, in one pass."""
    return _orphan_rows(fact_profile(fact, dims))


def audit_duplicate_natural_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: natural-key values and ids held by more than one row; passed when 0."""
    return _duplicate_rows(dimension_profile(dims))


def audit_calendar(dim_fecha: DataFrame) -> DataFrame:
    """Null dates, earliest and latest date and distinct years of the calendar."""
    stats = dim_fecha.selectExpr(
        "count_if(fecha IS NULL) AS nulls",
        "date_format(min(fecha), 'yyyy-MM-dd') AS lo",
        "date_format(max(fecha), 'yyyy-MM-dd') AS hi",
        "count(DISTINCT anio) AS years",
    )
    return _explode(
        stats,
        [
            _row("calendar", "null_dates", "nulls", "nulls = 0"),
            _row("calendar", "min_date", "lo", None),
            _row("calendar", "max_date", "hi", None),
            _row("calendar", "distinct_years", "years", None),
        ],
    )


def audit_business_keys(silver: DataFrame) -> DataFrame:
    """Silver rows without a declaration id or an item number."""
    return _business_rows(silver_profile(silver))


def _reconciliation_rows(silver_rows: DataFrame, fact_rows: DataFrame) -> DataFrame:
    both = silver_rows.selectExpr("rows AS s", "0 AS f").unionByName(fact_rows.selectExpr("0 AS s", "rows AS f"))
    diff = both.selectExpr("sum(s) - sum(f) AS d")
    return _explode(diff, [_row("row_reconciliation", "staging_minus_fact", "d", "d = 0")])


def audit_row_reconciliation(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Silver rows minus fact rows; passed when 0."""
    return _reconciliation_rows(silver.selectExpr("count(1) AS rows"), fact.selectExpr("count(1) AS rows"))


def audit_measures(fact: DataFrame) -> DataFrame:
    """Sums of both valuation adjustments and the count of positive FOB, over every row."""
    return _measure_rows(fact_profile(fact))


def audit_operation_flags(dim_operacion: DataFrame) -> DataFrame:
    """Members flagged as import and as export; passed when exactly one each."""
    counts = dim_operacion.selectExpr("count_if(es_importacion) AS imp", "count_if(es_exportacion) AS exp")
    return _explode(
        counts,
        [_row("operation_flags", "importacion", "imp", "imp = 1"), _row("operation_flags", "exportacion", "exp", "exp = 1")],
    )


def audit_item_grain(fact: DataFrame) -> DataFrame:
    """Flagged rows against distinct (declaration, item) pairs, and flagged FOB over all dates."""
    return _grain_rows(fact_profile(fact))


def _money_text(value) -> str | None:
    return None if value is None else f"{value:.2f}"


def post_load_audit(
    silver: DataFrame,
    dims: dict[str, DataFrame],
    fact: DataFrame,
    tables: dict[str, DataFrame],
) -> DataFrame:
    """All ten audits as one frame of (check, subject, value, passed).

    Every table is read once: the fact and Silver are profiled (one
    aggregate each), the dimensions in one union, the other tables counted,
    all as concurrent jobs. The figures are single rows, so the audit rows
    are assembled from them directly.
    """
    spark = fact.sparkSession
    others = {name: df for name, df in tables.items() if name not in ("stg_aduana", "fact_aduana") and name not in dims}
    tasks = {
        "fact": lambda: fact_profile(fact, dims).collect()[0].asDict(),
        "silver": lambda: silver_profile(silver).collect()[0].asDict(),
        "dims": lambda: {r.dimension: r.asDict() for r in dimension_profile(dims).collect()},
        "calendar": lambda: audit_calendar(dims["dim_fecha"]).collect(),
        "flags": lambda: audit_operation_flags(dims["dim_operacion"]).collect(),
        **{f"count:{name}": df.count for name, df in others.items()},
    }
    got = run_concurrently(tasks)
    facts, staged, dim_stats = got["fact"], got["silver"], got["dims"]
    counts = {"stg_aduana": staged["rows"], "fact_aduana": facts["rows"]}
    counts.update({name: dim_stats[name]["rows"] for name in dims})
    counts.update({name: got[f"count:{name}"] for name in others})

    rows: list[tuple] = []
    rows += [("row_count", name, str(counts[name]), counts[name] > 0) for name in tables]
    rows += [("null_key", k, str(facts[f"null_{k}"]), facts[f"null_{k}"] == 0) for k in KEY_COLUMNS]
    rows += [("orphan_key", k, str(facts[f"orphan_{k}"]), facts[f"orphan_{k}"] == 0) for k in KEY_COLUMNS]
    for d in ALL_DIMENSIONS:
        stats = dim_stats[d.name]
        rows.append(("duplicate_natural_key", d.name, str(stats["duplicate_natural_key"]), stats["duplicate_natural_key"] == 0))
        rows.append(("duplicate_id", d.name, str(stats["duplicate_id"]), stats["duplicate_id"] == 0))
    rows += [tuple(r) for r in got["calendar"]]
    rows += [
        ("business_key", "null_despacho", str(staged["null_despacho"]), staged["null_despacho"] == 0),
        ("business_key", "null_item", str(staged["null_item"]), staged["null_item"] == 0),
    ]
    diff = staged["rows"] - facts["rows"]
    rows.append(("row_reconciliation", "staging_minus_fact", str(diff), diff == 0))
    rows += [
        ("measures", "sum_ajuste_incluir", _money_text(facts["sum_ajuste_incluir"]), None),
        ("measures", "sum_ajuste_deducir", _money_text(facts["sum_ajuste_deducir"]), None),
        ("measures", "rows_fob_positive", str(facts["rows_fob_positive"]), None),
    ]
    rows += [tuple(r) for r in got["flags"]]
    same = facts["flagged_rows"] == facts["distinct_items"]
    rows += [
        ("item_grain", "flagged_rows", str(facts["flagged_rows"]), same),
        ("item_grain", "distinct_items", str(facts["distinct_items"]), same),
        ("item_grain", "flagged_fob", _money_text(facts["flagged_fob"]), None),
    ]
    return spark.createDataFrame(rows, "check string, subject string, value string, passed boolean")
