"""Each audit passes on a clean load and reports a planted fault."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradestar import jobs
from tradestar.plans import audits
from tradestar.plans.fact import FACT_COLUMNS, build_fact
from tradestar.plans.star import DEFAULT_BATCH_ID


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    return jobs.loaded_warehouse(spark, small_dir).star()


def _values(df):
    return {(r.check, r.subject): (r.value, r.passed) for r in df.collect()}


def test_clean_load_passes_structural_audits(warehouse):
    fact = warehouse.fact.select(*FACT_COLUMNS)
    orphans = _values(audits.audit_orphan_keys(fact, warehouse.dims))
    assert all(passed for _, passed in orphans.values()) and len(orphans) == 12
    dupes = _values(audits.audit_duplicate_natural_keys(warehouse.dims))
    assert all(passed for _, passed in dupes.values()) and len(dupes) == 24
    assert _values(audits.audit_row_reconciliation(warehouse.silver, fact)) == {
        ("row_reconciliation", "staging_minus_fact"): ("0", True)
    }
    flags = _values(audits.audit_operation_flags(warehouse.dims["dim_operacion"]))
    assert all(passed for _, passed in flags.values())


def test_removed_member_gives_orphans(warehouse):
    dims = dict(warehouse.dims)
    dims["dim_aduana"] = dims["dim_aduana"].where(F.col("id_aduana") != 1)
    found = _values(audits.audit_orphan_keys(warehouse.fact, dims))
    value, passed = found[("orphan_key", "aduana_key")]
    assert int(value) > 0 and passed is False


def test_duplicated_member_is_reported_and_inflates_fact(warehouse):
    dims = dict(warehouse.dims)
    dims["dim_canal"] = dims["dim_canal"].unionByName(dims["dim_canal"].where(F.col("id_canal") == 1))
    found = _values(audits.audit_duplicate_natural_keys(dims))
    assert found[("duplicate_natural_key", "dim_canal")] == ("1", False)
    assert found[("duplicate_id", "dim_canal")] == ("1", False)
    fact = build_fact(warehouse.silver, dims, DEFAULT_BATCH_ID)
    diff = _values(audits.audit_row_reconciliation(warehouse.silver, fact))
    value, passed = diff[("row_reconciliation", "staging_minus_fact")]
    assert int(value) < 0 and passed is False


def test_null_declaration_fails_business_key_and_grain(warehouse):
    silver = warehouse.silver.withColumn(
        "despacho_cifrado", F.when(F.col("item") == 1, F.lit(None)).otherwise(F.col("despacho_cifrado"))
    )
    keys = _values(audits.audit_business_keys(silver))
    assert keys[("business_key", "null_despacho")][1] is False
    fact = build_fact(silver, warehouse.dims, DEFAULT_BATCH_ID)
    grain = _values(audits.audit_item_grain(fact))
    assert grain[("item_grain", "flagged_rows")][1] is False


def test_post_load_audit_has_every_check(spark, small_dir):
    result = jobs.post_load_audit(spark, small_dir)
    checks = {r.check for r in result.select("check").distinct().collect()}
    assert checks == {
        "row_count", "null_key", "orphan_key", "duplicate_natural_key", "duplicate_id", "calendar",
        "business_key", "row_reconciliation", "measures", "operation_flags", "item_grain",
    }
    assert result.count() == result.select("check", "subject").distinct().count()
