"""Physical plans: no Python in the hot path, pruning at the scan, broadcast lookups, no cross joins."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradestar import jobs
from tradestar.plans import reports
from tradestar.plans.fact import build_fact
from tradestar.plans.silver import SILVER_COLUMNS, silver_type
from tradestar.plans.star import DEFAULT_BATCH_ID


def _plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return jobs.loaded_warehouse(spark, small_dir).star()


def test_year_filter_prunes_fact_partitions(spark, star):
    plan = _plan(spark, reports.total_fob(star))
    assert "PartitionFilters: [isnotnull(periodo" in plan
    assert "ReadSchema: struct<es_primer_subitem:boolean,oficializacion:date,fob_usd:decimal(18,2)>" in plan


def test_label_joins_broadcast_the_dimension(spark, star):
    plan = _plan(spark, reports.top_origin_countries(star))
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan


def test_fact_build_flags_by_aggregate_and_broadcasts_lookups(spark, star):
    plan = _plan(spark, build_fact(star.silver, star.dims, DEFAULT_BATCH_ID))
    assert plan.count("BroadcastHashJoin") >= 11
    # The first-line flag is a combined min per item joined back, not a window
    # that would hold a hot item's lines in one task.
    assert "Window" not in plan
    assert "partial_min" in plan
    assert "_metadata.row_index" in plan or "row_index" in plan


def test_lookups_without_broadcast_give_the_same_fact(spark, star):
    columns = [c for c in star.fact.columns if c.endswith("_key")] + ["despacho_id", "item_nro", "fob_usd"]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = build_fact(star.silver, star.dims, DEFAULT_BATCH_ID).select(columns)
        assert "BroadcastHashJoin" not in _plan(spark, shuffled)
        assert shuffled.exceptAll(star.fact.select(columns)).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_dashboard_reads_the_fact_once(spark, star):
    assert _plan(spark, reports.dashboard_dataset(star)).split("== Physical Plan ==")[-1].count("fob_usd:decimal") == 1


def test_fact_files_follow_the_months_not_the_tasks(star):
    months = star.fact.select("periodo").distinct().count()
    assert len(star.fact.inputFiles()) == months


def test_lines_meet_for_their_first_flag_without_the_texts_behind_their_ids(star):
    rows = build_fact(star.silver, star.dims, DEFAULT_BATCH_ID)._jdf.queryExecution().optimizedPlan()
    while rows.nodeName() != "Join":
        rows = rows.children().head()
    sent = rows.children().head().output().mkString(" ")
    assert "marca_key" in sent
    for text in ("marca_item", "posicion#", "pais_origen", "medio_transporte"):
        assert text not in sent


def test_stored_lines_get_their_first_flag_without_moving(spark, small_dir):
    wh = jobs.loaded_warehouse(spark, small_dir)
    fact = build_fact(wh.read("stg_aduana"), wh.dims(), DEFAULT_BATCH_ID, firsts=wh.read("first_lines"))
    plan = _plan(spark, fact)
    assert plan.count("BroadcastHashJoin") >= 12
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert fact.where("es_primer_subitem").count() == wh.read_fact().where("es_primer_subitem").count() > 0


def test_one_line_of_each_item_is_flagged_across_files_and_blocks(spark, star, tmp_path):
    # Made-up lines in two files of more than one bitmap each: null declarations, null and equal sub-items.
    given = {
        "despacho_cifrado": "if(id % 7 = 0, null, concat('D', id % 5000))", "item": "id % 3", "source_file": "'a.csv'",
        "numero_subitem": "if(id % 11 = 0, null, id % 4)", "cantidad_subitem": "id", "fob_dolar": "id % 2",
    }
    columns = [f"cast({given.get(c, 'null')} as {silver_type(c)}) as {c}" for c in SILVER_COLUMNS]
    spark.range(0, 80_000, 1, 2).selectExpr(*columns).write.parquet(f"{tmp_path}/lines")
    silver = spark.read.parquet(f"{tmp_path}/lines")
    first = Window.partitionBy("despacho_cifrado", "item").orderBy(F.col("numero_subitem").asc_nulls_last(), "fob_dolar", "cantidad_subitem")
    expected = silver.withColumn("n", F.row_number().over(first)).where("n = 1").selectExpr("int(cantidad_subitem)")
    found = build_fact(silver, star.dims, DEFAULT_BATCH_ID).where("es_primer_subitem").selectExpr("int(sub_item_cantidad)")
    assert sorted(r[0] for r in found.collect()) == sorted(r[0] for r in expected.collect())


def test_repeated_lines_are_found_without_joining_whole_lines(spark, small_dir):
    plan = _plan(spark, jobs.duplicate_feed_lines(spark, small_dir))
    assert "Join" not in plan
