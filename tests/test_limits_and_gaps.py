"""Figures exactly on a limit, empty inputs, and tables that readers use while they are replaced."""

from __future__ import annotations

import os
import random
import shutil
import statistics

import pytest
from pyspark.sql import functions as F

from tradestar import jobs
from tradestar.functions.parsing import parse_day_first_date
from tradestar.functions.sql import strip_code_prefix
from tradestar.operators.aggregates import collapse_long_tail, median_by_key
from tradestar.plans import audits, reports
from tradestar.plans import warehouse as W
from tradestar.plans.star import Star
from tradestar.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return jobs.loaded_warehouse(spark, small_dir)


def test_a_share_of_exactly_the_limit_is_kept(spark):
    rows = [("I", "big", "28.71"), ("I", "edge", "0.29")]
    df = spark.createDataFrame(rows, "op string, label string, fob string").withColumn("fob", F.col("fob").cast("decimal(28,2)"))
    assert {r["label"] for r in collapse_long_tail(df, "op", "label", "fob", "other").collect()} == {"big", "edge"}


def test_packaging_bands_and_ties_at_their_limits(spark):
    rows = [("a", "0.35", "0.28"), ("b", "0.36", "0.28"), ("c", "0.70", "0.63"), ("d", "1.10", "0.77"), ("e", "3.30", "2.31")]
    fact = spark.createDataFrame(rows, "rubro string, kilo_bruto string, kilo_neto string").selectExpr(
        "true AS es_primer_subitem", "date'2025-02-03' AS oficializacion", "rubro AS producto_key",
        "CAST(kilo_bruto AS DECIMAL(18,2)) AS kilo_bruto", "CAST(kilo_neto AS DECIMAL(18,2)) AS kilo_neto", "CAST(1 AS DECIMAL(18,2)) AS flete_usd",
    )
    product = spark.createDataFrame([(r[0], r[0]) for r in rows], "producto_id string, rubro string")
    from tradestar.plans.dimensions import SPECS

    star = Star(fact=fact, dims={"dim_producto": product.withColumnRenamed("producto_id", SPECS["dim_producto"].id_col)})
    table = reports.packaging_by_category(star)
    assert {r["rubro"]: r["band"] for r in table.collect()} == {"a": "moderate", "b": "intensive", "c": "light", "d": "intensive", "e": "intensive"}
    ranked = reports.packaging_rankings(table).where("ranking = 'ratio'").orderBy("rank")
    assert [r["rubro"] for r in ranked.collect()] == ["d", "e", "b", "a", "c"]
    best = reports.packaging_kpis(table).first()
    assert (best["top_ratio_rubro"], best["top_packaging_rubro"], round(best["top_packaging_kg"], 2)) == ("d", "e", 0.99)


def test_a_year_without_items_still_has_totals(wh):
    rows = reports.dashboard_dataset(wh.star(), 1999).collect()
    assert sorted((r["panel"], r["value"]) for r in rows) == [("total_fob", None), ("total_vat_usd", None)]


def test_the_audit_reports_an_empty_dimension(wh):
    star, tables = wh.star(), wh.tables()
    dims = star.dims | {"dim_canal": star.dims["dim_canal"].limit(0)}
    tables |= {"dim_canal": dims["dim_canal"]}
    whole = {tuple(r) for r in audits.post_load_audit(star.silver, dims, star.fact, tables).collect()}
    parts = [
        audits.audit_row_counts(tables), audits.audit_null_keys(star.fact), audits.audit_orphan_keys(star.fact, dims),
        audits.audit_duplicate_natural_keys(dims), audits.audit_calendar(dims["dim_fecha"]), audits.audit_business_keys(star.silver),
        audits.audit_row_reconciliation(star.silver, star.fact), audits.audit_measures(star.fact),
        audits.audit_operation_flags(dims["dim_operacion"]), audits.audit_item_grain(star.fact),
    ]
    assert whole == {tuple(r) for part in parts for r in part.collect()}
    assert ("row_count", "dim_canal", "0", False) in whole


def test_only_a_time_may_follow_a_date_and_any_white_space_is_trimmed(spark):
    rows = [("05/03/2025",), ("5/3/2025 00:00:00",), ("05/03/2025 basura",), ("05/03/2025x",)]
    dates = spark.createDataFrame(rows, "t string").select(parse_day_first_date("t").cast("string").alias("d"))
    assert [r["d"] for r in dates.collect()] == ["2025-03-05", "2025-03-05", None, None]
    names = spark.createDataFrame([("CN - \u00a0CHINA\u00a0 ",)], "t string").selectExpr(f"{strip_code_prefix('t')} AS n")
    assert names.first()["n"] == "CHINA"


def test_readers_keep_complete_tables_until_a_load_is_published(spark, small_dir, scratch_dir):
    feed, lookup = jobs.feed_paths(small_dir), jobs.lookup_path(small_dir)
    assert W.current_warehouse(spark, scratch_dir) is None
    W.publish_load(spark, scratch_dir, feed[1:], lookup)
    first = W.current_warehouse(spark, scratch_dir)
    rows = first.read("fact_aduana").count()
    with pytest.raises(W.FeedError):
        W.publish_load(spark, scratch_dir, [f"{scratch_dir}/missing"], lookup)
    assert W.current_warehouse(spark, scratch_dir) == first and first.read("fact_aduana").count() == rows
    # Without a dictionary the earlier lookup stays.
    W.publish_load(spark, scratch_dir, feed[1:], None)
    second = W.current_warehouse(spark, scratch_dir)
    assert second != first and second.read("stg_destinaciones").count() == 83


def test_a_changed_feed_is_loaded_again(spark, small_dir, scratch_dir):
    folder = f"{scratch_dir}/feed"
    os.mkdir(folder)
    for path in (*jobs.feed_paths(small_dir), jobs.lookup_path(small_dir)):
        shutil.copyfile(path, f"{folder}/{os.path.basename(path)}")
    before = jobs.loaded_warehouse(spark, folder)
    assert jobs.loaded_warehouse(spark, folder) == before
    os.utime(f"{folder}/customs_lines.parquet", (1, 1))
    assert jobs.loaded_warehouse(spark, folder) != before


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Session())


def test_offices_regimes_and_partners_add_up(spark, small_dir, wh):
    star = wh.star()
    total = reports.total_fob(star).first()["total_fob"]
    regimes = jobs.destination_regime_mix(spark, small_dir)
    assert regimes.agg(F.sum("fob")).first()[0] == total
    by_channel = {r["canal"]: r["items"] for r in reports.clearance_by_channel(star).collect()}
    offices = jobs.clearance_by_office(spark, small_dir)
    assert {r["canal"]: r["n"] for r in offices.groupBy("canal").agg(F.sum("items").alias("n")).collect()} == by_channel
    split = {r["operacion"]: r["fob"] for r in reports.import_export_split(star).collect()}
    sums = jobs.trade_balance_by_partner(spark, small_dir).agg(F.sum("import_fob").alias("i"), F.sum("export_fob").alias("e"), F.sum("balance").alias("b")).first()
    assert (sums["i"], sums["e"], sums["b"]) == (split["IMPORTACION"], split["EXPORTACION"], split["EXPORTACION"] - split["IMPORTACION"])


def test_medians_equal_a_full_sort(spark):
    rng = random.Random(8)
    values = {"one": [2.5], "two": [1.0, 900.0], "ties": [3.0] * 7 + [4.0] * 7, "many": [rng.lognormvariate(1, 2) for _ in range(501)]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "code string, value double")
    found = {r["code"]: (r["rows"], r["median"]) for r in median_by_key(rows, "code", "value").collect()}
    assert found == {k: (len(vs), statistics.median(vs)) for k, vs in values.items()}


def test_tables_can_be_queried_by_name(spark, wh):
    for _ in range(2):
        names = {r["table_name"]: (r["kind"], r["row_count"]) for r in W.publish_sql_tables(wh, "dw_test").collect()}
    assert len(names) == 17
    assert names["fact_aduana"] == ("table", wh.read_fact().count())
    assert names[W.ITEM_VIEW] == ("view", reports.item_analysis_view(wh.star()).count())
    assert spark.sql("SELECT count(1) AS n FROM dw_test.fact_aduana WHERE es_primer_subitem").first()["n"] > 0


def test_csv_folder_loads_under_each_files_own_header(spark, scratch_dir):
    # Made-up files in two layouts, with an over-long record that ends in empty fields and a short one.
    folder = f"{scratch_dir}/csv"
    os.mkdir(folder)
    first = 'DESPACHO CIFRADO,ITEM,MERCADERIA,FOB DOLAR\r\nA,1,"x, ""y""\nz","10,5"\r\nB,1,too long,1,\r\nC,2\r\n'
    second = 'Fob Dolar,Item,Despacho Cifrado \r\n"7,25",3,D\r\n'
    for name, text in (("2025_01.csv", first), ("2026_01.csv", second)):
        with open(f"{folder}/{name}", "w", encoding="cp1252", newline="") as f:
            f.write(text)
    warehouse = W.Warehouse(spark, f"{scratch_dir}/wh")
    W.load_silver_staging(warehouse, [folder])
    rows = {(r["despacho_cifrado"], r["item"], r["mercaderia"], float(r["fob_dolar"]), r["source_file"]) for r in warehouse.read("stg_aduana").collect()}
    assert rows == {("A", 1, 'x, "y"\nz', 10.5, "2025_01.csv"), ("C", 2, None, 0.0, "2025_01.csv"), ("D", 3, None, 7.25, "2026_01.csv")}


def test_csv_records_are_read_like_files(spark):
    from tradestar.sources.feed import read_csv_records

    headers = spark.createDataFrame([("1.csv", "ITEM,B C,D"), ("2.csv", "D,Item")], "source_file string, header string")
    lines = [("1.csv", r'1,"a\","b"'), ("1.csv", "2,,,"), ("1.csv", '3,""'), ("2.csv", '"x\r\ny",4')]
    found = read_csv_records(headers, spark.createDataFrame(lines, "source_file string, record string")).orderBy("item").collect()
    assert [(r["item"], r["b_c"], r["d"]) for r in found] == [("1", "a\\", "b"), ("3", None, None), ("4", None, "x\r\ny")]
