"""Laws the warehouse must keep on the real tables and on the dirty copy."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradestar import jobs
from tradestar.plans import reports
from tradestar.plans.silver import SILVER_COLUMNS, build_silver
from tradestar.plans.star import star_from_silver
from tradestar.sources.feed import read_feed_tables


def _star(spark, folder):
    return star_from_silver(build_silver(read_feed_tables(spark, jobs.feed_paths(folder), SILVER_COLUMNS)))


def test_one_flag_per_item_and_fact_equals_silver(spark, data_root):
    # The dirty copy repeats lines and keys and nulls parts of the item key.
    star = _star(spark, str(data_root / "odd"))
    assert star.fact.count() == star.silver.count()
    per_item = star.fact.groupBy("despacho_id", "item_nro").agg(F.count_if("es_primer_subitem").alias("n"))
    assert per_item.where("n != 1").count() == 0


def test_shares_sum_to_100_and_tail_keeps_total(spark, small_dir):
    star = _star(spark, small_dir)
    offices = reports.customs_office_share(star).agg(F.sum("share_pct")).collect()[0][0]
    assert abs(offices - 100.0) < 1e-9
    split = reports.import_export_split(star).agg(F.sum("items_pct"), F.sum("fob_pct")).collect()[0]
    assert abs(split[0] - 100.0) < 1e-9 and abs(split[1] - 100.0) < 1e-9
    shares = reports.agreement_share(reports.fob_by_agreement(star))
    for row in shares.groupBy("operacion").agg(F.sum("fob").alias("f"), F.first("total").alias("t"), F.sum("share_pct").alias("s")).collect():
        assert row.f == row.t
        assert abs(row.s - 100.0) < 1e-9


def test_copies_of_lines_change_no_total(spark, small_dir):
    raw = read_feed_tables(spark, jobs.feed_paths(small_dir), SILVER_COLUMNS)
    once = reports.total_fob(star_from_silver(build_silver(raw))).collect()[0][0]
    doubled = reports.total_fob(star_from_silver(build_silver(raw.unionByName(raw)))).collect()[0][0]
    assert once == doubled


def test_repartitioning_changes_nothing(spark, small_dir):
    raw = read_feed_tables(spark, jobs.feed_paths(small_dir), SILVER_COLUMNS)
    a = reports.dashboard_dataset(star_from_silver(build_silver(raw)))
    b = reports.dashboard_dataset(star_from_silver(build_silver(raw.repartition(7))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_surrogate_ids_are_dense(spark, small_dir):
    star = _star(spark, small_dir)
    for name, dim in star.dims.items():
        if name == "dim_fecha":
            continue
        id_col = dim.columns[0]
        stats = dim.agg(F.min(id_col), F.max(id_col), F.count_distinct(id_col), F.count(F.lit(1))).collect()[0]
        assert tuple(stats) == (1, stats[3], stats[3], stats[3]) or stats[3] == 0


def test_product_survivor_is_longest_description(spark, small_dir):
    star = _star(spark, small_dir)
    longest = star.silver.where(F.col("posicion").isNotNull()).groupBy("posicion").agg(
        F.max(F.char_length("mercaderia")).alias("n")
    )
    dim = star.dims["dim_producto"].select("posicion_ncm", F.char_length("mercaderia").alias("m"))
    joined = longest.join(dim, longest.posicion == dim.posicion_ncm, "full_outer")
    assert joined.where(~F.col("n").eqNullSafe(F.col("m"))).count() == 0


def test_raw_feed_reconciles_with_warehouse(spark, mid_dir):
    result = jobs.reconcile_all_months(spark, mid_dir)
    assert result.where(~F.col("within_tolerance")).count() == 0
    assert result.select("anio", "mes", "operacion").distinct().count() == 36


def test_dashboard_panels_equal_their_own_reports(spark, small_dir):
    star = jobs.loaded_warehouse(spark, small_dir).star()
    expected = {("total_fob", None, reports.total_fob(star).collect()[0][0], None)}
    expected.add(("total_vat_usd", None, reports.total_vat_usd(star).collect()[0][0], None))
    expected |= {("monthly_fob", r.anio_mes, r.fob, i + 1) for i, r in enumerate(reports.monthly_fob(star).collect())}
    expected |= {("top_origins", r.pais, r.fob, r["rank"]) for r in reports.top_origin_countries(star).collect()}
    expected |= {("top_products", r.mercaderia, r.fob, r["rank"]) for r in reports.top_products(star).collect()}
    expected |= {("office_share", r.aduana, r.fob, r["rank"]) for r in reports.customs_office_share(star).collect()}
    got = {tuple(r) for r in reports.dashboard_dataset(star).collect()}
    assert got == expected
