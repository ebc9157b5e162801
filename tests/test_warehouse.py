"""The stored load: reruns replace tables, a stopped run leaves nothing behind, Gold reads back."""

from __future__ import annotations

from pathlib import Path

from tradestar import jobs
from tradestar.plans import warehouse as W
from tradestar.plans.fact import FACT_COLUMNS


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_rerun_and_restart_give_one_clean_load(spark, small_dir, scratch_dir):
    feed, lookup = jobs.feed_paths(small_dir), jobs.lookup_path(small_dir)
    clean = W.Warehouse(spark, f"{scratch_dir}/clean")
    first = _counts(W.full_warehouse_load(clean, feed, lookup))
    assert first["stg_aduana"] == first["fact_aduana"]
    assert first["stg_destinaciones"] == 83
    assert _counts(W.full_warehouse_load(clean, feed, lookup)) == first

    # A run stopped after the dimensions, with a half-written fact left behind.
    stopped = W.Warehouse(spark, f"{scratch_dir}/stopped")
    W.create_warehouse_tables(stopped)
    W.load_silver_staging(stopped, feed)
    W.build_dimensions(stopped)
    leftover = Path(stopped.table_path("fact_aduana")) / "_temporary" / "0"
    leftover.mkdir(parents=True)
    (leftover / "part-00000.parquet").write_bytes(b"half written")
    assert _counts(W.full_warehouse_load(stopped, feed, lookup)) == first

    a = stopped.read("fact_aduana").drop("id_fact", "batch_id", "fecha_carga")
    b = clean.read("fact_aduana").drop("id_fact", "batch_id", "fecha_carga")
    keyless = [c for c in a.columns if not c.endswith("_key")]
    assert a.select(keyless).exceptAll(b.select(keyless)).count() == 0
    assert not (Path(stopped.table_path("fact_aduana")) / "_temporary").exists()


def test_gold_reads_back_as_written(spark, small_dir):
    wh = jobs.loaded_warehouse(spark, small_dir)
    status = {r.table_name: (r.rows_written, r.status) for r in W.export_star_parquet(wh).collect()}
    assert len(status) == 13 and all(s == "ok" for _, s in status.values())
    for name in W.GOLD_TABLES:
        gold = spark.read.parquet(wh.gold_path(name))
        stored = wh.read(name)
        assert gold.schema == stored.schema
        assert gold.count() == status[name][0] == stored.count()
        if name == "fact_aduana":
            gold, stored = gold.select(*FACT_COLUMNS), stored.select(*FACT_COLUMNS)
        assert gold.exceptAll(stored).count() == 0
