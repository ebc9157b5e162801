"""Adding files to a loaded warehouse gives what a full load over all files gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradestar.plans import incremental
from tradestar.plans import warehouse as W
from tradestar.plans.dimensions import DIMENSION_NAMES, SPECS

# Made-up lines: declaration, item, sub-item, registration date, FOB, tariff code, goods, brand, file.
COLUMNS = ("despacho_cifrado", "item", "numero_subitem", "oficializacion", "fob_dolar", "posicion", "mercaderia", "marca_item", "source_file")
FIRST = [
    ("A", "1", "2", "05/01/2025", "10,00", "1111.11.11", "short", "ACME", "2025_01.csv"),
    ("A", "2", "1", "05/01/2025", "20,00", "1111.11.11", "short", "ACME", "2025_01.csv"),
    ("B", "1", "1", "07/02/2025", "30,00", "2222.22.22", "the longest description of all", "ACME", "2025_02.csv"),
    ("C", "1", "1", "07/03/2025", "40,00", "2222.22.22", "x", None, "2025_02.csv"),
    (None, None, "3", None, "5,00", None, None, None, "2025_02.csv"),
]
LATER = [
    # Takes the flag of item A/1, and gives code 1111 a longer description.
    ("A", "1", "1", "05/01/2025", "11,00", "1111.11.11", "a longer description", "NEW", "2026_01.csv"),
    # Loses to the line that is there, as do lines sent again.
    ("B", "1", "4", "01/04/2025", "31,00", "2222.22.22", "short", "ACME", "2026_01.csv"),
    ("A", "2", "1", "05/01/2025", "20,00", "1111.11.11", "short", "ACME", "2026_01.csv"),
    ("D", "1", None, "09/01/2026", "50,00", "3333.33.33", None, "acme", "2026_01.csv"),
    ("D", "1", None, "09/01/2026", "50,00", "3333.33.33", None, "acme", "2026_01.csv"),
    (None, None, "1", None, "6,00", None, None, None, "2026_01.csv"),
]
SAME = {"operacion": "IMPORTACION", "aduana": "PUERTO", "pais_origen": "CN - CHINA", "cotizacion": "7000,00", "iva": "700"}


@pytest.fixture()
def files(spark, scratch_dir):
    paths = []
    for name, rows in (("first", FIRST), ("later", LATER)):
        table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)).withColumns({k: F.lit(v) for k, v in SAME.items()})
        paths.append(f"{scratch_dir}/{name}.parquet")
        table.write.parquet(paths[-1])
    return paths


def rows_of(wh: W.Warehouse) -> list:
    return sorted(map(repr, incremental.described_rows(wh).collect()))


def test_added_files_equal_a_full_load(spark, files, scratch_dir):
    base = f"{scratch_dir}/base"
    W.publish_load(spark, base, files[:1], None)
    before = W.current_warehouse(spark, base)
    members = {n: {tuple(r) for r in before.read(n).select(SPECS[n].id_col, SPECS[n].natural).collect()} for n in DIMENSION_NAMES}
    ids = {(r.despacho_id, r.item_nro, r.sub_item_nro): r.id_fact for r in before.read_fact().collect()}

    after = incremental.add_feed_files(spark, base, files[1:])
    W.publish_load(spark, f"{scratch_dir}/whole", files, None)
    whole = W.current_warehouse(spark, f"{scratch_dir}/whole")
    assert rows_of(after) == rows_of(whole)
    for name in (W.SILVER_TABLE, W.MONTHLY_TABLE):
        assert sorted(map(repr, after.read(name).collect())) == sorted(map(repr, whole.read(name).collect()))
    for name in DIMENSION_NAMES:
        spec = SPECS[name]
        found = {tuple(r) for r in after.read(name).select(spec.id_col, spec.natural).collect()}
        assert members[name] <= found and len({i for i, _ in found}) == len(found)
        a, b = (sorted(map(repr, wh.read(name).drop(spec.id_col).collect())) for wh in (after, whole))
        assert a == b
    rows = after.read_fact().collect()
    assert len({r.id_fact for r in rows}) == len(rows) == len(FIRST) + len(LATER)
    kept = {r.id_fact: (r.despacho_id, r.item_nro, r.sub_item_nro) for r in rows}
    assert all(kept[i] == key for key, i in ids.items())
    # March is untouched and stays where it was.
    assert any(f.startswith(before.root) and f.endswith("periodo=202503") for f in after.folders[W.FACT_TABLE])

    again = incremental.add_feed_files(spark, base, files)
    assert again == after and rows_of(again) == rows_of(whole)
    audit = W.run_post_load_audit(again)
    assert audit.where("NOT passed").count() == W.run_post_load_audit(whole).where("NOT passed").count()
    published = {r.table_name: r.row_count for r in W.publish_sql_tables(again, "added").collect()}
    assert published["fact_aduana"] == published["stg_aduana"] == len(rows)
    assert {r.table_name: r.row_count for r in W.publish_sql_tables(whole, "added").collect()} | {"stg_destinaciones": 0} == published | {"stg_destinaciones": 0}


def test_nothing_to_add_to_is_an_error(spark, files, scratch_dir):
    with pytest.raises(W.LoadError):
        incremental.add_feed_files(spark, f"{scratch_dir}/none", files)
