"""Add newly arrived feed files to a loaded warehouse, with the result of a full load.

Only what the new lines touch is computed and written: their own Silver rows,
new dimension members, and the months of the fact in which they add rows or take
an item's flag. All other Silver files and months stay where they are, and the
new load refers to them. Existing members and fact rows keep their ids. Like a
full load, this one is published in a single step after it has finished, so
readers see the warehouse before or after it, and a stopped run changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.functions.sql import quote
from tradestar.operators.keys import order_tuple_sql
from tradestar.plans import warehouse as W
from tradestar.plans.dimensions import (
    CALENDAR, DIMENSION_NAMES, PRODUCT, PRODUCT_ATTRIBUTES, PRODUCT_ORDER, SPECS, VALUE_LIST_DIMENSIONS, build_date_dimension,
    build_product_dimension, dimension_members, members_of,
)
from tradestar.plans.fact import FIRST_SUBITEM_ORDER, ITEM_KEYS, LOAD_LINES, build_fact, with_line_position
from tradestar.plans.reports import item_analysis_view, monthly_revenue_table
from tradestar.plans.silver import SILVER_COLUMNS, build_silver
from tradestar.plans.star import DEFAULT_BATCH_ID, PERIOD_COL, Star
from tradestar.session import run_concurrently
from tradestar.sources.feed import read_feed

#: Tables that only serve the load itself.
SHARED_ITEMS = "shared_items"
ADDED_ROWS = "added_rows"


def new_lines(old: W.Warehouse, feed_paths: Sequence[str]) -> DataFrame:
    """Cleaned lines of the feed files, by ``source_file``, that the warehouse doesn't have yet."""
    lines = build_silver(read_feed(old.spark, feed_paths, SILVER_COLUMNS))
    # One name per monthly file.
    loaded = [r[0] for r in old.read(W.SILVER_TABLE).select("source_file").distinct().collect()]
    return lines.where(~F.coalesce(F.col("source_file"), F.lit("")).isin([name or "" for name in loaded]))


def extended_dimensions(old: W.Warehouse, added: DataFrame, members: DataFrame) -> dict[str, DataFrame]:
    """All twelve dimensions with the members that ``added`` brings; new ids follow the largest old one.

    A tariff code's attributes come from the best line of all: the old best
    line, which the dimension holds, competes with the new ones.
    """
    numbered = [n for n in DIMENSION_NAMES if n != CALENDAR.name]
    tops = [old.read(n).select(F.lit(n).alias("name"), F.coalesce(F.max(SPECS[n].id_col), F.lit(0)).alias("top")) for n in numbered]
    last = {r["name"]: r["top"] for r in reduce(DataFrame.unionAll, tops).collect()}
    dims = {}
    for spec in VALUE_LIST_DIMENSIONS:
        known = old.read(spec.name)
        new = members_of(members, spec).join(known.select(spec.natural), spec.natural, "left_anti")
        dims[spec.name] = known.unionByName(new.withColumn(spec.id_col, F.col(spec.id_col) + last[spec.name]))
    known = old.read(PRODUCT.name).withColumn("known", F.col(PRODUCT.id_col))
    new = build_product_dimension(added).withColumns({"known": F.lit(None).cast("int"), PRODUCT.id_col: F.col(PRODUCT.id_col) + last[PRODUCT.name]})
    attributes = ", ".join(PRODUCT_ATTRIBUTES)
    best = known.unionByName(new).groupBy(PRODUCT.natural).agg(
        F.coalesce(F.max("known"), F.max(PRODUCT.id_col)).alias(PRODUCT.id_col),
        F.expr(f"min_by(struct({attributes}), struct({PRODUCT_ORDER}))").alias("best"),
    )
    dims[PRODUCT.name] = best.select(PRODUCT.id_col, PRODUCT.natural, "best.*")
    dims[CALENDAR.name] = old.read(CALENDAR.name).unionByName(build_date_dimension(added)).distinct()
    return dims


def items_with_old_lines(old: W.Warehouse, added: DataFrame) -> DataFrame:
    """(despacho_id, item_nro, new_first) of each item that has lines on both sides; whether its first line is a new one."""
    order = order_tuple_sql((*FIRST_SUBITEM_ORDER, "__file", "__pos"))
    first = lambda lines: with_line_position(lines).groupBy(*ITEM_KEYS).agg(F.min(F.expr(order)).alias("first"))
    new, lines = first(added).alias("n"), old.read(W.SILVER_TABLE)
    same = lambda a, b: " AND ".join(f"{a}.{quote(k)} <=> {b}.{quote(k)}" for k in ITEM_KEYS)
    before = with_line_position(lines).alias("o").join(new, F.expr(same("o", "n")), "left_semi")
    before = before.groupBy(*ITEM_KEYS).agg(F.min(F.expr(order)).alias("first")).alias("b")
    keys = [F.col(f"n.{k}").alias(name) for k, name in zip(ITEM_KEYS, ("despacho_id", "item_nro"))]
    return new.join(before, F.expr(same("n", "b"))).select(*keys, F.expr("n.first < b.first").alias("new_first"))


def keep_flag(rows: DataFrame, lost: DataFrame) -> DataFrame:
    """``rows`` of the fact with the flag taken from the items in ``lost``."""
    gone = lost.select(F.col("despacho_id").alias("__d"), F.col("item_nro").alias("__i"), F.lit(True).alias("__lost"))
    joined = rows.join(gone, F.col("despacho_id").eqNullSafe(F.col("__d")) & F.col("item_nro").eqNullSafe(F.col("__i")), "left")
    flag = F.col("es_primer_subitem") & F.col("__lost").isNull()
    return joined.withColumn("es_primer_subitem", flag).select(*rows.columns)


def _months(rows: DataFrame) -> set[int | None]:
    return {r[0] for r in rows.select(PERIOD_COL).distinct().collect()}


def _in_months(months: set[int | None]):
    return F.coalesce(F.col(PERIOD_COL), F.lit(0)).isin([m or 0 for m in months])


def _month_folders(wh: W.Warehouse) -> dict[int | None, str]:
    """Where each month of the fact is stored."""
    folders = wh.folders.get(W.FACT_TABLE)
    if folders is None:
        table = wh.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(wh.table_path(W.FACT_TABLE))
        fs = table.getFileSystem(wh.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(table)]
        folders = [f"{wh.table_path(W.FACT_TABLE)}/{n}" for n in names if n.startswith(f"{PERIOD_COL}=")]
    month = lambda folder: folder.rsplit("=", 1)[1]
    return {None if month(f) == W.NO_PERIOD else int(month(f)): f for f in folders}


def add_feed_files(spark: SparkSession, base: str, feed_paths: Sequence[str], batch_id: str = DEFAULT_BATCH_ID) -> W.Warehouse:
    """Add feed tables, CSV files or folders of CSV files to the warehouse under ``base``; the current warehouse afterwards.

    A file is known by its ``source_file``; one that was added before is passed
    over, so sending it again changes nothing. The Gold export and the audit are
    separate jobs (:func:`~tradestar.plans.warehouse.export_star_parquet`,
    :func:`~tradestar.plans.warehouse.run_post_load_audit`).
    """
    base = base.rstrip("/")
    old, load = W.current_warehouse(spark, base), uuid.uuid4().hex
    if old is None:
        raise W.LoadError(f"no warehouse to add to under {base}")
    new = W.Warehouse(spark, f"{base}/loads/{load}")
    if new.write(new_lines(old, feed_paths), W.SILVER_TABLE) == 0:
        return old
    added = new.read(W.SILVER_TABLE)

    new.write(dimension_members(added), W.MEMBERS_TABLE)
    dims = extended_dimensions(old, added, new.read(W.MEMBERS_TABLE))
    tasks = {name: partial(new.write, df, name) for name, df in dims.items()}
    run_concurrently({**tasks, SHARED_ITEMS: partial(new.write, items_with_old_lines(old, added), SHARED_ITEMS)}, workers=len(tasks) + 1)

    shared, fact = new.read(SHARED_ITEMS), old.read_fact()
    first_id = (max(0, fact.agg(F.max("id_fact")).first()[0] or 0) // LOAD_LINES + 1) * LOAD_LINES
    rows = W.with_period(build_fact(added, new.dims(), batch_id, first_id))
    new.write(keep_flag(rows, shared.where("NOT new_first")), ADDED_ROWS)
    rows, lost = new.read(ADDED_ROWS), shared.where("new_first")
    flagged = fact.where("es_primer_subitem").alias("f")
    same = F.col("f.despacho_id").eqNullSafe(F.col("l.despacho_id")) & F.col("f.item_nro").eqNullSafe(F.col("l.item_nro"))
    touched = _months(rows) | _months(flagged.join(lost.alias("l"), same, "left_semi"))
    months = keep_flag(fact.where(_in_months(touched)), lost).unionByName(rows)
    new.write(months.hint("rebalance", PERIOD_COL), W.FACT_TABLE, [PERIOD_COL])

    # Months are told by name in the monthly table.
    month = "year(to_date(concat(anio, ' ', mes_nombre), 'yyyy MMMM')) * 100 + month(to_date(concat(anio, ' ', mes_nombre), 'yyyy MMMM'))"
    others = old.read(W.MONTHLY_TABLE).withColumn(PERIOD_COL, F.expr(month)).where(~_in_months(touched)).drop(PERIOD_COL)
    view = item_analysis_view(Star(fact=new.read_fact(), dims=new.dims()))
    new.write(others.unionByName(monthly_revenue_table(view)).coalesce(1), W.MONTHLY_TABLE)

    stay = {month: folder for month, folder in _month_folders(old).items() if month not in touched}
    folders = {
        W.SILVER_TABLE: [*old.folders.get(W.SILVER_TABLE, [old.table_path(W.SILVER_TABLE)]), new.table_path(W.SILVER_TABLE)],
        W.FACT_TABLE: [*stay.values(), *_month_folders(new).values()],
    }
    if old.holds(W.LOOKUP_STORE):
        folders[W.LOOKUP_STORE] = old.folders.get(W.LOOKUP_STORE, [old.table_path(W.LOOKUP_STORE)])
    listed = [(name, place, folder) for name, paths in folders.items() for place, folder in enumerate(paths)]
    W.write_parquet(spark.createDataFrame(listed, "table_name string, place int, folder string").coalesce(1), f"{new.root}/{W.SHARED_FOLDERS}")
    W.publish(spark, base, load)
    return W.current_warehouse(spark, base)


def described_rows(wh: W.Warehouse) -> DataFrame:
    """Every fact row with the names that its keys stand for instead of the keys."""
    star = wh.star()
    rows = star.fact
    for dim, columns in {
        "dim_operacion": {"operacion": "operacion_desc"},
        "dim_aduana": {"aduana": "aduana_nombre"},
        "dim_pais": {"pais_origen": "pais_nombre"},
        "dim_producto": {"posicion": "posicion_ncm", "rubro": "rubro", "mercaderia": "mercaderia"},
    }.items():
        rows = star.attach(rows, dim, columns)
    return rows.select(
        "despacho_id", "item_nro", "sub_item_nro", "es_primer_subitem", "oficializacion", "fob_usd", "impuesto_iva_real_usd",
        "operacion", "aduana", "pais_origen", "posicion", "rubro", "mercaderia",
    )
