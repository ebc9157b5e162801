"""The stored warehouse and the full load.

Layout under one root folder (a shared file system or object store path)::

    <root>/warehouse/<table>   stored tables: stg_aduana, stg_destinaciones,
                               the twelve dim_ tables, fact_aduana and
                               agg_recaudacion_por_mes
    <root>/gold/<table>        Gold Parquet export of the dimensions and fact
    <root>/reports/<name>      job outputs such as the post-load audit

:func:`publish_load` loads into a new root under ``<base>/loads`` and switches
readers to it with one marker folder after the last step, so they see the
earlier tables, complete, during a load and after a stopped one.
Each step reads its inputs back from storage,
which also cuts lineage: a lost executor only recomputes the current step.

The fact is stored partitioned by ``periodo`` (yyyyMM of the registration
date), so report filters on the year prune whole folders at the scan.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradestar.plans.audits import post_load_audit
from tradestar.plans.dimensions import DIMENSION_NAMES, DIMENSION_SCHEMAS, SPECS, build_all_dimensions, dimension_members
from tradestar.plans.fact import FACT_COLUMNS, FACT_SCHEMA_DDL, build_fact, first_lines
from tradestar.plans.reports import item_analysis_view, monthly_revenue_table
from tradestar.plans.silver import SILVER_COLUMNS, build_silver, silver_schema_ddl
from tradestar.plans.star import DEFAULT_BATCH_ID, PERIOD_COL, Star
from tradestar.session import run_concurrently
from tradestar.sources.feed import FeedError, load_lookup, read_feed

SILVER_TABLE = "stg_aduana"
LOOKUP_STORE = "stg_destinaciones"
FACT_TABLE = "fact_aduana"
MONTHLY_TABLE = "agg_recaudacion_por_mes"
MEMBERS_TABLE = "dimension_members"
FIRST_LINES_TABLE = "first_lines"
STORED_TABLES = (SILVER_TABLE, LOOKUP_STORE, *DIMENSION_NAMES, FACT_TABLE, MONTHLY_TABLE)
GOLD_TABLES = (*DIMENSION_NAMES, FACT_TABLE)
LOOKUP_COLUMNS = ("cod_destinacion", "descripcion_dest", "tipo_regimen_base", "tipo_operacion_base", "observacin")


class LoadError(RuntimeError):
    """A load step failed; the load stops there."""


@dataclass(frozen=True)
class Warehouse:
    """Paths and readers of one warehouse root."""

    spark: SparkSession
    root: str
    #: Folders of the tables that this load shares with earlier ones; of the fact, one per month.
    folders: dict[str, list[str]] = field(default_factory=dict, compare=False)

    def table_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/warehouse/{name}"

    def gold_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/gold/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/reports/{name}"

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> int:
        """Replace a stored table and return the rows it now holds."""
        return write_parquet(df, self.table_path(name), partition_by)

    def read(self, name: str) -> DataFrame:
        if name not in self.folders:
            return self.spark.read.parquet(self.table_path(name))
        if name != FACT_TABLE:
            return self.spark.read.parquet(*self.folders[name])
        tables: dict[str, list[str]] = {}
        for folder in self.folders[name]:
            tables.setdefault(folder.rsplit("/", 1)[0], []).append(folder)
        reader = self.spark.read.schema(table_schemas()[FACT_TABLE])
        return reduce(DataFrame.unionAll, [reader.option("basePath", top).parquet(*months) for top, months in tables.items()])

    def holds(self, name: str) -> bool:
        return name in self.folders or path_exists(self.spark, self.table_path(name))

    def read_fact(self) -> DataFrame:
        """The fact with its partition column, which reports use for pruning."""
        return self.read(FACT_TABLE)

    def dims(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in DIMENSION_NAMES}

    def star(self) -> Star:
        return Star(fact=self.read_fact(), dims=self.dims(), silver=self.read(SILVER_TABLE))

    def tables(self) -> dict[str, DataFrame]:
        """Every stored table that exists (the lookup may be absent)."""
        out = {}
        for name in STORED_TABLES:
            if name == LOOKUP_STORE and not self.holds(name):
                continue
            out[name] = self.read(name)
        return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite Parquet at ``path``; returns the rows written.

    The count is an observed metric of the write itself, so no second job
    reads the table back.
    """
    observed = Observation(f"rows-{uuid.uuid4().hex}")
    # One file per task: ids of lines rest on the file's number.
    writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("maxRecordsPerFile", 0)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(path)
    except Exception as exc:
        raise LoadError(f"could not write {path}: {exc}") from exc
    return int(observed.get["rows"])


def with_period(fact: DataFrame) -> DataFrame:
    """Add the storage partition column: yyyyMM of the registration date."""
    return fact.withColumn(PERIOD_COL, (F.year("oficializacion") * 100 + F.month("oficializacion")).cast("int"))


MONTHLY_SCHEMA_DDL = (
    "anio int, mes_nombre string, total_fob decimal(28,2), total_iva decimal(28,2), cantidad_despachos bigint"
)


def table_schemas() -> dict[str, str]:
    """The stored schema (DDL) of every warehouse table."""
    return {
        SILVER_TABLE: silver_schema_ddl(),
        LOOKUP_STORE: ", ".join(f"{c} string" for c in LOOKUP_COLUMNS),
        **DIMENSION_SCHEMAS,
        FACT_TABLE: f"{FACT_SCHEMA_DDL}, {PERIOD_COL} int",
        MONTHLY_TABLE: MONTHLY_SCHEMA_DDL,
    }


def create_warehouse_tables(wh: Warehouse) -> list[str]:
    """Drop and recreate every stored table as an empty typed table."""
    spark = wh.spark
    schemas = table_schemas()
    # Unpartitioned, so each empty table still carries a schema file.
    run_concurrently(
        {name: partial(write_parquet, spark.createDataFrame([], schema), wh.table_path(name)) for name, schema in schemas.items()},
        workers=len(schemas),
    )
    return list(schemas)


def load_silver_staging(wh: Warehouse, feed_paths: Sequence[str]) -> int:
    """Read every feed table, CSV file or folder of CSV files, align by normalised header, clean and store Silver; rows written."""
    if not feed_paths or not all(path_exists(wh.spark, p) for p in feed_paths):
        raise FeedError(f"feed files not found: {list(feed_paths)}")
    raw = read_feed(wh.spark, feed_paths, SILVER_COLUMNS)
    return wh.write(build_silver(raw), SILVER_TABLE)


def load_destination_lookup(wh: Warehouse, lookup_path: str | None) -> int | None:
    """Store the destination dictionary; skipped (earlier lookup kept) when absent."""
    if not lookup_path or not path_exists(wh.spark, lookup_path):
        return None
    lookup = load_lookup(wh.spark.read.parquet(lookup_path))
    present = set(lookup.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in LOOKUP_COLUMNS]
    return wh.write(lookup.select(*cols), LOOKUP_STORE)


def store_dimensions(wh: Warehouse) -> dict[str, int]:
    """Build the twelve dimensions from stored Silver and store them; members per dimension.

    The value lists of ten dimensions come from one scan of Silver, stored
    once as ``dimension_members`` and cut into the ten tables from there.
    """
    silver = wh.read(SILVER_TABLE)
    write_parquet(dimension_members(silver), wh.table_path(MEMBERS_TABLE))
    dims = build_all_dimensions(silver, members=wh.read(MEMBERS_TABLE))
    return run_concurrently({name: partial(wh.write, df, name) for name, df in dims.items()}, workers=len(dims))


def build_dimensions(wh: Warehouse) -> DataFrame:
    """Build and store the twelve dimensions; (dimension, members)."""
    counts = store_dimensions(wh)
    return wh.spark.createDataFrame(list(counts.items()), "dimension string, members bigint")


def build_fact_table(wh: Warehouse, batch_id: str = DEFAULT_BATCH_ID) -> int:
    """Build and store fact_aduana from stored Silver and dimensions; rows written.

    Which lines are the first of their item is stored before, as a bit per line:
    Spark then knows its size and can bring it to the lines.
    """
    silver = wh.read(SILVER_TABLE)
    wh.write(first_lines(silver), FIRST_LINES_TABLE)
    fact = build_fact(silver, wh.dims(), batch_id, firsts=wh.read(FIRST_LINES_TABLE))
    # Rows of a month meet before the write: small months give one file each,
    # large ones as many as their size asks for, whatever the number of tasks.
    return wh.write(with_period(fact).hint("rebalance", PERIOD_COL), FACT_TABLE, [PERIOD_COL])


def store_monthly_revenue(wh: Warehouse, star: Star | None = None) -> int:
    """Store the monthly totals of the item view, replacing earlier contents."""
    view = item_analysis_view(star or wh.star())
    return wh.write(monthly_revenue_table(view).coalesce(1), MONTHLY_TABLE)


def export_star_parquet(wh: Warehouse) -> DataFrame:
    """Write the twelve dimensions and the fact to Gold Parquet; (table_name, rows_written, status)."""
    tasks = {
        name: partial(write_parquet, wh.read(name), wh.gold_path(name), [PERIOD_COL] if name == FACT_TABLE else [])
        for name in GOLD_TABLES
    }
    rows = run_concurrently(tasks, workers=len(tasks))
    results = [(name, rows[name], "ok") for name in GOLD_TABLES]
    return wh.spark.createDataFrame(results, "table_name string, rows_written bigint, status string")


def run_post_load_audit(wh: Warehouse, star: Star | None = None) -> DataFrame:
    """Run every audit over the stored tables and store the findings; returns them."""
    star = star or wh.star()
    fact = star.fact.select(*FACT_COLUMNS)
    audit = post_load_audit(star.silver, star.dims, fact, wh.tables())
    path = wh.report_path("post_load_audit")
    write_parquet(audit.coalesce(1), path)
    return wh.spark.read.parquet(path)


def table_row_counts(wh: Warehouse, known: dict[str, int] | None = None) -> DataFrame:
    """(table_name, row_count) of every stored table; ``known`` counts skip a recount."""
    known = dict(known or {})
    names = [n for n in STORED_TABLES if n in known or wh.holds(n)]
    missing = {name: wh.read(name).count for name in names if name not in known}
    known.update(run_concurrently(missing))
    counts = [(name, known[name]) for name in names]
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def full_warehouse_load(
    wh: Warehouse,
    feed_paths: Sequence[str],
    lookup_path: str | None,
    batch_id: str = DEFAULT_BATCH_ID,
    earlier_lookup: DataFrame | None = None,
) -> DataFrame:
    """Run the whole load in order, stopping at the first failure; (table_name, row_count).

    Steps: reset tables, Silver staging, lookup, dimensions, fact, item view
    and monthly table, Gold export, post-load audit. Any exception propagates
    and fails the job; nothing is swallowed. Rerunning after a stopped run
    gives the same tables, since every step replaces its output. The counts
    returned are those each step's write observed.
    """
    create_warehouse_tables(wh)
    counts = {SILVER_TABLE: load_silver_staging(wh, feed_paths)}
    lookup_rows = load_destination_lookup(wh, lookup_path)
    if lookup_rows is None and earlier_lookup is not None:
        lookup_rows = wh.write(earlier_lookup, LOOKUP_STORE)
    if lookup_rows is not None:
        counts[LOOKUP_STORE] = lookup_rows
    dims = store_dimensions(wh)
    counts.update(dims)
    counts[FACT_TABLE] = build_fact_table(wh, batch_id)
    star = Star(fact=wh.read_fact(), dims=wh.dims(), silver=wh.read(SILVER_TABLE))
    counts[MONTHLY_TABLE] = store_monthly_revenue(wh, star)
    export_star_parquet(wh)
    run_post_load_audit(wh, star)
    return table_row_counts(wh, counts)


# Published loads ----------------------------------------------------------------

# Lists the folders that a load shares with earlier ones.
SHARED_FOLDERS = "shared_folders"


def _published(spark: SparkSession, base: str) -> list[str]:
    """Markers of the finished loads under ``base``, oldest first: ``<number>-<load>``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/published")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def current_warehouse(spark: SparkSession, base: str) -> Warehouse | None:
    """The warehouse of the newest finished load under ``base``, if there is one."""
    done = _published(spark, base.rstrip("/"))
    if not done:
        return None
    root, folders = f"{base.rstrip('/')}/loads/{done[-1].split('-')[1]}", {}
    if path_exists(spark, f"{root}/{SHARED_FOLDERS}"):
        for row in spark.read.parquet(f"{root}/{SHARED_FOLDERS}").orderBy("table_name", "place").collect():
            folders.setdefault(row["table_name"], []).append(row["folder"])
    return Warehouse(spark, root, folders)


def publish(spark: SparkSession, base: str, load: str) -> None:
    """Make a finished load the current one; a marker folder is the switch, a single step of the file system."""
    done = _published(spark, base)
    number = int(done[-1].split("-")[0]) + 1 if done else 1
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/published/{number:09d}-{load}")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(marker):
        raise LoadError(f"could not publish the load {load}")


def publish_load(
    spark: SparkSession, base: str, feed_paths: Sequence[str], lookup_path: str | None, batch_id: str = DEFAULT_BATCH_ID
) -> DataFrame:
    """Run the whole load into a new root and then make it the current one; (table_name, row_count).

    Without a destination dictionary the earlier lookup is carried over.
    """
    base = base.rstrip("/")
    before, load = current_warehouse(spark, base), uuid.uuid4().hex
    earlier = before and before.holds(LOOKUP_STORE) and before.read(LOOKUP_STORE)
    counts = full_warehouse_load(Warehouse(spark, f"{base}/loads/{load}"), feed_paths, lookup_path, batch_id, earlier or None)
    publish(spark, base, load)
    return counts


# Tables by name -----------------------------------------------------------------

ITEM_VIEW = "v_analisis_importaciones"

# Folder name of the fact rows without a registration date.
NO_PERIOD = "__HIVE_DEFAULT_PARTITION__"


def publish_sql_tables(wh: Warehouse, schema: str = "dw") -> DataFrame:
    """Make the stored tables and the item view usable in SQL as ``<schema>.<name>``.

    Returns (table_name, kind, columns, row_count). Publishing again replaces
    what these names stand for and touches no other name.
    """
    spark, column_types = wh.spark, table_schemas()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    kinds = {**dict.fromkeys(STORED_TABLES, "table"), ITEM_VIEW: "view"}
    views = {(schema, r["viewName"]) for r in spark.sql(f"SHOW VIEWS IN {schema}").collect()}
    for name in STORED_TABLES:
        spark.sql(f"DROP {'VIEW' if (schema, name) in views else 'TABLE'} IF EXISTS {schema}.{name}")
        if name != FACT_TABLE and name in wh.folders:
            parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{folder}`" for folder in wh.folders[name])
            spark.sql(f"CREATE VIEW {schema}.{name} AS {parts}")
            kinds[name] = "view"
            continue
        names = [part.split()[0] for part in re.sub(r"\([^)]*\)", "", column_types[name]).split(",")]
        partition = f"PARTITIONED BY ({PERIOD_COL})" if name == FACT_TABLE and PERIOD_COL in names else ""
        path = wh.table_path(name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE {schema}.{name} ({column_types[name]}) USING parquet {partition} LOCATION '{path}'")
        if partition and name in wh.folders:
            for folder in wh.folders[name]:
                month = folder.rsplit("=", 1)[1]
                spec = "null" if month == NO_PERIOD else month
                spark.sql(f"ALTER TABLE {schema}.{name} ADD PARTITION ({PERIOD_COL}={spec}) LOCATION '{folder}'")
        elif partition:
            spark.sql(f"MSCK REPAIR TABLE {schema}.{name}")
    spark.sql(f"""
CREATE OR REPLACE VIEW {schema}.{ITEM_VIEW} AS
SELECT f.id_fact, d.anio, d.mes_nombre, p.pais_nombre AS origen, a.aduana_nombre AS aduana, f.fob_usd, f.impuesto_iva, f.kilo_neto
FROM {schema}.{FACT_TABLE} f
JOIN {schema}.dim_fecha d ON f.{SPECS['dim_fecha'].fact_key} = d.{SPECS['dim_fecha'].id_col}
JOIN {schema}.dim_pais p ON f.{SPECS['dim_pais'].fact_key} = p.{SPECS['dim_pais'].id_col}
JOIN {schema}.dim_aduana a ON f.{SPECS['dim_aduana'].fact_key} = a.{SPECS['dim_aduana'].id_col}
WHERE f.es_primer_subitem
""")
    counts = run_concurrently({name: spark.table(f"{schema}.{name}").count for name in kinds})
    rows = [(name, kind, sorted(spark.table(f"{schema}.{name}").columns), counts[name]) for name, kind in kinds.items()]
    return spark.createDataFrame(rows, "table_name string, kind string, columns array<string>, row_count bigint")
