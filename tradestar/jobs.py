"""Job entry points: one function per job, each taking (spark, data_dir).

``data_dir`` is the folder holding the feed tables ``customs_lines`` and
``customs_lines_next`` and the dictionary ``destination_codes`` as Parquet.
Jobs that need the loaded warehouse load it once per process into a folder
under the session's ``spark.checkpoint.dir`` (the cluster's shared folder)
and read the stored tables back; jobs that store tables write there too.
Every job returns a DataFrame. Loads and the audit collect small results, such
as row counts and the months that new lines touch; no job collects lines.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.plans import (
    audits, baskets, brands, clearance, dedup, duties, feed_quality, incremental, period_counts, price_levels, rates, raw_checks, reports,
)
from tradestar.plans import warehouse as wh_mod
from tradestar.plans.fact import FACT_COLUMNS
from tradestar.plans.silver import SILVER_COLUMNS, build_silver
from tradestar.session import checkpoint_root, ensure_checkpoint_dir
from tradestar.sources.feed import FEED_TABLES, LOOKUP_TABLE, align_by_name, load_lookup, read_csv_records, read_feed_tables

_LOADED: dict[tuple[str, str, str], str] = {}
_STARS: dict[tuple[int, str], object] = {}


def feed_paths(data_dir: str) -> list[str]:
    return [f"{data_dir.rstrip('/')}/{t}.parquet" for t in FEED_TABLES]


def lookup_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{LOOKUP_TABLE}.parquet"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir``.

    When the session names none (a local run), a fresh folder is made and
    set as the checkpoint directory, so later calls find the same one.
    """
    root = checkpoint_root(spark) or ensure_checkpoint_dir(spark)
    return root.rstrip("/")


def _state_of(spark: SparkSession, data_dir: str) -> str:
    """A short text that changes whenever a feed file or the dictionary does."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in (*feed_paths(data_dir), lookup_path(data_dir)):
        target = jvm.org.apache.hadoop.fs.Path(path)
        fs = target.getFileSystem(conf)
        if fs.exists(target):
            found += [f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(target)]
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def _fresh_root(spark: SparkSession, purpose: str) -> str:
    return f"{shared_root(spark)}/tradestar/{purpose}-{uuid.uuid4().hex[:12]}"


def loaded_warehouse(spark: SparkSession, data_dir: str) -> wh_mod.Warehouse:
    """The warehouse loaded from ``data_dir``; loaded once per process and state of its files."""
    key = (shared_root(spark), data_dir, _state_of(spark, data_dir))
    if key not in _LOADED:
        base = _fresh_root(spark, "warehouse")
        wh_mod.publish_load(spark, base, feed_paths(data_dir), lookup_path(data_dir))
        _LOADED[key] = base
    return wh_mod.current_warehouse(spark, _LOADED[key])


def _star(spark: SparkSession, data_dir: str):
    """The loaded star schema; its table readers are reused by every report of the process."""
    wh = loaded_warehouse(spark, data_dir)
    key = (id(spark), wh.root)
    if key not in _STARS:
        _STARS[key] = wh.star()
    return _STARS[key]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_tables(spark, feed_paths(data_dir), SILVER_COLUMNS)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(p) for t, p in zip(FEED_TABLES, feed_paths(data_dir))}


# Ingestion and model building -------------------------------------------------


def load_silver_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both feed layouts into Silver staging, store it and return the stored rows."""
    wh = wh_mod.Warehouse(spark, _fresh_root(spark, "silver"))
    wh_mod.load_silver_staging(wh, feed_paths(data_dir))
    return wh.read(wh_mod.SILVER_TABLE)


def load_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a delivery of CSV records, each read under its own file's header, into Silver staging."""
    wh = wh_mod.Warehouse(spark, _fresh_root(spark, "csv-feed"))
    headers, records = (spark.read.parquet(f"{data_dir.rstrip('/')}/feed_csv_{t}.parquet") for t in ("headers", "records"))
    raw = align_by_name([read_csv_records(headers, records)], SILVER_COLUMNS)
    wh.write(build_silver(raw), wh_mod.SILVER_TABLE)
    return wh.read(wh_mod.SILVER_TABLE)


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first feed table, add the files of the second, and return all fact rows with their names.

    The files are sent twice, as feeds are; the second time adds nothing.
    """
    base, (first, later) = _fresh_root(spark, "incremental"), feed_paths(data_dir)
    wh_mod.publish_load(spark, base, [first], lookup_path(data_dir))
    incremental.add_feed_files(spark, base, [later])
    return incremental.described_rows(incremental.add_feed_files(spark, base, [later]))


def load_destination_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the destination dictionary with normalised, renamed headers and return it."""
    wh = wh_mod.Warehouse(spark, _fresh_root(spark, "lookup"))
    wh_mod.load_destination_lookup(wh, lookup_path(data_dir))
    return wh.read(wh_mod.LOOKUP_STORE)


def normalize_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw header of the three tables with its normalised name and collisions."""
    tables = {**_tables(spark, data_dir), LOOKUP_TABLE: spark.read.parquet(lookup_path(data_dir))}
    return feed_quality.normalize_feed_headers(spark, tables)


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the twelve dimensions; (dimension, members)."""
    wh = wh_mod.Warehouse(spark, _fresh_root(spark, "dims"))
    wh_mod.load_silver_staging(wh, feed_paths(data_dir))
    return wh_mod.build_dimensions(wh)


def _dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).read(name)


def dim_aduana(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customs office dimension."""
    return _dimension(spark, data_dir, "dim_aduana")


def dim_canal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection channel dimension."""
    return _dimension(spark, data_dir, "dim_canal")


def dim_regimen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customs regime dimension."""
    return _dimension(spark, data_dir, "dim_regimen")


def dim_transporte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport mode dimension."""
    return _dimension(spark, data_dir, "dim_transporte")


def dim_umedida(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistical unit dimension."""
    return _dimension(spark, data_dir, "dim_umedida")


def dim_marca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand dimension."""
    return _dimension(spark, data_dir, "dim_marca")


def dim_destino(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods condition dimension (from the use column)."""
    return _dimension(spark, data_dir, "dim_destino")


def dim_acuerdo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade agreement dimension."""
    return _dimension(spark, data_dir, "dim_acuerdo")


def dim_operacion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation dimension with import and export flags."""
    return _dimension(spark, data_dir, "dim_operacion")


def dim_pais(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension of origin and provenance/destination names."""
    return _dimension(spark, data_dir, "dim_pais")


def dim_producto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension, one survivor row per tariff code."""
    return _dimension(spark, data_dir, "dim_producto")


def dim_fecha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension of the dates seen."""
    return _dimension(spark, data_dir, "dim_fecha")


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table (its 37 columns)."""
    return loaded_warehouse(spark, data_dir).read_fact().select(*FACT_COLUMNS)


def item_analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-grain analysis view over the star schema."""
    return reports.item_analysis_view(_star(spark, data_dir))


def monthly_revenue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly totals table, ordered by year then FOB, both descending."""
    table = loaded_warehouse(spark, data_dir).read(wh_mod.MONTHLY_TABLE)
    return table.orderBy(F.col("anio").desc(), F.col("total_fob").desc())


def export_star_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export dimensions and fact to Gold Parquet; (table_name, rows_written, status)."""
    return wh_mod.export_star_parquet(loaded_warehouse(spark, data_dir))


def full_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole load into a fresh root; (table_name, row_count)."""
    wh = wh_mod.Warehouse(spark, _fresh_root(spark, "load"))
    return wh_mod.full_warehouse_load(wh, feed_paths(data_dir), lookup_path(data_dir))


def restart_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load again over a warehouse that readers use; they keep the earlier tables until the new ones are complete."""
    loaded_warehouse(spark, data_dir)
    base = _LOADED[(shared_root(spark), data_dir, _state_of(spark, data_dir))]
    return wh_mod.publish_load(spark, base, feed_paths(data_dir), lookup_path(data_dir))


def publish_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse tables and the item view under their names in the schema ``dw``."""
    return wh_mod.publish_sql_tables(loaded_warehouse(spark, data_dir))


# Reports ------------------------------------------------------------------------


def total_fob(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Total item FOB of 2025."""
    return reports.total_fob(_star(spark, data_dir), year)


def total_vat_usd(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Total USD VAT of 2025's items."""
    return reports.total_vat_usd(_star(spark, data_dir), year)


def monthly_fob(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Item FOB per registration month of 2025."""
    return reports.monthly_fob(_star(spark, data_dir), year)


def top_origin_countries(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """The ten origin countries with the largest item FOB in 2025."""
    return reports.top_origin_countries(_star(spark, data_dir), year)


def top_products(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """The five goods descriptions with the largest item FOB in 2025."""
    return reports.top_products(_star(spark, data_dir), year)


def customs_office_share(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """The five largest offices by item FOB in 2025 with shares of those five."""
    return reports.customs_office_share(_star(spark, data_dir), year)


def dashboard_dataset(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """The six dashboard panels of 2025 as one long table."""
    return reports.dashboard_dataset(_star(spark, data_dir), year)


def import_export_split(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Item count and FOB per operation in 2025 with shares."""
    return reports.import_export_split(_star(spark, data_dir), year)


def tax_composition(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """USD totals and shares of the four taxes on 2025's imports."""
    return reports.tax_composition(_star(spark, data_dir), year)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight categories with the largest item FOB over all dates."""
    return reports.top_categories(_star(spark, data_dir))


def clearance_by_channel(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Clearance-day statistics per inspection channel in 2025."""
    return reports.clearance_by_channel(_star(spark, data_dir), year)


def unit_value_vs_median(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Value per kilogram of each import item of 2025 beside the median of its tariff code."""
    return reports.unit_value_vs_median(_star(spark, data_dir), year)


def packaging_by_category(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Packaging weight, ratio, freight per kg and band per category in 2025."""
    return reports.packaging_by_category(_star(spark, data_dir), year)


def packaging_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three category rankings of the packaging report."""
    return reports.packaging_rankings(reports.packaging_by_category(_star(spark, data_dir)))


def packaging_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline packaging figures."""
    return reports.packaging_kpis(reports.packaging_by_category(_star(spark, data_dir)))


def fob_by_agreement(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Item FOB of 2025 per operation and trade agreement."""
    return reports.fob_by_agreement(_star(spark, data_dir), year)


def agreement_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement shares per operation with the tail folded into 'Otros acuerdos'."""
    return reports.agreement_share(reports.fob_by_agreement(_star(spark, data_dir)))


def top_origins_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five origins with the largest FOB in the item view, all years."""
    return reports.top_origins_all_time(reports.item_analysis_view(_star(spark, data_dir)))


def clearance_by_office(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Clearance days per office and inspection channel."""
    return reports.clearance_by_office(_star(spark, data_dir), year)


def destination_regime_mix(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Item FOB per regime type of the destination code and operation."""
    lookup = loaded_warehouse(spark, data_dir).read(wh_mod.LOOKUP_STORE)
    return reports.destination_regime_mix(_star(spark, data_dir), lookup, year)


def trade_balance_by_partner(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Imports, exports and their balance per partner country."""
    return reports.trade_balance_by_partner(_star(spark, data_dir), year)


# Audits -------------------------------------------------------------------------


def post_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post-load audit over the stored warehouse."""
    wh = loaded_warehouse(spark, data_dir)
    star = _star(spark, data_dir)
    return audits.post_load_audit(star.silver, star.dims, star.fact.select(*FACT_COLUMNS), wh.tables())


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every stored table."""
    return audits.audit_row_counts(loaded_warehouse(spark, data_dir).tables())


def audit_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null dimension keys in the fact."""
    return audits.audit_null_keys(_star(spark, data_dir).fact)


def audit_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys matching no dimension member."""
    star = _star(spark, data_dir)
    return audits.audit_orphan_keys(star.fact, star.dims)


def audit_duplicate_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated natural keys and ids within each dimension."""
    return audits.audit_duplicate_natural_keys(_star(spark, data_dir).dims)


def audit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension checks."""
    return audits.audit_calendar(_star(spark, data_dir).dims["dim_fecha"])


def audit_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows without a declaration id or item number."""
    return audits.audit_business_keys(_star(spark, data_dir).silver)


def audit_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows minus fact rows."""
    star = _star(spark, data_dir)
    return audits.audit_row_reconciliation(star.silver, star.fact)


def audit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustment sums and positive-FOB count over all fact rows."""
    return audits.audit_measures(_star(spark, data_dir).fact)


def audit_operation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and export members of the operation dimension."""
    return audits.audit_operation_flags(_star(spark, data_dir).dims["dim_operacion"])


def audit_item_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows against distinct items, and flagged FOB."""
    return audits.audit_item_grain(_star(spark, data_dir).fact)


# Clearance, exchange rates and price levels ----------------------------------------


def vat_with_repaired_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD VAT of 2025's items, with missing exchange rates replaced by the latest known one."""
    return rates.vat_with_repaired_rates(_star(spark, data_dir))


def duty_forgone_by_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import duty of 2025 forgone under each trade agreement."""
    return duties.duty_forgone_by_agreement(_star(spark, data_dir))


def open_declarations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, declarations and FOB that wait for clearance at each office on each day of 2025."""
    return clearance.open_declarations_by_day(_star(spark, data_dir))


def late_clearance_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declarations of 2025 without a clearance date, by office and age."""
    return clearance.late_clearance_watchlist(_star(spark, data_dir))


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a tariff code's import price per kilogram moved to a new level."""
    return price_levels.price_level_shifts(_star(spark, data_dir))


def codes_declared_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of tariff codes that often occur in one declaration."""
    return baskets.codes_declared_together(_star(spark, data_dir))


def brand_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand names grouped by likeness of spelling."""
    return brands.brand_name_groups(_star(spark, data_dir).silver)


def distinct_items_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct items and tariff codes per office for every range of months of 2025."""
    path = f"{_fresh_root(spark, 'period-counts')}/monthly_summaries"
    wh_mod.write_parquet(period_counts.monthly_summaries(_star(spark, data_dir).silver), path)
    return period_counts.distinct_items_by_period(spark.read.parquet(path))


# Feed diagnostics and raw-feed verification ------------------------------------


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values per file and typed column that the cleaning cannot read."""
    return feed_quality.coercion_report(_tables(spark, data_dir))


def late_filing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and items per file by event-month status."""
    return feed_quality.late_filing_summary(build_silver(_raw(spark, data_dir)))


def duplicate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines sent more than once, compared in every column that either layout has."""
    return feed_quality.duplicate_feed_lines(read_feed_tables(spark, feed_paths(data_dir)))


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed when a line was sent again in a later file."""
    return feed_quality.feed_corrections([spark.read.parquet(p) for p in feed_paths(data_dir)])


def month_completeness_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each registration month's figures were after each feed file arrived."""
    return feed_quality.month_completeness_by_file(build_silver(_raw(spark, data_dir)))


def item_amount_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose lines disagree on an item-level amount."""
    return feed_quality.item_amount_conflicts(build_silver(_raw(spark, data_dir)))


def approx_distinct_items_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct items and declarations per registration month."""
    return feed_quality.approx_distinct_items_by_month(build_silver(_raw(spark, data_dir)))


def raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent item list of January 2025 from the raw feed."""
    return raw_checks.raw_items(_raw(spark, data_dir))


def _raw_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_checks.raw_item_rows(_raw(spark, data_dir), 2025, [1], [None])


def raw_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count, FOB and USD VAT of January 2025 from the raw feed."""
    return raw_checks.raw_kpis(_raw_item_rows(spark, data_dir))


def raw_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten origin countries of January 2025 from the raw feed."""
    return raw_checks.raw_top_countries(_raw_item_rows(spark, data_dir))


def raw_top_tariff_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five tariff codes of January 2025 from the raw feed."""
    return raw_checks.raw_top_tariff_codes(_raw_item_rows(spark, data_dir))


def raw_office_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five offices of January 2025 from the raw feed, with shares."""
    return raw_checks.raw_office_share(_raw_item_rows(spark, data_dir))


def raw_month_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-feed dashboard of January 2025, all operations."""
    return raw_checks.raw_month_verification(_raw(spark, data_dir))


def raw_verification_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-feed dashboard for every month of 2025 and each operation filter."""
    return raw_checks.raw_verification_all_months(_raw(spark, data_dir))


def reconcile_raw_vs_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed against warehouse for January 2025, all operations."""
    return raw_checks.reconcile_raw_vs_gold(_raw(spark, data_dir), _star(spark, data_dir))


def reconcile_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed against warehouse for every month of 2025 and each operation filter."""
    return raw_checks.reconcile_all_months(_raw(spark, data_dir), _star(spark, data_dir))


def worst_fanout_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items with the most sub-item rows."""
    return dedup.worst_fanout_items(_star(spark, data_dir).fact)


def dedup_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 totals with and without the first-sub-item flag."""
    return dedup.dedup_inflation(_star(spark, data_dir).fact)


def dedup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflation figures and worst fan-out items as one long table."""
    return dedup.dedup_validation(_star(spark, data_dir).fact)


def unknown_destination_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed destination codes missing from the destination dictionary."""
    lookup = load_lookup(spark.read.parquet(lookup_path(data_dir)))
    return feed_quality.unknown_destination_codes(_raw(spark, data_dir), lookup)
