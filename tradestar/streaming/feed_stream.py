"""Structured Streaming ingestion of the monthly feed files.

Feed files land in a folder as they arrive (Parquet, one file per monthly
feed file, any layout). Two jobs read them as a file stream:

* :func:`start_feed_to_silver` appends each file's cleaned lines to Silver
  staging exactly once. The checkpoint records which files each micro-batch
  took. A batch is stored in a folder of its own, so one that is repeated after
  a stop replaces itself, and :func:`read_streamed_silver` passes over a
  half-written one.
* :func:`start_monthly_item_totals` keeps item count and FOB per
  registration month. An item's amount is the FOB of its lowest sub-item
  line among all lines seen so far, so its lines may arrive in different
  files. Each micro-batch is reduced to the best line per item and stored in a
  folder of its own. Every eighth batch also takes in the seven before it,
  every 64th the 63 before it, and so on, so totals are read from few folders
  however long the stream has run, and a line is rewritten only as often as
  the number of batches has digits to base eight. Taking the best line twice
  changes nothing, so a batch that is repeated after a restart, or a file that
  is sent again, does no harm. Folders taken into later ones stay until you
  delete them; :func:`current_batches` tells which are in use.

Every file is read under its own headers, matched by their normalised form, so
layouts align whenever they arrive: a column absent from a file is null there.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradestar.functions.dates import year_month_label
from tradestar.operators.keys import order_tuple_sql
from tradestar.plans.silver import SILVER_COLUMNS, build_silver, silver_schema_ddl
from tradestar.sources.feed import align_by_name, normalize_columns

ITEM = ("despacho_cifrado", "item")
LINE = ("numero_subitem", "source_file", "fob_dolar", "iva", "anio_mes")

#: Stored batches of best lines that are merged into one.
MERGED = 8


def landed_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream that tells which files have landed (``path``, one row per line); their headers are known only then."""
    reader = spark.readStream.schema("despacho_cifrado string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(F.col("_metadata.file_path").alias("path"))


def _paths(batch: DataFrame) -> list[str]:
    return sorted(unquote(r["path"]) for r in batch.distinct().collect())


def read_landed_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Landed files, each read under its own headers; files with the same headers are read together."""
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        layouts.setdefault(tuple(spark.read.parquet(path).columns), []).append(path)
    return align_by_name([normalize_columns(spark.read.parquet(*files)) for files in layouts.values()], SILVER_COLUMNS)


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch-{batch_id:09d}"


def finished_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """Completely written batches by their number."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/batch-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    paths = sorted(s.getPath().getParent().toString() for s in found)
    return {int(path.rsplit("-", 1)[1]): path for path in paths}


def batches_within(batch_id: int) -> int:
    """How many batches, up to and including this one, a stored batch of best lines covers."""
    covered = 1
    while (batch_id + 1) % (covered * MERGED) == 0:
        covered *= MERGED
    return covered


def current_batches(finished: dict[int, str], last: int, first: int = 0) -> list[str]:
    """The stored batches that together cover numbers ``first`` to ``last``."""
    paths = []
    while last >= first:
        if last in finished:
            paths.append(finished[last])
        last -= batches_within(last)
    return paths


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_feed_to_silver(
    spark: SparkSession,
    landing_dir: str,
    silver_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending cleaned feed lines to Silver staging (Parquet at ``silver_dir``).

    With ``available_now`` the query takes every file present and stops;
    otherwise it polls every ``interval``. Read the result with
    :func:`read_streamed_silver`.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        if paths := _paths(batch):
            silver = build_silver(read_landed_files(batch.sparkSession, paths))
            silver.write.mode("overwrite").parquet(_batch_path(silver_dir, batch_id))

    writer = landed_files(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(store)
    return _trigger(writer.option("checkpointLocation", checkpoint_dir), available_now, interval).start()


def read_streamed_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Silver staging as the stream has stored it so far, finished batches only."""
    batches = finished_batches(spark, silver_dir).values()
    return spark.read.schema(silver_schema_ddl()).parquet(*batches) if batches else spark.createDataFrame([], silver_schema_ddl())


def best_lines(lines: DataFrame) -> DataFrame:
    """One line per item: lowest sub-item first, then file, FOB and VAT; a null item key is a key.

    The columns that order lines are all that is kept of them, so each line is sorted and sent as one flat tuple.
    """
    best = lines.groupBy(*ITEM).agg(F.expr(f"min({order_tuple_sql(LINE)})").alias("best"))
    return best.select(*ITEM, *[F.col("best")[f"v{i}"].alias(c) for i, c in enumerate(LINE)])


def _item_lines(silver: DataFrame) -> DataFrame:
    return silver.withColumn("anio_mes", year_month_label("oficializacion")).select(*ITEM, *LINE)


def start_monthly_item_totals(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining item count and FOB per registration month.

    Every micro-batch stores its items' best lines under ``output_dir``;
    :func:`read_monthly_item_totals` gives the totals.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        session, paths = batch.sparkSession, _paths(batch)
        earlier = current_batches(finished_batches(session, output_dir), batch_id - 1, batch_id - batches_within(batch_id) + 1)
        parts = [session.read.parquet(*earlier)] if earlier else []
        if paths:
            parts.append(_item_lines(build_silver(read_landed_files(session, paths))))
        if parts:
            best_lines(reduce(DataFrame.unionByName, parts)).write.mode("overwrite").parquet(_batch_path(output_dir, batch_id))

    writer = landed_files(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_monthly_item_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The totals of all lines seen so far: (anio_mes, items, fob); items without a date are left out."""
    finished = finished_batches(spark, output_dir)
    stored = current_batches(finished, max(finished, default=-1))
    lines = spark.read.parquet(*stored) if stored else _item_lines(spark.createDataFrame([], silver_schema_ddl()))
    items = best_lines(lines).where("anio_mes IS NOT NULL")
    return items.groupBy("anio_mes").agg(F.count(F.lit(1)).alias("items"), F.sum("fob_dolar").cast("decimal(28,2)").alias("fob"))
