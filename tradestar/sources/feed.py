"""Feed and lookup sources.

The monthly feed arrives as files whose headers differ in spelling, order and
set of columns between layouts. Every reader here normalises headers first
and aligns layouts by name, never by position.
"""

from __future__ import annotations

import csv
import warnings
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestar.functions.parsing import normalize_header

# The feed tables (one per layout) and the destination-code dictionary.
FEED_TABLES = ("customs_lines", "customs_lines_next")
LOOKUP_TABLE = "destination_codes"

# Headers of the destination dictionary after normalisation, renamed for Silver.
LOOKUP_RENAMES = {
    "cd": "cod_destinacion",
    "descripcin": "descripcion_dest",
    "suspensivo__definitivo__temporal": "tipo_regimen_base",
    "import__export": "tipo_operacion_base",
}

# Text that pandas' CSV reader turns into a missing value by default; the CSV
# reader maps the same tokens to null so text files and tables agree.
DEFAULT_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class FeedError(ValueError):
    """The feed cannot be read as asked (no files, colliding headers)."""


def normalized_names(columns: Sequence[str]) -> list[tuple[int, str, str, bool]]:
    """(position from 1, header, normalised name, collides) for each header."""
    names = [normalize_header(c) for c in columns]
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    return [(i + 1, h, n, seen[n] > 1) for i, (h, n) in enumerate(zip(columns, names))]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header; fail on a collision."""
    entries = normalized_names(df.columns)
    clashes = sorted({n for _, _, n, c in entries if c})
    if clashes:
        raise FeedError(f"headers collide after normalisation: {clashes}")
    return df.toDF(*[n for _, _, n, _ in entries])


def align_by_name(frames: Iterable[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Stack frames by column name, keeping duplicates.

    A column missing from a frame is null there. With ``columns`` the result
    has exactly those columns in that order (absent ones as null strings) and
    any other column is dropped.
    """
    frames = list(frames)
    if not frames:
        raise FeedError("no feed input to align")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    if columns is None:
        return out
    present = set(out.columns)
    return out.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])


def read_feed_tables(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Read feed tables stored as Parquet (one or more layouts), aligned by name."""
    if not paths:
        raise FeedError("no feed file found")
    frames = [normalize_columns(spark.read.parquet(p)) for p in paths]
    return align_by_name(frames, columns)


def _cp1252_translation() -> tuple[str, str]:
    """Characters that ISO-8859-1 and cp1252 decode differently (bytes 0x80-0x9F)."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


def scan_csv_batch(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str = "cp1252",
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read CSV feed files as text columns, aligned by normalised header.

    Header row, comma delimiter, double quotes doubled inside quoted values,
    values may span lines. A row with more fields than the header is dropped; a
    short row is kept with nulls. ``cp1252`` is read as ISO-8859-1 and the 27
    characters where the two differ are mapped back. A large file is read by
    several tasks (:func:`csv_records`); only one whose quotes don't pair up is
    read whole, by a single task. Fails when no file matches.
    """
    if not paths:
        raise FeedError("no feed file found")
    headers = {p: spark.read.option("header", True).option("encoding", _charset(encoding)).csv(p).columns for p in paths}
    for path, header in headers.items():
        if len(header) == 1:
            raise FeedError(f"one column detected in {path}; is the delimiter a comma?")
    lines = csv_lines(spark, paths, encoding)
    irregular = {r["file"] for r in _blocks(lines).groupBy("file").agg(F.sum("quotes").alias("q"), F.max("odd").alias("odd")).where("odd OR q % 2 = 1").collect()}
    # Spark writes some characters of a path as codes, so files are told by name.
    whole = [p for p in paths if p.rsplit("/", 1)[-1] in irregular]
    split = [p for p in paths if p not in whole]
    frames = []
    if split:
        layouts: dict[tuple[str, ...], list[str]] = {}
        for p in split:
            layouts.setdefault(tuple(headers[p]), []).append(p.rsplit("/", 1)[-1])
        records = csv_records(lines.where(~F.col("file").isin(sorted(irregular))) if irregular else lines)
        frames.append(_clean_text(_under_headers(records, layouts), encoding, null_tokens, keep=("source_file",)))
    if whole:
        frames.append(_scan_whole_files(spark, {p: headers[p] for p in whole}, encoding, null_tokens))
    return align_by_name(frames)


def csv_lines(spark: SparkSession, paths: Sequence[str], encoding: str = "cp1252") -> DataFrame:
    """The lines of text files: (file, block, n, line); ``n`` grows within a block, and blocks grow within a file.

    A block is what one task reads of a file.
    """
    text = F.col("value") if encoding.lower().replace("-", "") == "utf8" else F.decode(F.col("value").cast("binary"), _charset(encoding))
    return spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("n"), text.alias("line"),
    )


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.translate(line, '"', ""))


def _blocks(lines: DataFrame) -> DataFrame:
    """(file, block, quotes, odd): how many quotes a block has, and whether one stands where CSV has none."""
    odd = F.col("line").rlike(r'[^,"]"[^,"\r]')
    return lines.groupBy("file", "block").agg(F.sum(_quotes(F.col("line"))).alias("quotes"), F.max(odd).alias("odd"))


def csv_records(lines: DataFrame) -> DataFrame:
    """CSV records as (source_file, record), without header records and blank lines.

    A record starts at a line with an even number of quotes before it in its
    file. That number is the sum over earlier blocks, of which each has one row,
    and a running count within the line's own block. So each block is a task of
    its own, and the few records that span lines meet by where they start.
    """
    in_file = Window.partitionBy("file").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    before = _blocks(lines).select("file", "block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("quotes_before"))
    in_block = Window.partitionBy("file", "block").orderBy("n")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    own = _quotes(F.col("line"))
    counted = lines.join(before, ["file", "block"]).withColumn("quotes", F.col("quotes_before") + F.sum(own).over(so_far))
    starts = (F.col("quotes") - own) % 2 == 0
    # Where the record of each line starts; null if that is in an earlier block.
    placed = counted.select(
        "file", "block", "n", "line", starts.alias("starts"), (F.col("quotes") % 2 == 0).alias("ends"),
        F.max(F.when(starts, F.col("n"))).over(so_far).alias("start"),
    )
    complete = placed.where("starts AND ends")
    parts = placed.where("NOT (starts AND ends)")
    last = parts.groupBy("file", "block").agg(F.max("start").alias("open"))
    last = last.select("file", "block", F.last("open", ignorenulls=True).over(earlier).alias("open"))
    parts = parts.join(last, ["file", "block"]).withColumn("start", F.coalesce("start", "open"))
    joined = parts.groupBy("file", "start").agg(F.array_sort(F.collect_list(F.struct("block", "n", "line"))).alias("lines"))
    joined = joined.select("file", F.col("lines")[0]["block"].alias("block"), F.col("start").alias("n"), F.array_join("lines.line", "\n").alias("line"))
    records = complete.select("file", "block", "n", "line").unionByName(joined)
    # The header is the first record of its file.
    first = lines.where("block = 0").groupBy("file").agg(F.min("n").alias("first"))
    records = records.join(first, "file").where("n <> first").select(F.col("file").alias("source_file"), F.rtrim("line", F.lit("\r")).alias("record"))
    return records.where("record <> ''")


def _scan_whole_files(spark: SparkSession, headers: dict[str, list[str]], encoding: str, null_tokens: Sequence[str]) -> DataFrame:
    """CSV files as Spark's own reader takes them, one task per file."""
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, header in headers.items():
        layouts.setdefault(tuple(header), []).append(path)
    frames = []
    for header, files in layouts.items():
        schema = ", ".join(f"`c{i}` string" for i in range(len(header))) + ", `__odd` string"
        raw = (
            spark.read.schema(schema)
            .option("header", True)
            .option("encoding", _charset(encoding))
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "__odd")
            .csv(files)
        )
        raw = raw.withColumn("__file", F.col("_metadata.file_name"))
        # Spark sets aside the text of every record whose number of fields differs from the header's.
        fits = F.col("__odd").isNull() | _split_record(F.rtrim("__odd", F.lit("\r\n")), len(header)).isNotNull()
        raw = raw.where(fits).drop("__odd").toDF(*header, "__file")
        frames.append(_name_source(_clean_text(normalize_columns(raw), encoding, null_tokens, keep=("__file",))))
    return align_by_name(frames)


def _name_source(df: DataFrame) -> DataFrame:
    """The name of the file a line came in is its ``source_file``, unless the file has such a column."""
    return df.drop("__file") if "source_file" in df.columns else df.withColumnRenamed("__file", "source_file")


# Stands behind a record's last field and so shows how many there are.
_END = "\u0001"


def _split_record(record: Column, width: int) -> Column:
    """The fields of one CSV record as an array of texts, empty ones as null.

    Null if the record has more than ``width`` fields, empty ones included.
    """
    schema = ", ".join(f"c{i} string" for i in range(width + 1))
    options = {"quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}
    parsed = F.array(F.from_csv(F.concat(record, F.lit("," + _END)), schema, options))
    # As one-element arrays, the record is parsed once however often its fields are named.
    fields = F.transform(parsed, lambda p: F.array(*[p[f"c{i}"] for i in range(width + 1)]))
    value = lambda x: F.when(~x.isin("", _END), x)
    own = lambda f: F.slice(F.transform(f, value), F.lit(1), (F.array_position(f, _END) - 1).cast("int"))
    return F.transform(fields, lambda f: F.when(F.array_contains(f, _END), own(f)))[0]


def _under_headers(records: DataFrame, layouts: dict[tuple[str, ...], list[str]]) -> DataFrame:
    """(source_file, record) as text columns by normalised header, in one pass over the records.

    ``layouts`` maps each header to the files that have it.
    """
    places: dict[str, Column] = {}
    layout = width = F.lit(None).cast("int")
    for i, (names, files) in enumerate(layouts.items()):
        entries = normalized_names(names)
        if clashes := sorted({n for _, _, n, clash in entries if clash}):
            raise FeedError(f"headers collide after normalisation: {clashes}")
        own = F.col("source_file").isin(files)
        layout, width = F.when(own, i).otherwise(layout), F.when(own, len(names)).otherwise(width)
        for position, _, name, _ in entries:
            value = F.when(F.col("layout") == i, F.get("fields", F.lit(position - 1)))
            places[name] = F.coalesce(places[name], value) if name in places else value
    split = records.select("source_file", layout.alias("layout"), width.alias("width"), _split_record(F.col("record"), max(map(len, layouts))).alias("fields"))
    fitting = split.where("size(fields) <= width AND fields IS NOT NULL")
    return _name_source(fitting.select(F.col("source_file").alias("__file"), *[value.alias(name) for name, value in places.items()]))


def read_csv_records(headers: DataFrame, records: DataFrame) -> DataFrame:
    """A CSV delivery held as a table of undivided records, as text columns aligned by normalised header.

    ``headers`` has (source_file, header) and ``records`` (source_file,
    record). Each record is read under its own file's header: one with more
    fields is skipped, one with fewer gets nulls at the end, and an empty
    field is null. Fails when there is no file, and warns of a header with
    one column. One header per file passes through Spark's driver.
    """
    layouts: dict[str, list[str]] = {}
    for row in headers.collect():
        layouts.setdefault(row["header"], []).append(row["source_file"])
    if not layouts:
        raise FeedError("no feed file found")
    split = {}
    for header, files in sorted(layouts.items()):
        names = tuple(next(csv.reader([header])))
        if len(names) == 1:
            warnings.warn(f"one column detected in {files[0]}; is the delimiter a comma?", stacklevel=2)
        split.setdefault(names, []).extend(files)
    return _under_headers(records, split)


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """The CSV files of a folder, in name order."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in fs.globStatus(target) or [])


def read_feed(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The raw feed from Parquet tables, CSV files or folders of CSV files, with the given columns."""
    files = [f for p in paths for f in ([p] if p.endswith(".csv") else csv_files(spark, p))]
    if not files:
        return read_feed_tables(spark, paths, columns)
    return align_by_name([scan_csv_batch(spark, files)], columns)


def _charset(encoding: str) -> str:
    return "ISO-8859-1" if encoding.lower().replace("-", "") in ("cp1252", "windows1252") else encoding


def _clean_text(df: DataFrame, encoding: str, null_tokens: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    fix = encoding.lower().replace("-", "") in ("cp1252", "windows1252")
    src, dst = _cp1252_translation()
    tokens = list(null_tokens)
    out = []
    for c in df.columns:
        col = F.col(c)
        if c in keep:
            out.append(col)
            continue
        if fix:
            col = F.translate(col, src, dst)
        col = F.when(~col.isin(tokens), col)
        out.append(col.alias(c))
    return df.select(*out)


def load_lookup(df: DataFrame, renames: dict[str, str] = LOOKUP_RENAMES) -> DataFrame:
    """Destination dictionary with normalised headers and the Silver renames."""
    return normalize_columns(df).withColumnsRenamed(renames)
