"""The operators applied to the tables of a data folder, each as a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.llm import (
    fill_middle, lm_scoring, mixing, nearest, packing, quality_model, quality_rules, repeats, simhash, token_files, toxicity,
    vector_groups, warc,
)
from tradestar.llm.binary_files import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns or "*")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens; one row per piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents", "doc_id", "text"), capacity=2048, end_id=0)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the weighed quality rules keep it."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return quality_rules.judge_quality(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files in id order, and what the files hold of each."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents", "doc_id", "text"), path, end_id=2)
    return token_files.read_token_index(spark, path)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, equal payloads once, and the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages", "page_id", "url", "html"), path)
    return warc.read_archives(spark, path)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents", "doc_id", "text"), shingle_words=3, most_bits=3)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents", "doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "times")


def score_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like those labelled good and not toxic."""
    target = _table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return lm_scoring.score_documents(_table(spark, data_dir, "documents", "doc_id", "text"), target)


def _classified(scored: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    model = quality_model.fit_on_tables(docs, _table(spark, data_dir, "labels").where(~held_out))
    return _classified(quality_model.score_quality(docs, model, keep_text=False), held_out, 0.5)


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    model = toxicity.fit_on_tables(docs, _table(spark, data_dir, "labels").where(~held_out))
    return _classified(toxicity.score_toxicity(docs, model, keep_text=False), held_out, 0.3)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth id."""
    vectors = _table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def digest_runs(docs: DataFrame) -> DataFrame:
    """How often words repeat in a row in each document: its longest run, and digests of all runs and of the collapsed text."""
    found = repeats.collapse_runs(docs.select("doc_id", "text"), least_length=6, least_periods=4)
    # The longest run; among equally long ones the first, and of those the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    told = found.select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, start, period = (F.col("longest").getField(name) for name in ("length", "start", "period"))
    return told.select(
        "doc_id", "n_runs", (-start).alias("start"), length.alias("length"), (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256", "n_words",
    )


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document's fill-in-the-middle form, and of the text restored from it."""
    made = fill_middle.fill_in_middle(_table(spark, data_dir, "documents", "doc_id", "text"), seed=42, fim_percent=50, spm_percent=80)
    text = fill_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"),
    )


def group_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of the same label: links of each, and the group it belongs to."""
    return vector_groups.group_vectors(_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"), least_cosine=0.93)
