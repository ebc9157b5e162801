"""The operators as jobs over a data folder, and the pipeline from documents to packed sequences."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradestar.llm import jobs, simhash, tokenizing

COLUMNS = {
    "pack_documents": ("documents", ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]),
    "judge_quality": ("documents", ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]),
    "score_cross_entropy": ("documents", ["doc_id", "n_words", "target_loss", "background_loss", "score"]),
    "classify_quality": ("documents", ["doc_id", "held_out", "score", "predicted"]),
    "token_file_index": ("documents", ["doc_id", "start", "n_tokens", "ids_crc32"]),
    "archive_pages": ("pages", ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]),
    "simhash_groups": ("documents", ["doc_id", "fingerprint", "component_id"]),
    "mix_sources": ("documents", ["doc_id", "size", "source_size", "target", "taken"]),
    "classify_toxicity": ("documents", ["doc_id", "held_out", "score", "predicted"]),
    "rearrange_documents": ("documents", ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]),
    "group_vectors": ("embeddings", ["vec_id", "n_links", "component_id", "kept"]),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_jobs_cover_every_row_of_their_table(spark, small_dir, name):
    table, columns = COLUMNS[name]
    found = getattr(jobs, name)(spark, small_dir)
    assert found.columns[: len(columns)] == columns
    ids = {r[0] for r in spark.read.parquet(f"{small_dir}/{table}.parquet").select(columns[0]).collect()}
    rows = found.select(columns[0]).collect()
    assert {r[0] for r in rows} == ids
    assert name == "pack_documents" or len(rows) == len(ids)


@pytest.mark.parametrize(("name", "parts", "out", "least"), [("classify_quality", 3, 1, 0.5), ("classify_toxicity", 4, 2, 0.3)])
def test_classifiers_hold_out_their_share_of_the_ids(spark, small_dir, name, parts, out, least):
    for r in getattr(jobs, name)(spark, small_dir).collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == out)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= least)


def test_pipeline_packs_what_its_stages_keep(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, small_dir).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count()
        assert kept.exceptAll(before).count() == 0 or name == "source mixing"
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    encode = tokenizing.TextEncoder(tokenizing.default_tokenizer()).encode
    texts = [(r["text"] or "").encode() for r in kept.select("text").collect()]
    assert sum(r["length"] for r in pieces) == sum(len(ids) // 4 + 1 for ids in encode(texts))
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in kept.select("doc_id").collect()}


def test_stages_keep_columns_with_any_name(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("*", *[F.lit(i).alias(c) for i, c in enumerate(("__id", "__key", "id", "key", "row", "score"))])
    for rows in (docs, docs.limit(0)):
        kept = simhash.keep_one_per_group(rows)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select("__id", "__key", "id", "key", "row", "score").collect()} <= {(0, 1, 2, 3, 4, 5)}
