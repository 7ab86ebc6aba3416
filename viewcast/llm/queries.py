"""Named queries over a folder of tables: ``(spark, folder) -> DataFrame``.

Each reads its whole table from ``folder`` and applies one operator to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm import (decontamination, jaccard_join, license_scan, packing, quality_rules as rules,
                          secret_scan, source_mix as mixing, toxicity, vector_search, warc, whitening)
from viewcast.session import table_path, work_dir

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs certified on ``labels``."""
    return rules.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicate documents for every document."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder and list the records read back."""
    archive = work_dir(spark, "warc")
    manifest = warc.write_warc(_table(spark, folder, "pages"), archive)
    return warc.read_warc(manifest, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def top_vector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every 50th one."""
    return vector_search.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and linked credential parts of every document."""
    return secret_scan.secret_spans(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken to reach the target weights."""
    return mixing.mix_documents(_table(spark, folder, "documents")).drop("row")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_scan.license_labels(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4096."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by id, is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = toxicity.learn_lexicon(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_documents(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of ``benchmark`` items, and in which."""
    found = decontamination.leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Leading whitened coordinates of every embedding."""
    return whitening.whitened(_table(spark, folder, "embeddings"))
