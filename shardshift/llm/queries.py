"""The corpus operators with production parameters, over a folder of Parquet tables.

Each function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardshift.llm import (anomaly_rules, archives, decontamination, divergence, languages, licenses, merge_replay, mixing, quality_trees,
                            repeated_passages, similar_sets, token_files, whitening)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int) -> str:
    """SQL for the fold of a document, from 0 to ``parts - 1``."""
    return f"crc32(cast(doc_id as string)) % {parts}"


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the statistics they look at."""
    return anomaly_rules.anomaly_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the others are ``held_out``."""
    told = languages.tell_languages(table(spark, data_dir, "documents"), f"{fold(5)} != 0")
    return told.select("doc_id", F.coalesce(F.expr(f"{fold(5)} = 0"), F.lit(False)).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    plan = mixing.mixing_plan(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the token files written for the corpus, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.tokenize_documents(table(spark, data_dir, "documents"), tokenizer)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digest of every document's canonical text, and the licence whose text it is."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives written for all pages hold, read back from them."""
    found = archives.archive_pages(table(spark, data_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two folds of three; the other is ``held_out``."""
    scored = quality_trees.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), f"{fold(3)} != 1")
    return scored.select("doc_id", F.coalesce(F.expr(f"{fold(3)} = 1"), F.lit(False)).alias("held_out"), "score", "predicted")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 words that occur elsewhere are removed."""
    cut = repeated_passages.remove_repeats(table(spark, data_dir, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    found = similar_sets.similar_documents(table(spark, data_dir, "documents"), words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that lie in ten-word passages of the benchmark, and the items they are from."""
    found = decontamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every usable embedding."""
    return whitening.whiten(table(spark, data_dir, "embeddings"), components=8)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are from each other in their words, and the words each one favours."""
    return divergence.source_divergence(table(spark, data_dir, "documents"), min_docs=30, top=50)


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = merge_replay.decode_documents(merge_replay.encode_documents(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
