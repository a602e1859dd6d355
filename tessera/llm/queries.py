"""The text operators applied to the tables of a folder: each function takes
(spark, root) and reads ``root/documents.parquet`` and its companions whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    decontaminate, license_scan, line_dedup, near_duplicates, packing, quality_model, quality_rules, repeated_passages, token_alignment,
    token_counts, token_store, warc,
)
from tessera.llm.words import stored
from tessera.session import table_path, work_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fuzzy_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that repeat an earlier one."""
    return line_dedup.without_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without passages of 200 bytes that repeat."""
    return repeated_passages.without_repeats(_table(spark, root, "documents")).drop("kept")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the edits between them."""
    return decontaminate.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every tokenised document in sequences of 4096 ids."""
    return packing.pack(_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return license_scan.license_scan(_table(spark, root, "documents"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Index of the token ids of all documents, read back from their ORC files."""
    path = work_path(spark, "tokens")
    token_store.write_tokens(_table(spark, root, "documents"), path)
    return token_store.token_index(spark, path)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and verdict for each document."""
    return quality_rules.quality_report(_table(spark, root, "documents"))


def quality_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from ``labels``."""
    return quality_model.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_duplicates_by_shingles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85% alike."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), size=3, percent=85)


def archived_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Records of all pages, written to web archives and read back."""
    return warc.archived_pages(spark, _table(spark, root, "pages"), work_path(spark, "archives"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common
    its pairs of ids are in all documents."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    parts = token_alignment.aligned(_table(spark, root, "documents")).withColumn("groups_sha256", digest).drop("groups")
    return token_alignment.document_scores(stored(parts, "alignment")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def tokens_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512."""
    return token_counts.token_counts(_table(spark, root, "documents"))
