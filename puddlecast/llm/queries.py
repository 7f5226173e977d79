"""The corpus operators applied to whole tables, each with its production settings.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puddlecast.sources.tables import table_path

from .decontamination import benchmark_leaks
from .divergence import source_divergence
from .licenses import license_scan
from .main_text import extract_main_text
from .mixing import plan_mix
from .near_duplicates import near_duplicates
from .packing import pack_tokens
from .quality_classifier import in_fold, quality_scores
from .quality_rules import passes, rule_ledger
from .ranked_search import best_documents
from .sharding import assign_shards
from .url_rules import ALLOW, BLOCK, judge_urls, site_rule


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by sets of two-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    return assign_shards(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger of all documents, judged by the basic and the prose policy."""
    return rule_ledger(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("basic-1")).alias("base_failed"), passes("prose-1").alias("kept"), "n_lines", "n_echoes", "failed")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return plan_mix(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold a passage of which benchmark item."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scores = quality_scores(docs, labels.where(~in_fold(labels["doc_id"], 1, 3)))
    return scores.select("doc_id", in_fold(scores["doc_id"], 1, 3).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in all documents."""
    return license_scan(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids, packed into rows of 4,096."""
    return pack_tokens(_table(spark, data_dir, "documents"))


# Sites and sections that are decided whatever their addresses say.
SITES = (site_rule(BLOCK, "net"), site_rule(ALLOW, "example.net", "/en/"), site_rule(BLOCK, "example.com", "/de/"),
         site_rule(ALLOW, "org", "/fr/"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, judged by their addresses."""
    return judge_urls(_table(spark, data_dir, "pages"), SITES)


def source_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and in which."""
    return source_divergence(_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
