"""Jobs over a folder of text tables: (spark, folder) -> DataFrame, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    jaccard_join, lexical_search, licenses, main_text, mixing, packing, perplexity, sanitise, sharding, site_quality,
    spelling, topk, toxicity)
from ledgerlens.sources.folder import read_table

#: Shares of all tokens that documents of each kind have in a mixture.
MIXTURE = {"good": 0.95, "poor": 0.04, "toxic": 0.01}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Rows (doc_id, domain) that name the domain of labelled documents: good, poor or toxic."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(
        F.col("quality") == 1, "good").alias("domain"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; a fifth of the documents, by a checksum of doc_id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), held_out)


def quality_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by its text, its source and its source's part in that language."""
    return site_quality.judge_sites_and_texts(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), F.col("source"), F.col("lang"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take every document for a mixture of mostly good ones."""
    return mixing.mixing_rates(
        read_table(spark, folder, "documents"), labelled_domains(read_table(spark, folder, "labels")), MIXTURE)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near copies (4-word shingles, similarity 0.85)."""
    return jaccard_join.near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repetition counts and whether the quality rules keep it."""
    return perplexity.judge_documents(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    return main_text.extract_pages(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best inner products of every hundredth vector id with all other vectors."""
    return topk.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 16, by language, source and length."""
    docs = read_table(spark, folder, "documents")
    return sharding.hilbert_shards(docs, ["lang", "source", "n_chars"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind, a checksum of the fixed patterns' spans, and all spans."""
    found = sanitise.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_term")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every longer word of the documents with the common spelling that it stands for."""
    return spelling.spelling_variants(spelling.word_rows(read_table(spark, folder, "documents")))


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of license names, and the licenses that it names or quotes."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best documents for every benchmark item."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
