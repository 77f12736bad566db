"""The operators as jobs over a folder of corpus tables.

Each job takes ``(spark, tables)``, reads whole tables (``documents``,
``pages``, ``embeddings``, ``benchmark``, ``labels``) and returns rows per document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelcast.llm import (
    decontaminate, jaccard_join, language_id, line_dedup, packing, page_text, quality_model, quality_rules, sharding, toxicity,
    url_filter, whitening,
)
from parcelcast.llm.rows import table


def vocabulary() -> str:
    """The byte-level rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold word windows of test items, and how much of them."""
    return decontaminate.contamination_report(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Random order of the corpus in 16 shards."""
    return sharding.shard_plan(table(spark, tables, "documents"))


def rule_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts and the verdict of the quality rules."""
    return quality_rules.rule_verdicts(table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to block by their addresses and aliases."""
    return url_filter.page_verdicts(table(spark, tables, "pages"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Texts without passages that an earlier document holds."""
    return line_dedup.deduplicated_lines(table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 1,024 tokens, with related documents together."""
    return packing.packed_pieces(table(spark, tables, "documents"), vocabulary())


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores learned from labelled documents."""
    return quality_model.quality_scores(table(spark, tables, "documents"), table(spark, tables, "labels"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document."""
    return language_id.document_languages(table(spark, tables, "documents"))


def toxic_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    return toxicity.toxicity_grades(table(spark, tables, "documents"), table(spark, tables, "labels"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of near-duplicate documents and the number of links of each document."""
    return jaccard_join.duplicate_classes(table(spark, tables, "documents"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The first whitened coordinates of every embedding."""
    return whitening.whitened_embeddings(table(spark, tables, "embeddings"))


def article_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(table(spark, tables, "pages"))
