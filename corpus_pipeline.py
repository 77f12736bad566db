"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables)`` and returns a DataFrame. All but
the last keep the columns of ``documents``. :func:`run` writes each result as
Parquet to the shared checkpoint folder and reads it again, so a lost
executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm import decontaminate, jaccard_join, line_dedup, packing, quality_model
from parcelcast.llm.queries import vocabulary
from parcelcast.llm.rows import checkpoint_folder, table


def _fields(rows: DataFrame, text: str | None = None) -> DataFrame:
    """The documents in the column ``document``, with their text and its length replaced by column ``text``."""
    kept = rows.schema["document"].dataType
    new = {"text": F.col(text), "n_chars": F.length(text).cast(kept["n_chars"].dataType)} if text else {}
    return rows.select(*[new.get(c, F.col("document")[c]).alias(c) for c in kept.names])


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality_model.train_quality_model(docs, table(spark, tables, "labels"))
    return _fields(quality_model.score_quality(docs, model).where(F.col("score") >= quality_model.GOOD))


def fresh_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    cut = line_dedup.remove_repeated_lines(docs)
    return _fields(cut.where((F.col("n_removed") == 0) | F.rlike("text", F.lit("\\S"))), "text")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return jaccard_join.keep_one_of_each(docs, jaccard_join.join_near_duplicates(docs))


def unseen_tests(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents of which nothing is left."""
    marked = decontaminate.find_benchmark_words(docs, table(spark, tables, "benchmark"))
    clean = decontaminate.remove_hits(marked)
    left = clean.where(F.col("was_clean") | F.rlike("text", F.lit(decontaminate.WORD_CHARACTER))).drop("was_clean")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into token sequences."""
    packed = packing.pack_documents(docs, vocabulary(), keep=["doc_id"])
    return packed.select("document.doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_tests),
    ("packing", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = table(spark, tables, "documents")
    folder = f"{checkpoint_folder(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
