"""Filtering documents with plain rules, cheapest useful rule first.

A document is kept if no rule rejects it. Rules are tried one after another and
the first rejection ends the trial, so their order sets the cost but not the
result. The order comes from a sample: rules that reject most per second of
work go first.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.rows import column

#: Documents on which costs and selectivities are estimated.
SAMPLE_ROWS = 500


def text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add what the rules need to know of a whole text: its words, lines and repetitions.

    Returns ``document`` (the input row), ``text`` (null as empty) and counts:

    * ``n_words``: runs of characters other than ASCII white space;
    * ``word_chars``: code points in words;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_lines``, ``n_dup_lines``: lines with a word; those equal to an earlier line;
    * ``n_repeat_words``: words in three-word windows that the text has twice or more.

    An empty text has zero of each.
    """
    whole = F.coalesce(column(text), F.lit(""))
    split = documents.select(
        F.struct(*[column(c).alias(c) for c in documents.columns]).alias("document"),
        whole.alias("text"),
        F.array_remove(F.split(whole, "[ \\t-\\r]+"), "").alias("words"),
        F.filter(F.split(whole, "\\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\v\f\r"))) > 0).alias("lines"),
    )
    shifted = lambda by: F.slice("words", by + 1, F.greatest(F.size("words") - by, F.lit(0)))
    hashed = F.zip_with(
        F.zip_with("words", shifted(1), lambda a, b: F.xxhash64(a, b)), shifted(2), lambda h, c: F.xxhash64(h, c)
    )
    windows = split.select(
        "document", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(hashed, 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    following = lambda name: F.slice(name, 2, F.greatest(F.size(name) - 1, F.lit(0)))
    twice = F.zip_with(
        "ordered", following("ordered"), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))
    )
    repeated = ordered.withColumn(
        "repeated", F.array_sort(F.array_distinct(F.flatten(F.filter(twice, lambda pair: pair.isNotNull()))))
    )
    # Each repeated window covers three words, or fewer where the next one starts sooner.
    fresh = F.zip_with("repeated", following("repeated"), lambda at, then: F.least(then - at, F.lit(3)))
    covered = F.coalesce(F.aggregate(fresh, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")
    return repeated.withColumn("n_repeat_words", covered).drop("windows", "ordered", "repeated")


def count_rejects() -> Column:
    """Rejects texts of under 50 words, and those of which over half the words stand in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def standard_rules() -> dict[str, Column]:
    """Rules by name; each is true for a document that it rejects."""
    letters = F.length(F.regexp_replace("text", "\\P{L}+", ""))
    capitals = F.length(F.regexp_replace("text", "\\P{Lu}+", ""))
    return {
        "many symbols": F.col("n_symbols") > 0.3 * F.col("n_words"),
        "repeated lines": F.col("n_dup_lines") > 0.5 * F.col("n_lines"),
        "odd word lengths": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
        "few letters": letters < 0.6 * F.col("word_chars"),
        "mostly capitals": capitals > 0.5 * letters,
        "many exclamations": F.regexp_count("text", F.lit("!")) > 0.3 * F.col("n_words"),
    }


def order_rules(counted: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on ``sample_rows`` documents, best first."""
    sample = counted.limit(sample_rows).cache()
    total = max(sample.count(), 1)
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        gain[name] = (rejected + 1) / (total + 2) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def filter_by_rules(counted: DataFrame, rules: dict[str, Column] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``kept``: true where no rule rejects the document.

    ``counted`` comes from :func:`text_counts`. A rule that is null for a
    document does not reject it. Spark evaluates the branches of the cascade in
    order and stops at the first one that holds.
    """
    rules = standard_rules() if rules is None else rules
    cascade = F.when(F.lit(False), False)
    for name in order_rules(counted, rules, sample_rows):
        cascade = cascade.when(rules[name], False)
    return counted.withColumn("kept", cascade.otherwise(True))


def rule_verdicts(documents: DataFrame) -> DataFrame:
    """Per document: the counts of its text, whether they reject it, and whether all rules keep it."""
    counted = text_counts(documents.select("doc_id", "text")).withColumn("base_failed", count_rejects())
    rules = {"short or repetitive": F.col("base_failed"), **standard_rules()}
    return filter_by_rules(counted, rules).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
