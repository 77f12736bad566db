"""Category vocabularies (most frequent label first) and index lookup.

Labels are compared exactly: case, white space and Unicode form all count.
Ties in frequency are broken by ascending Unicode code points, which is
Spark's binary string order. The fitted vocabulary becomes a stock
``StringIndexerModel`` so it saves and loads with the rest of a pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POLICIES = ("error", "skip", "keep")


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, label, rows, position)`` for every non-null label of each column.

    One aggregation over all columns: labels are counted with map-side partial
    aggregation, and the ranking window runs per column over distinct labels
    only, never over table rows.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("label"))
                      for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.label")
    counts = (
        long.where(F.col("label").isNotNull())
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = Window.partitionBy("column").orderBy(F.desc("rows"), F.asc("label"))
    return counts.withColumn("position", (F.row_number().over(order) - 1).cast("int"))


def vocabulary_lists(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Fitted label lists per column, in index order (labels only reach the driver)."""
    rows = category_vocabulary(df, columns).select("column", "label", "position").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column"], r["position"])):
        out[r["column"]].append(r["label"])
    return out


def index_model(
    vocabularies: dict[str, list[str]],
    outputs: dict[str, str],
    handle_invalid: str = "error",
) -> PipelineModel:
    """Stock ``StringIndexerModel`` stages mapping each column to ``outputs[column]``.

    Policy for null or unseen labels: ``error`` fails the job, ``skip`` drops the
    row, ``keep`` gives the column's own vocabulary size. One single-column
    model per input keeps that size per column; a multi-column model would use
    one size for all.
    """
    if handle_invalid not in POLICIES:
        raise ValueError(f"handle_invalid must be one of {POLICIES}")
    stages = [
        StringIndexerModel.from_labels(
            vocabularies[c], inputCol=c, outputCol=outputs[c], handleInvalid=handle_invalid
        )
        for c in vocabularies
    ]
    return PipelineModel(stages)


def category_index(
    df: DataFrame,
    vocabularies: dict[str, list[str]],
    outputs: dict[str, str],
    handle_invalid: str = "error",
) -> DataFrame:
    """Add each index column as a double, with ML metadata removed.

    Without metadata the indexes are ordered numbers to every later stage,
    which is how the model job treats them.
    """
    indexed = index_model(vocabularies, outputs, handle_invalid).transform(df)
    for out in outputs.values():
        indexed = indexed.withMetadata(out, {})
    return indexed
