"""Exact-duplicate removal and latest-version selection by aggregation.

Both are single grouped aggregations with map-side partial aggregation, so a
row delivered many times, or one key holding a large share of the table,
collapses before the shuffle instead of landing whole in one task (which a
``row_number`` window over the key would do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_exact_duplicates(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (null equals null, text compared exactly) with its copy count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def latest_versions(
    df: DataFrame,
    key: str,
    order: str,
    versions_col: str | None = "versions",
    delivered_col: str | None = "delivered",
) -> DataFrame:
    """The row with the greatest ``order`` value for each ``key``, with all its columns.

    ``max`` over a struct led by ``order`` picks the latest version and breaks
    exact ties deterministically by the remaining fields. Optional counts:
    ``versions`` = distinct ``order`` values, ``delivered`` = input rows.
    Rows with a null ``order`` only win when the key has no other row.
    """
    others = [c for c in df.columns if c not in (key, order)]
    latest = F.max(F.struct(F.col(order).alias("__order"), *[F.col(c) for c in others]))
    aggs = [latest.alias("__latest")]
    if versions_col:
        aggs.append(F.countDistinct(order).alias(versions_col))
    if delivered_col:
        aggs.append(F.count(F.lit(1)).alias(delivered_col))
    grouped = df.groupBy(key).agg(*aggs)
    extras = [c for c in (versions_col, delivered_col) if c]
    return grouped.select(
        key,
        F.col("__latest.__order").alias(order),
        *[F.col(f"__latest.{c}").alias(c) for c in others],
        *extras,
    ).select(*df.columns, *extras)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Current version of each key with the input's columns only."""
    return latest_versions(df, key, order, None, None)
