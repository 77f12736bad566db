"""Training/test splits: by a seeded key hash, or at random for keyless tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.hashing import BUCKETS, key_bucket, test_side


def with_bucket(df: DataFrame, key: str, seed: int = 42, output: str = "bucket") -> DataFrame:
    """Add the key's hash bucket in ``[0, 10000)``; copies of a key share it."""
    return df.withColumn(output, key_bucket(key, seed))


def keyed_split(
    df: DataFrame, key: str, seed: int = 42, test_fraction: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` by key hash: repeatable on any layout, keys never straddle."""
    b = key_bucket(key, seed)
    return df.where(~test_side(b, test_fraction)), df.where(test_side(b, test_fraction))


def side_label(bucket: str = "bucket", test_fraction: float = 0.2):
    return F.when(test_side(F.col(bucket), test_fraction), F.lit("test")).otherwise(F.lit("train"))


def keyed_folds(df: DataFrame, key: str, folds: int = 5, seed: int = 42,
                output: str = "fold") -> DataFrame:
    """Add ``fold = floor(bucket * folds / 10000)``, so copies of a key share a fold."""
    return df.withColumn(output, (key_bucket(key, seed) * F.lit(folds) / F.lit(BUCKETS)).cast("int"))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> list[DataFrame]:
    """Disjoint random parts for a keyless table; repeatable for one layout and seed."""
    return df.randomSplit(list(weights), seed=seed)
