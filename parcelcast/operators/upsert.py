"""Merge batches into a Parquet table that keeps one latest row per key.

A merge appends the batch's latest row per key, so its cost follows the size
of the batch and not of the table; readers take the latest row per key. The
result depends neither on the order of the batches nor on how often one is
merged, and a merge that was stopped adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators.dedup import latest_per_key
from parcelcast.sources.stored import read_stored

KEPT = "key_kept"


def merge_latest(path: str, batch: DataFrame, key: str, order: str, keep: Column | None = None) -> None:
    """Merge ``batch`` into the table at ``path`` by ``key``; the latest ``order`` wins.

    A latest row for which ``keep`` does not hold stays stored as a marker:
    readers never see it, and an older version that arrives later cannot bring
    its key back.
    """
    kept = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
    latest_per_key(batch.withColumn(KEPT, kept), key, order).write.mode("append").parquet(path)


def read_merged(spark: SparkSession, path: str, key: str, order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest row of every key, without the keys whose latest row is not kept.

    With ``columns`` only those are read and shuffled.
    """
    stored = read_stored(spark, path)
    if columns is not None:
        stored = stored.select(*dict.fromkeys([key, order, *columns, KEPT]))
    latest = latest_per_key(stored, key, order).where(F.col(KEPT)).drop(KEPT)
    return latest if columns is None else latest.select(*columns)
