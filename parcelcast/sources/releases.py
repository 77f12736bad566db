"""Switching readers from one stored result to the next, all at once.

Each result is written to a folder of its own and never changed. A release log
says which one counts: releasing appends a single row, so readers see either
the old or the new result as a whole, and a run that fails before it releases
leaves the old one in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from parcelcast.sources.stored import read_stored


def release(spark: SparkSession, log: str, path: str) -> None:
    """Make the result at ``path`` the current one."""
    row = [(path, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, "path string, released_at timestamp").coalesce(1).write.mode("append").parquet(log)


def released(spark: SparkSession, log: str) -> str | None:
    """The folder of the current result, or ``None`` before the first release."""
    try:
        return read_stored(spark, log).agg(F.max_by("path", "released_at")).first()[0]
    except FileNotFoundError:
        return None
