"""Seeded hash buckets that assign rows to splits or folds by key.

A bucket depends only on the key and the seed, never on partitioning or row
order, so every copy and version of a key lands on the same side on any
cluster layout and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def key_bucket(key: Column | str, seed: int = 42, buckets: int = BUCKETS) -> Column:
    """Bucket in ``[0, buckets)``: the first 8 hex digits of MD5('<seed>:<key>') mod ``buckets``.

    The key is rendered as decimal text (``cast(... as string)``), hashed as
    UTF-8, and the leading 32 bits are read as an unsigned number.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    leading = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (leading % F.lit(buckets)).cast("int")


def test_side(bucket: Column, test_fraction: float = 0.2, buckets: int = BUCKETS) -> Column:
    """True for test rows: bucket at or above ``(1 - test_fraction) * buckets``."""
    return bucket >= F.lit(int(round((1.0 - test_fraction) * buckets)))
