"""Exact and approximate quantiles that never hold a whole group in one buffer.

``percentile_disc`` and ``approxQuantile(..., 0.0)`` keep every distinct value
of a group in a single aggregation buffer or on the driver; on a near-unique
column of a large table (price per square foot) that does not fit. The exact
operator here selects the wanted rank from value counts instead:

1. Count each distinct value per group (map-side partial aggregation, so
   repeated values and hot groups shrink before the shuffle).
2. Range-partition the counts by group and value. A group of any size spreads
   over as many partitions as it fills.
3. Sum each partition's share of a group. Running totals over these few sums
   tell which partition holds the wanted rank.
4. Order only that partition's values of the group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.sources.paths import checkpointed


def _long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str], kind: str) -> DataFrame:
    """One row per (group, column, non-missing value) with the value as type ``kind``."""
    if not columns:
        raise ValueError("no columns given")
    missing = [c for c in list(columns) + list(by) if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    narrow = df.select(*by, *[F.col(c).cast(kind).alias(c) for c in columns])
    long = narrow.unpivot(list(by), list(columns), "column", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null matches null (groups may be null)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"__r_{c}" for c in keys])


def lower_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    p: float = 0.5,
    by: Sequence[str] = (),
    partitions: int | None = None,
    spare: int = 0,
) -> DataFrame:
    """Exact lower ``p``-quantile of each column, per group of ``by``.

    For a group with ``n`` non-null, non-NaN values the result is the smallest
    value ``v`` with at least ``ceil(p * n)`` values at or below it, so it is
    always one of the values (the lower median for ``p = 0.5``).

    Returns ``(*by, column, n, value)``; groups in which a column has no value
    are absent. ``value`` is a bigint if all ``columns`` hold whole numbers,
    which a double would round beyond 2^53, and else a double. The value counts are dealt to
    ``partitions`` ranges, by default the session's shuffle partitions. They
    are written to the checkpoint folder, so that each range keeps its number.

    With ``spare`` the rank is ``ceil(p * (n + spare))``, as margins that are to
    hold for further values need it; groups with fewer values are absent.
    """
    if not 0.0 < p <= 1.0:
        raise ValueError("p must lie in (0, 1]")
    keys = [*by, "column"]
    spark = df.sparkSession
    whole = all(isinstance(df.schema[c].dataType, T.IntegralType) for c in columns if c in df.columns)
    counts = _long_values(df, columns, by, "bigint" if whole else "double").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))
    ranges = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = checkpointed(
        counts.repartitionByRange(ranges, *keys, "value").withColumn("part", F.spark_partition_id())
    )
    shares = placed.groupBy(*keys, "part").agg(F.sum("c").alias("share"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    holding = (
        shares.withColumn("n", F.sum("share").over(group))
        .withColumn("before", F.sum("share").over(upto) - F.col("share"))
        .withColumn("k", F.greatest(F.lit(1).cast("long"), F.ceil((F.col("n") + spare) * F.lit(repr(p)).cast("decimal(18,17)")).cast("long")))
        .where((F.col("before") < F.col("k")) & (F.col("before") + F.col("share") >= F.col("k")))
        .drop("share")
    )
    in_order = Window.partitionBy(*keys, "part").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        _null_safe_join(placed, holding, [*keys, "part"])
        .withColumn("run", F.col("before") + F.sum("c").over(in_order))
        .where((F.col("run") - F.col("c") < F.col("k")) & (F.col("run") >= F.col("k")))
        .select(*by, "column", F.col("n").cast("bigint").alias("n"), "value")
    )


def lower_medians(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Exact lower median per column (and group); see ``lower_quantiles``."""
    return lower_quantiles(df, columns, 0.5, by)


def median_fill_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | int]:
    """Exact lower median of each column over the whole table, in one job.

    Only one row per column reaches the driver. A column with no non-null
    value raises ``ValueError`` naming it.
    """
    rows = lower_medians(df, columns).collect()
    found = {r["column"]: r["value"] for r in rows}
    empty = [c for c in columns if c not in found]
    if empty:
        raise ValueError(f"cannot compute a median: no non-null value in column(s) {empty}")
    return found


def approx_lower_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    p: float | Sequence[float] = 0.5,
    relative_error: float = 0.001,
    by: Sequence[str] = (),
) -> DataFrame:
    """Quantiles with rank error bounded by ``relative_error * n``, from a mergeable sketch.

    Memory per group is ``O(1 / relative_error)`` however large the group, and
    partial sketches merge map-side, so a hot group costs no more than others.
    Returns ``(*by, column, n, value)``; ``value`` is an array when ``p`` is a list.
    """
    if not 0.0 < relative_error < 1.0:
        raise ValueError("relative_error must lie in (0, 1)")
    accuracy = int(math.ceil(1.0 / relative_error))
    probs = list(p) if isinstance(p, (list, tuple)) else p
    return (
        _long_values(df, columns, by, "double")
        .groupBy(*by, "column")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value", probs, accuracy).alias("value"),
        )
    )
