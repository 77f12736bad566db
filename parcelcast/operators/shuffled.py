"""Exact random permutations of a table's rows, without gathering them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.sources.paths import checkpointed


def randomly_numbered(df: DataFrame, output: str, seed: int | None = None) -> DataFrame:
    """Number all rows from 1 in random order; every order is equally likely.

    Rows are dealt to ranges of a random key and numbered within each; only the
    size of each range is added up over the ranges.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = df.withColumn("_draw", F.rand(seed))
    placed = checkpointed(drawn.repartitionByRange(ranges, "_draw").withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy("_draw"))
    return placed.join(F.broadcast(starts), "_range").withColumn(output, F.col("_start") + own).drop("_range", "_start", "_draw")


def with_random_partner(df: DataFrame, output: str, seed: int | None = None) -> DataFrame:
    """Give each row the values of another as the struct ``output``: all rows are dealt out once, by one random permutation."""
    seeds = (None, None) if seed is None else (seed, seed + 1)
    given = randomly_numbered(df.select(F.struct(*df.columns).alias(output)), "_number", seeds[0])
    return randomly_numbered(df, "_number", seeds[1]).join(given, "_number").drop("_number")
