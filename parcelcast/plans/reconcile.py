"""Accounting for every delivered record against the stored cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.plans import recipe
from parcelcast.plans.cleaning import complete_row


def reconcile_deliveries(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Per delivery file: what became of its records, and whether the table holds exactly those that it should.

    A record is a repeat, or superseded by a later version, or dropped for lack
    of garage or basement data, or expected in ``stored``, in this order.
    ``balanced`` fails for a file from which a stored row is missing, doubled or unexpected.
    """
    version = [recipe.KEY, recipe.ARRIVAL]
    records = delivered.groupBy(*version).agg(
        F.count(F.lit(1)).alias("copies"), F.first("source_file").alias("source_file"), F.first(complete_row()).alias("complete"))
    newest = F.max(recipe.ARRIVAL).over(Window.partitionBy(recipe.KEY))
    fate = F.when(F.col(recipe.ARRIVAL) < newest, "superseded").when(~F.col("complete"), "dropped").otherwise("expected")
    records = records.withColumn("fate", fate)
    held = stored.groupBy(*version, "source_file").agg(F.count(F.lit(1)).alias("stored"))
    both = records.join(held, [*version, "source_file"], "full_outer").withColumn("stored", F.coalesce("stored", F.lit(0)))
    expected = F.coalesce(F.col("fate") == "expected", F.lit(False))
    return both.groupBy("source_file").agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("delivered"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeats"),
        F.count_if(F.col("fate") == "superseded").alias("superseded"), F.count_if(F.col("fate") == "dropped").alias("dropped"),
        F.sum("stored").alias("stored"), F.every(F.col("stored") == expected.cast("int")).alias("balanced"))
