"""Approximate reports stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from parcelcast.plans import transforms


def test_approx_median_fill_rank_bounds(spark, small):
    e = 0.001
    rows = transforms.approx_median_impute(spark, small, e).collect()
    sales = spark.read.parquet(f"{small}/house_sales.parquet")
    for r in rows:
        col, fill = r["column"], r["fill"]
        counts = sales.where(F.col(col).isNotNull()).agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col(col) < fill, 1)).alias("below"),
            F.count(F.when(F.col(col) <= fill, 1)).alias("at_or_below"),
            F.count(F.when(F.col(col) == fill, 1)).alias("hits"),
        ).collect()[0]
        n = counts["n"]
        assert r["n"] == n and counts["hits"] > 0
        assert counts["below"] <= math.ceil(n / 2) + e * n
        assert counts["at_or_below"] >= math.ceil(n / 2) - e * n


def test_random_split_is_complete_and_near_eighty_twenty(spark, small):
    rows = {r["side"]: r["rows"] for r in transforms.random_train_test_split(spark, small).collect()}
    n = spark.read.parquet(f"{small}/listings.parquet").count()
    assert rows["train"] + rows["test"] == n
    assert abs(rows["test"] - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
