"""Operators checked against brute-force versions on generated inputs."""

import hashlib
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from parcelcast.functions.hashing import key_bucket
from parcelcast.operators.dedup import drop_exact_duplicates, latest_versions
from parcelcast.operators.quantiles import approx_lower_quantiles, lower_quantiles
from parcelcast.operators.stages import monomials

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_lower_quantile(values, p):
    vals = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    if not vals:
        return None
    k = max(1, math.ceil(p * len(vals)))
    return float(vals[k - 1])


@SETTINGS
@given(
    data=st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]),
                            st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=60),
    p=st.sampled_from([0.1, 0.5, 0.9, 1.0]),
)
def test_exact_quantile_matches_sorting(spark, data, p):
    # Make the "hot" group hold at least a third of the rows.
    rows = data + [("hot", v) for _, v in data]
    df = spark.createDataFrame(rows, "g string, v int")
    # Tiny limits force several narrowing rounds as well as the direct path.
    got = {r["g"]: r["value"] for r in
           lower_quantiles(df, ["v"], p, by=["g"], partitions=3).collect()}
    for g in {g for g, _ in rows}:
        assert got.get(g) == brute_lower_quantile([v for gg, v in rows if gg == g], p)


def test_exact_median_on_near_unique_doubles(spark):
    rnd = random.Random(7)
    values = [rnd.random() * 1000 for _ in range(5000)] + [float("nan")] * 5 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    row = lower_quantiles(df, ["x"], 0.5, partitions=6).collect()[0]
    assert row["n"] == 5000 and row["value"] == brute_lower_quantile(values, 0.5)


def test_exact_quantile_when_the_rank_falls_in_a_first_range(spark):
    # Ranks near the bottom of a bracket land in its first sub-range in every round.
    values = list(range(1, 2001))
    df = spark.createDataFrame([(v,) for v in values], "x int")
    for p in (0.001, 0.26, 1.0):
        row = lower_quantiles(df, ["x"], p, partitions=5).collect()[0]
        assert row["value"] == brute_lower_quantile(values, p)


def test_approx_quantile_rank_bound(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 100000) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    e = 0.001
    fill = approx_lower_quantiles(df, ["x"], 0.5, e).collect()[0]["value"]
    n = len(values)
    below = sum(v < fill for v in values)
    at_or_below = sum(v <= fill for v in values)
    assert fill in set(float(v) for v in values)
    assert below <= math.ceil(n / 2) + e * n and at_or_below >= math.ceil(n / 2) - e * n


def test_monomials_follow_spark_polynomial_expansion(spark):
    rows = [(Vectors.dense([2.0, 3.0, 5.0]), 2.0, 3.0, 5.0), (Vectors.dense([-1.0, 0.5, 7.0]), -1.0, 0.5, 7.0)]
    df = spark.createDataFrame(rows, ["v", "x", "y", "z"])
    for degree in (2, 3):
        for cols in (["x"], ["x", "y"], ["x", "y", "z"]):
            vec = df.select(F.array(*[F.col(c) for c in cols]).alias("a"), *cols)
            from pyspark.ml.functions import array_to_vector, vector_to_array
            expanded = PolynomialExpansion(degree=degree, inputCol="vv", outputCol="p").transform(
                vec.withColumn("vv", array_to_vector("a")))
            got = expanded.select(
                vector_to_array("p").alias("want"),
                F.array(*monomials([F.col(c) for c in cols], degree)).alias("mine"),
            ).collect()
            for r in got:
                assert [round(a, 9) for a in r["want"]] == [round(b, 9) for b in r["mine"]]


def test_key_bucket_matches_md5_and_ignores_layout(spark):
    keys = [1, 42, 10001019641, 70000000000001, 9]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r["k"]: r["b"] for r in df.repartition(3).select("k", key_bucket("k", 42).alias("b")).collect()}
    for k in keys:
        want = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 10000
        assert got[k] == want


def test_latest_version_with_a_hot_key(spark):
    # Rows made up for this test: one key carries most rows, with repeated and tied versions.
    rows = [(1, t, f"v{t}") for t in range(200)] + [(1, 199, "v199")] * 50 + [(2, 5, "x"), (3, None, "n")]
    df = spark.createDataFrame(rows, "k int, t int, payload string")
    got = {r["k"]: r for r in latest_versions(df, "k", "t").collect()}
    assert got[1]["t"] == 199 and got[1]["payload"] == "v199"
    assert got[1]["versions"] == 200 and got[1]["delivered"] == 250
    assert got[2]["versions"] == 1 and got[3]["t"] is None and got[3]["versions"] == 0


def test_exact_duplicates_treat_null_as_equal(spark):
    rows = [(1, None, "a"), (1, None, "a"), (1, None, "A"), (2, 1.0, "b")]
    df = spark.createDataFrame(rows, "k int, x double, s string")
    got = sorted((r["k"], r["s"], r["copies"]) for r in drop_exact_duplicates(df).collect())
    assert got == [(1, "A", 1), (1, "a", 2), (2, "b", 1)]
