"""Model jobs: exact least squares, bounds against the mean predictor, saved pipelines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelcast.functions.hashing import key_bucket
from parcelcast.plans import recipe, training, transforms
from parcelcast.plans.features import FEATURES, fit_feature_pipeline


@pytest.fixture(scope="module")
def exact(spark, small):
    """Exact least-squares holdout RMSE and the mean baseline, from numpy on the same rows."""
    cleaned = training.cleaned_sales(spark, small)
    feats = fit_feature_pipeline(cleaned, recipe.FEATURE_SET_ONE, vector=False)
    pdf = (feats.transform(cleaned).withColumn("bucket", key_bucket("sale_id"))
           .select("sale_price", "bucket", FEATURES).toPandas())
    x = np.array(pdf[FEATURES].tolist())
    y = pdf["sale_price"].to_numpy(float)
    train = pdf["bucket"].to_numpy() < 8000
    out = {"baseline": float(np.sqrt(np.mean((y[~train] - y[train].mean()) ** 2)))}
    for name, cols in (("all", list(range(19))), ("no_leak", [i for i in range(19) if i != 8])):
        a = np.column_stack([x[:, cols], np.ones(len(x))])
        coef, *_ = np.linalg.lstsq(a[train], y[train], rcond=None)
        out[name] = float(np.sqrt(np.mean((y[~train] - a[~train] @ coef) ** 2)))
    out["n_train"], out["n_test"] = int(train.sum()), int((~train).sum())
    return out


def test_linear_matches_exact_least_squares(spark, small, exact):
    row = training.train_evaluate_linear(spark, small).collect()[0]
    assert (row["n_train"], row["n_test"]) == (exact["n_train"], exact["n_test"])
    assert abs(row["rmse"] - exact["all"]) <= 0.01 * exact["all"]
    leak_free = training.linear_regression_no_leak(spark, small).collect()[0]
    assert abs(leak_free["rmse"] - exact["no_leak"]) <= 0.01 * exact["no_leak"]
    assert leak_free["rmse"] < exact["baseline"]


def test_mean_baseline_matches_numpy(spark, small, exact):
    row = transforms.mean_baseline_rmse(spark, small).collect()[0]
    assert row["rmse"] == pytest.approx(exact["baseline"], rel=1e-9)


def _exact_rmse(cleaned, is_test, fit_rows=None):
    """Least squares without the price-derived feature, by numpy; ``is_test`` picks the held-out buckets."""
    stages = fit_feature_pipeline(cleaned if fit_rows is None else fit_rows, recipe.NO_LEAK, vector=False)
    rows = (stages.transform(cleaned).withColumn("bucket", key_bucket("sale_id"))
            .select("sale_price", "bucket", FEATURES).toPandas())
    x = np.column_stack([np.array(rows[FEATURES].tolist()), np.ones(len(rows))])
    y, held = rows["sale_price"].to_numpy(float), is_test(rows["bucket"].to_numpy())
    coef, *_ = np.linalg.lstsq(x[~held], y[~held], rcond=None)
    return float(np.sqrt(np.mean((y[held] - x[held] @ coef) ** 2)))


def test_indexes_reach_the_trees_as_ordered_numbers(spark, tiny):
    mt = training.model_table(training.cleaned_sales(spark, tiny), recipe.FEATURE_SET_ONE)
    try:
        meta = mt.table.schema[training.FEATURES_VECTOR].metadata
        # No nominal attributes: trees split the index slots as thresholds.
        assert "nominal" not in str(meta)
        tree = training.make_regressor("DecisionTreeRegressor").fit(mt.train())
        assert "in {" not in tree.toDebugString
    finally:
        mt.release()


def test_fixed_seed_repeats_tree_results(spark, tiny):
    first = training.train_evaluate_random_forest(spark, tiny).collect()[0]["rmse"]
    second = training.train_evaluate_random_forest(spark, tiny).collect()[0]["rmse"]
    assert first == second


def test_large_model_tables_are_dealt_to_more_tasks(spark, tiny, monkeypatch):
    cleaned = training.cleaned_sales(spark, tiny)
    most = cleaned.count() // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(training, "ROWS_PER_TASK", most)
    mt = training.model_table(cleaned, recipe.FEATURE_SET_ONE)
    try:
        sizes = [r["count"] for r in mt.table.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == cleaned.count() and max(sizes) <= 1.2 * most
    finally:
        mt.release()
