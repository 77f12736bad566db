"""Training and evaluating the four MLlib regressors on the keyed split.

Every model receives only Spark's defaults except where the job states
otherwise, and a fixed seed so tree results repeat on one layout:

* LinearRegression: least squares with intercept, no penalty.
* DecisionTreeRegressor: depth 5, 32 bins, variance impurity.
* RandomForestRegressor: 20 bootstrapped depth-5 trees, a third of the slots per split.
* GBTRegressor: 20 depth-5 rounds, step 0.1, squared loss, no subsampling.

The model table is narrowed to key, label, bucket and feature vector and
persisted once, because every estimator makes several passes over it. A table
too large for the session's cores at once is dealt out to more tasks; any other
keeps the partitioning of its input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.operators.evaluate import rmse_row
from parcelcast.operators.split import with_bucket
from parcelcast.plans import recipe
from parcelcast.plans.catalog import read_table
from parcelcast.plans.cleaning import clean_sales
from parcelcast.plans.features import FEATURES_VECTOR, feature_inputs, fit_feature_pipeline

PREDICTION = "prediction"
#: Most rows of a model table for one task, as far as they can be dealt out evenly. Estimators read a task's rows several times over.
ROWS_PER_TASK = 500_000

RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
])


def make_regressor(name: str, seed: int = recipe.SPLIT_SEED, **params):
    """The named MLlib regressor on the pipeline's feature vector and the price label."""
    common = {"labelCol": recipe.LABEL, "featuresCol": FEATURES_VECTOR,
              "predictionCol": PREDICTION}
    if name == "LinearRegression":
        return LinearRegression(**common, **params)
    if name == "DecisionTreeRegressor":
        return DecisionTreeRegressor(**common, seed=seed, **params)
    if name == "RandomForestRegressor":
        return RandomForestRegressor(**common, seed=seed, **params)
    if name == "GBTRegressor":
        return GBTRegressor(**common, seed=seed, **params)
    raise ValueError(f"unknown regressor {name!r}; expected one of {recipe.REGRESSORS}")


@dataclass
class ModelTable:
    """The persisted model table and the feature pipeline that produced it."""

    features: PipelineModel
    table: DataFrame

    def train(self, train_below: int = 8000) -> DataFrame:
        return self.table.where(F.col("bucket") < train_below)

    def test(self, test_from: int = 8000) -> DataFrame:
        return self.table.where(F.col("bucket") >= test_from)

    def release(self) -> None:
        self.table.unpersist()


def model_table(
    cleaned: DataFrame,
    features: Sequence[str] = tuple(recipe.FEATURE_SET_ONE),
    fit_rows: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> ModelTable:
    """Fit the feature pipeline and persist ``(key, label, bucket, vector, *keep)``.

    Statistics are fitted on ``fit_rows`` when given (for example training rows
    only), else on all of ``cleaned``.
    """
    cols = sorted({recipe.KEY, recipe.LABEL, *feature_inputs(features), *keep})
    narrow = cleaned.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)  # medians, vocabularies and vectors read it
    fit_on = narrow if fit_rows is None else fit_rows.select(*cols)
    pipeline = fit_feature_pipeline(fit_on, features)
    tasks = -(-narrow.count() // ROWS_PER_TASK)
    dealt = narrow.repartition(tasks) if tasks > cleaned.sparkSession.sparkContext.defaultParallelism else narrow
    table = (
        with_bucket(pipeline.transform(dealt), recipe.KEY, recipe.SPLIT_SEED)
        .select(recipe.KEY, recipe.LABEL, "bucket", FEATURES_VECTOR, *keep)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    table.count()
    narrow.unpersist()
    return ModelTable(pipeline, table)


def side_counts(table: DataFrame, boundary: int = 8000) -> tuple[int, int]:
    row = table.agg(
        F.sum(F.when(F.col("bucket") < boundary, 1).otherwise(0)).alias("n_train"),
        F.sum(F.when(F.col("bucket") >= boundary, 1).otherwise(0)).alias("n_test"),
    ).collect()[0]
    return int(row["n_train"] or 0), int(row["n_test"] or 0)


def fit_and_score(mt: ModelTable, name: str, **params) -> tuple[object, int, float]:
    """Fit ``name`` on training rows; return the model, test count and holdout RMSE."""
    model = make_regressor(name, **params).fit(mt.train())
    n_test, rmse = rmse_row(model.transform(mt.test()), recipe.LABEL, PREDICTION)
    return model, n_test, rmse


def cleaned_sales(spark: SparkSession, tables_dir: str,
                  process_date: str = recipe.DEFAULT_PROCESS_DATE) -> DataFrame:
    return clean_sales(read_table(spark, tables_dir, "house_sales"), process_date)


def train_evaluate(
    spark: SparkSession,
    cleaned: DataFrame,
    name: str,
    features: Sequence[str] = tuple(recipe.FEATURE_SET_ONE),
) -> tuple[DataFrame, ModelTable, object]:
    """Train one regressor on the keyed split; returns the result row, table and model.

    The caller releases the model table when done with it.
    """
    mt = model_table(cleaned, features)
    n_train, _ = side_counts(mt.table)
    model, n_test, rmse = fit_and_score(mt, name)
    result = spark.createDataFrame([(name, n_train, n_test, rmse)], RESULT_SCHEMA)
    return result, mt, model


def _train_evaluate_query(spark: SparkSession, tables_dir: str, name: str,
                          features: Sequence[str] = tuple(recipe.FEATURE_SET_ONE)) -> DataFrame:
    result, mt, _ = train_evaluate(spark, cleaned_sales(spark, tables_dir), name, features)
    mt.release()
    return result


def train_evaluate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares on the 18-column feature set; holdout RMSE on the keyed split."""
    return _train_evaluate_query(spark, tables_dir, "LinearRegression")


def train_evaluate_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One depth-5 regression tree on the 18-column feature set; holdout RMSE."""
    return _train_evaluate_query(spark, tables_dir, "DecisionTreeRegressor")


def train_evaluate_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 20-tree random forest on the 18-column feature set; holdout RMSE."""
    return _train_evaluate_query(spark, tables_dir, "RandomForestRegressor")


def train_evaluate_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 rounds of depth-5 boosted trees on the 18-column feature set; holdout RMSE."""
    return _train_evaluate_query(spark, tables_dir, "GBTRegressor")


def linear_regression_no_leak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares on the 17 features without the label-derived price per area."""
    return _train_evaluate_query(spark, tables_dir, "LinearRegression", recipe.NO_LEAK)
