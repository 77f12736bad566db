"""The price model in service: retrained, compared on the same recent sales, and switched only for a better one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.plans import recipe
from parcelcast.plans.backtest import INPUTS, known_versions, training_and_test_rows
from parcelcast.plans.catalog import read_table
from parcelcast.plans.cleaning import clean_sales, complete_row, environment_root
from parcelcast.plans.features import fit_feature_pipeline
from parcelcast.plans.scoring import score
from parcelcast.plans.tracking import append_record, hyperparameters, model_folder, new_run_id, read_record, results_table
from parcelcast.plans.training import make_regressor
from parcelcast.plans.valuation import comparable_sales_estimate
from parcelcast.sources.paths import checkpointed
from parcelcast.sources.releases import release, released

EXPERIMENT = "price_model_in_service"


def service_log(root: str, environment: str) -> str:
    """The release log of an environment's price model."""
    return f"{root}/{environment}/service/model"


def estimates_log(root: str, environment: str) -> str:
    """The release log of an environment's published estimates."""
    return f"{root}/{environment}/service/listing_estimates"


@dataclass
class Candidate:
    """A saved price model and how many rows it learned from."""

    run_id: str
    path: str
    n_train: int


def train_candidate(rows: DataFrame, root: str, environment: str) -> Candidate:
    """Fit the no-leak model, its medians and vocabularies on ``rows``, and save them as one pipeline."""
    rows = rows.persist()
    try:
        features = fit_feature_pipeline(rows, recipe.NO_LEAK)
        model = make_regressor("LinearRegression").fit(features.transform(rows))
        n_train = rows.count()
    finally:
        rows.unpersist()
    run_id = new_run_id()
    path = model_folder(root, environment, run_id)
    PipelineModel([*features.stages, model]).save(path)
    return Candidate(run_id, path, n_train)


def evaluate_candidate(spark: SparkSession, candidate: Candidate, test: DataFrame, root: str, environment: str,
                       process_date: str) -> tuple[int, float]:
    """Load a saved model, score ``test`` and append the result to the run-results table; returns row count and error."""
    model = PipelineModel.load(candidate.path)
    table = results_table(root, environment)
    append_record(model.transform(test), table, EXPERIMENT, "LinearRegression", environment, process_date, recipe.NO_LEAK,
                  hyperparameters(model.stages[-1]), n_train=candidate.n_train, run_id=candidate.run_id)
    record = read_record(spark, table, EXPERIMENT, candidate.run_id).first()
    return record["n_test"], record["rmse"]


def promote_if_better(spark: SparkSession, current: Candidate, challenger: Candidate, test: DataFrame, root: str,
                      environment: str, process_date: str = recipe.DEFAULT_PROCESS_DATE) -> DataFrame:
    """Score both models on the same rows and put the challenger into service if its error is strictly smaller."""
    found = {role: evaluate_candidate(spark, one, test, root, environment, process_date)
             for role, one in (("current", current), ("challenger", challenger))}
    log = service_log(root, environment)
    if found["challenger"][1] < found["current"][1]:
        release(spark, log, challenger.path)
    serving = released(spark, log)
    rows = [(role, one.n_train, *found[role], one.path == serving) for role, one in (("current", current), ("challenger", challenger))]
    return spark.createDataFrame(rows, "role string, n_train bigint, n_test bigint, rmse double, in_service boolean")


def promote_retrained_model(spark: SparkSession, tables_dir: str, environment: str = "prod", year: int = 2024) -> DataFrame:
    """Retrain on what was known at New Year of ``year``; replace last year's model if the new one is better on that year's sales."""
    root = environment_root(spark, tables_dir)
    sales = read_table(spark, tables_dir, "house_sales").select(recipe.KEY, recipe.ARRIVAL, "yr_sold", *INPUTS)
    rows = checkpointed(training_and_test_rows(known_versions(sales), year).where(F.col("year").isin(year - 1, year)))
    known_at = lambda y: rows.where((F.col("year") == y) & ~F.col("is_test"))
    current = train_candidate(known_at(year - 1), root, environment)
    release(spark, service_log(root, environment), current.path)
    challenger = train_candidate(known_at(year), root, environment)
    return promote_if_better(spark, current, challenger, rows.where((F.col("year") == year) & F.col("is_test")), root, environment)


def publish_listing_estimates(spark: SparkSession, tables_dir: str, environment: str = "prod") -> DataFrame:
    """Retrain, keep the better model, and publish an estimate for every listing.

    Listings that lack what the model needs take the mean of comparable sales, if there are any.
    """
    promote_retrained_model(spark, tables_dir, environment)
    root = environment_root(spark, tables_dir)
    model = PipelineModel.load(released(spark, service_log(root, environment)))
    listings = read_table(spark, tables_dir, "listings")
    scored = score(model, clean_sales(listings, recipe.DEFAULT_PROCESS_DATE)).select(
        "listing_id", F.lit("model").alias("source"), F.col("prediction").alias("estimate"))
    compared = comparable_sales_estimate(spark, tables_dir, ~complete_row()).select(
        "listing_id", F.when(F.col("estimate").isNull(), "none").otherwise("comparables").alias("source"), "estimate")
    path = f"{root}/{environment}/listing_estimates/{new_run_id()}"
    scored.unionByName(compared).write.parquet(path)
    release(spark, estimates_log(root, environment), path)
    return spark.read.parquet(released(spark, estimates_log(root, environment)))
