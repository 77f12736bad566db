"""Models judged as they would have stood at the time, and fitted for parts of the data.

The least-squares models here come from sums of products
(``operators.least_squares``): one pass over the rows serves all years,
neighborhoods or folds at once, instead of one fit after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.functions.columns import utc_date
from parcelcast.operators.labels import with_canonical
from parcelcast.operators.least_squares import errors, predicted, product_sums, solve, without_inputs
from parcelcast.operators.quantiles import lower_medians
from parcelcast.operators.split import keyed_folds, with_bucket
from parcelcast.plans import recipe
from parcelcast.plans.catalog import read_table
from parcelcast.plans.cleaning import clean_sales
from parcelcast.plans.features import FEATURES, derive_statement, feature_inputs, fit_feature_pipeline
from parcelcast.plans.reports import current_sales
from parcelcast.plans.training import cleaned_sales
from parcelcast.sources.paths import checkpointed

INPUTS = sorted({recipe.LABEL, *recipe.REQUIRED_NON_NULL, *feature_inputs(recipe.NO_LEAK)} - {recipe.AGE})


def known_versions(sales: DataFrame) -> DataFrame:
    """When each version of a sale was the newest one known: at the New Years from ``known_from`` up to before ``known_until``.

    A version counts from the first New Year after it arrived and after its
    sale year. ``known_until`` is null for versions that none has replaced, and
    ``is_current`` marks the last version of each sale. Exact copies are dropped.
    """
    versions = sales.dropDuplicates([recipe.KEY, recipe.ARRIVAL]).withColumn(
        "known_from", F.greatest(F.year(utc_date(recipe.ARRIVAL)), F.col("yr_sold")) + 1)
    by_arrival = Window.partitionBy(recipe.KEY).orderBy(recipe.ARRIVAL)
    later = by_arrival.rowsBetween(1, Window.unboundedFollowing)
    return versions.withColumn("known_until", F.min("known_from").over(later)).withColumn(
        "is_current", F.lead(F.lit(True)).over(by_arrival).isNull())


def training_and_test_rows(versions: DataFrame, last_year: int) -> DataFrame:
    """A row for each year that a version helps to train (``is_test`` false), and one for the year it tests, both cleaned."""
    until = F.least(F.coalesce(F.col("known_until") - 1, F.lit(last_year)), F.lit(last_year))
    trains = F.when(F.col("known_from") <= until, F.transform(
        F.sequence("known_from", until), lambda y: F.struct(y.alias("year"), F.lit(False).alias("is_test"))))
    tests = F.when(F.col("is_current"), F.array(F.struct(F.col("yr_sold").alias("year"), F.lit(True).alias("is_test"))))
    none = F.array().cast("array<struct<year:int,is_test:boolean>>")
    used = versions.withColumn("use", F.explode(F.concat(F.coalesce(trains, none), F.coalesce(tests, none))))
    return clean_sales(used.select(*INPUTS, "use.year", "use.is_test"), recipe.DEFAULT_PROCESS_DATE)


def grouped_features(rows: DataFrame, fit_rows: DataFrame, by: str) -> DataFrame:
    """Model inputs in which each group of ``by`` has medians and vocabularies of its own, learned from ``fit_rows``.

    The inputs and their order are those of the no-leak feature list. Rows of groups that ``fit_rows`` lacks are dropped.
    What is learned is small and goes to all tasks: sorted by their few groups, the rows of each would meet in one task.
    """
    filled = [c for c in recipe.MEDIAN_FILLED if c in recipe.NO_LEAK]
    medians = lower_medians(fit_rows, filled, by=[by]).groupBy(by).agg(
        *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(f"median_{c}") for c in filled])
    out = rows.selectExpr("*", *derive_expressions()).join(F.broadcast(medians), by)
    for column, index in recipe.CATEGORY_INDEXES.items():
        counts = fit_rows.where(F.col(column).isNotNull()).groupBy(by, column).count()
        place = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("count"), column)) - 1
        sizes = counts.groupBy(by).agg(F.count(F.lit(1)).alias(f"labels_{column}"))
        out = out.join(F.broadcast(counts.select(by, column, place.alias(index))), [by, column], "left").join(F.broadcast(sizes), by, "left")
        out = out.withColumn(index, F.coalesce(index, f"labels_{column}", F.lit(0)))
    living = F.col(recipe.LIVING_AREA).cast("double")
    slots = []
    for name in recipe.NO_LEAK:
        if name == recipe.LIVING_AREA_POLY:
            slots += [living, living * living]
        else:
            slots.append(F.coalesce(name, f"median_{name}") if name in filled else F.col(name))
    return out.withColumn(FEATURES, F.array(*[s.cast("double") for s in slots]))


def derive_expressions() -> list[str]:
    """The derived sums of the feature job as SQL expressions."""
    return derive_statement(False).removeprefix("SELECT *, ").removesuffix(" FROM __THIS__").split(", ")


BACKTEST_SCHEMA = "yr_sold int, n_train bigint, n_test bigint, rmse double, mean_error double"


def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the price model in each year if it had been trained on what was known at New Year.

    Years without training or test rows are left out.
    """
    sales = read_table(spark, tables_dir, "house_sales").select(recipe.KEY, recipe.ARRIVAL, "yr_sold", *INPUTS)
    versions = checkpointed(known_versions(sales))
    last_year = versions.agg(F.max("yr_sold")).first()[0]
    rows = training_and_test_rows(versions, last_year or 0)
    features = grouped_features(rows, rows.where(~F.col("is_test")), "year")
    sums = product_sums(features, FEATURES, recipe.LABEL, ["year", "is_test"])
    results = []
    for year in sorted(year for year, is_test in sums if is_test and (year, False) in sums):
        n_test, rmse, mean_error = errors(sums[year, True], solve(sums[year, False]))
        results.append((year, int(sums[year, False][0, 0]), n_test, rmse, mean_error))
    return spark.createDataFrame(results, BACKTEST_SCHEMA)


NEIGHBORHOOD_SCHEMA = ("neighborhood string, n_train bigint, n_test bigint, global_rmse double, local_rmse double, "
                       "use_local boolean")


def neighborhood_models(spark: SparkSession, tables_dir: str, least_rows: int = 100) -> DataFrame:
    """A price model for every neighborhood with ``least_rows`` training rows, next to the one model for all."""
    cleaned = cleaned_sales(spark, tables_dir)
    features = fit_feature_pipeline(cleaned, recipe.NO_LEAK, vector=False).transform(cleaned)
    rows = with_canonical(with_bucket(features, recipe.KEY, recipe.SPLIT_SEED), recipe.NEIGHBORHOOD, "canonical")
    sums = product_sums(rows.withColumn("is_test", F.col("bucket") >= 8000), FEATURES, recipe.LABEL, ["canonical", "is_test"])
    training = {place: table for (place, is_test), table in sums.items() if not is_test}
    for_all = solve(sum(training.values()))
    place_slot = [recipe.slot_names(recipe.NO_LEAK).index("Neighborhood_Index")]
    results = []
    for place, test in ((place, table) for (place, is_test), table in sums.items() if is_test):
        n_test, global_rmse, _ = errors(test, for_all)
        n_train, local_rmse = int(training[place][0, 0]) if place in training else 0, None
        if n_train >= least_rows:
            local_rmse = errors(without_inputs(test, place_slot), solve(without_inputs(training[place], place_slot)))[1]
        results.append((place, n_train, n_test, global_rmse, local_rmse, local_rmse is not None and local_rmse < global_rmse))
    return spark.createDataFrame(results, NEIGHBORHOOD_SCHEMA)


def flag_suspicious_prices(spark: SparkSession, tables_dir: str, folds: int = 5, times: float = 5.0) -> DataFrame:
    """Current sales whose price lies far from what a model expects that never saw them.

    Suspicious is a deviation of more than ``times`` the median deviation, or an expected price that is not above 0.
    """
    cleaned = clean_sales(current_sales(spark, tables_dir, INPUTS), recipe.DEFAULT_PROCESS_DATE)
    features = fit_feature_pipeline(cleaned, recipe.NO_LEAK, vector=False).transform(cleaned)
    rows = checkpointed(keyed_folds(features, recipe.KEY, folds, recipe.SPLIT_SEED).select(recipe.KEY, recipe.LABEL, FEATURES, "fold"))
    sums = product_sums(rows, FEATURES, recipe.LABEL, ["fold"])
    expected = F.lit(None).cast("double")
    for (fold,) in sums:
        others = [table for (other,), table in sums.items() if other != fold]
        if others:
            expected = F.when(F.col("fold") == fold, predicted(FEATURES, solve(sum(others)))).otherwise(expected)
    price = F.col("expected_price")
    judged = rows.select(recipe.KEY, recipe.LABEL, expected.alias("expected_price")).withColumn(
        "deviation", F.when(price > 0, F.abs(F.col(recipe.LABEL) - price) / price))
    median = lower_medians(judged, ["deviation"]).first()
    limit = F.lit(times * median["value"] if median else None).cast("double")
    return judged.withColumn("suspicious", F.coalesce(F.col("deviation") > limit, F.lit(True)))

