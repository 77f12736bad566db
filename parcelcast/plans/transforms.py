"""Single-operator jobs over the sale and listing tables.

Each job applies one library operator to a whole table, the way the model job
uses it, and returns the rows it produces. ``*_SQL`` constants state the same
results as plain SQL over the raw tables, for the test suite to compare.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.functions.columns import (
    age_at_date as add_age,
    interaction_feature as add_interaction,
    normalize_column_names as strip_column_spaces,
    ratio,
    require_non_null as keep_complete,
    sum_feature as add_sum,
    sum_of,
)
from parcelcast.functions.hashing import key_bucket
from parcelcast.operators.evaluate import rmse_row
from parcelcast.operators.quantiles import (
    approx_lower_quantiles,
    lower_medians,
    median_fill_values,
)
from parcelcast.operators.split import random_split, side_label
from parcelcast.operators.stages import ArrayAssembler, FillValues, PolynomialTerms
from parcelcast.operators.vocabulary import category_index as index_categories
from parcelcast.operators.vocabulary import category_vocabulary as vocabulary
from parcelcast.operators.vocabulary import vocabulary_lists
from parcelcast.plans import recipe
from parcelcast.plans.catalog import read_table
from parcelcast.plans.cleaning import clean_sales
from parcelcast.plans.sales import latest_sale

CANONICAL_BUCKET_SQL = "CAST(('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) % 10000"
CLEAN_FILTER_SQL = "garage_cars IS NOT NULL AND garage_area IS NOT NULL AND total_bsmt_sf IS NOT NULL"


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "house_sales")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sales(_sales(spark, tables_dir), recipe.DEFAULT_PROCESS_DATE)


def age_at_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House age of each listing at the process date."""
    aged = add_age(_listings(spark, tables_dir), recipe.YEAR_BUILT, recipe.DEFAULT_PROCESS_DATE)
    return aged.select("listing_id", "year_built", "Age")


AGE_AT_DATE_SQL = "SELECT listing_id, year_built, CAST(2024 - year_built AS DOUBLE) AS Age FROM listings"


NAMES_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("original", T.StringType()),
    T.StructField("normalized", T.StringType()),
])


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original and space-free name of every column of the three tables, by position."""
    rows = []
    for table in ("house_sales", "listings", "model_runs"):
        df = read_table(spark, tables_dir, table)
        renamed = strip_column_spaces(df)
        for i, (old, new) in enumerate(zip(df.columns, renamed.columns), start=1):
            rows.append((table, i, old, new))
    return spark.createDataFrame(rows, NAMES_SCHEMA)


NORMALIZE_COLUMN_NAMES_SQL = """
SELECT table_name AS "table", CAST(ordinal_position AS INTEGER) AS position,
       column_name AS original, replace(column_name, ' ', '') AS normalized
FROM information_schema.columns
WHERE table_name IN ('house_sales', 'listings', 'model_runs')
"""


def require_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose garage and basement fields are all present."""
    kept = keep_complete(_listings(spark, tables_dir), recipe.REQUIRED_NON_NULL)
    head = ["listing_id", "garage_cars", "garage_area", "total_bsmt_sf"]
    return kept.select(*head, *[c for c in kept.columns if c not in head])


REQUIRE_NON_NULL_SQL = f"""
SELECT listing_id, garage_cars, garage_area, total_bsmt_sf FROM listings WHERE {CLEAN_FILTER_SQL}
"""


def sum_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total floor area of each listing as a 64-bit sum."""
    out = add_sum(_listings(spark, tables_dir), recipe.TOTAL_SF_TERMS, recipe.TOTAL_SF)
    return out.select("listing_id", recipe.TOTAL_SF)


SUM_FEATURE_SQL = """
SELECT listing_id, CAST(gr_liv_area AS BIGINT) + total_bsmt_sf + garage_area AS TotalSF FROM listings
"""


def ratio_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price per square foot of every delivered record; null on a zero or missing area."""
    df = _sales(spark, tables_dir)
    return df.select(
        "sale_id", "ingested_at",
        ratio(F.col(recipe.LABEL), sum_of(recipe.TOTAL_SF_TERMS)).alias(recipe.PRICE_PER_SF),
    )


RATIO_FEATURE_SQL = """
SELECT sale_id, ingested_at,
       CASE WHEN CAST(gr_liv_area AS BIGINT) + total_bsmt_sf + garage_area = 0 THEN NULL
            ELSE sale_price / (CAST(gr_liv_area AS BIGINT) + total_bsmt_sf + garage_area) END
         AS PricePerSF
FROM house_sales
"""


def interaction_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality-plus-living-area term of each listing (a sum, as the model job computes it)."""
    left, right = recipe.QUAL_LIV_AREA_TERMS
    out = add_interaction(_listings(spark, tables_dir), left, right, recipe.QUAL_LIV_AREA)
    return out.select("listing_id", recipe.QUAL_LIV_AREA)


INTERACTION_FEATURE_SQL = """
SELECT listing_id, CAST(overall_qual AS BIGINT) + gr_liv_area AS Qual_LivArea FROM listings
"""


def polynomial_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree-2 monomials of living area and lot area for each listing."""
    stage = PolynomialTerms(inputCols=["gr_liv_area", "lot_area"], outputCol="poly", degree=2)
    return stage.transform(_listings(spark, tables_dir)).select("listing_id", "poly")


POLYNOMIAL_FEATURES_SQL = """
SELECT listing_id,
       [CAST(gr_liv_area AS DOUBLE), CAST(gr_liv_area AS DOUBLE) * gr_liv_area,
        CAST(lot_area AS DOUBLE), CAST(gr_liv_area AS DOUBLE) * lot_area,
        CAST(lot_area AS DOUBLE) * lot_area] AS poly
FROM listings
"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality, living area, frontage and the living-area polynomial as one array; incomplete rows skipped."""
    poly = PolynomialTerms(inputCols=["gr_liv_area"], outputCol=recipe.LIVING_AREA_POLY, degree=2)
    assembler = ArrayAssembler(
        inputCols=["overall_qual", "gr_liv_area", "lot_frontage", recipe.LIVING_AREA_POLY],
        outputCol="features",
        handleInvalid="skip",
    )
    return assembler.transform(poly.transform(_listings(spark, tables_dir))).select(
        "listing_id", "features"
    )


ASSEMBLE_FEATURES_SQL = """
SELECT listing_id,
       [CAST(overall_qual AS DOUBLE), CAST(gr_liv_area AS DOUBLE), CAST(lot_frontage AS DOUBLE),
        CAST(gr_liv_area AS DOUBLE), CAST(gr_liv_area AS DOUBLE) * gr_liv_area] AS features
FROM listings
WHERE overall_qual IS NOT NULL AND gr_liv_area IS NOT NULL AND lot_frontage IS NOT NULL
"""


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered labels of neighborhood and house style over the cleaned sales."""
    return vocabulary(_cleaned(spark, tables_dir), list(recipe.CATEGORY_INDEXES))


CATEGORY_VOCABULARY_SQL = f"""
WITH cleaned AS (SELECT * FROM house_sales WHERE {CLEAN_FILTER_SQL}),
counts AS (
  SELECT 'neighborhood' AS "column", neighborhood AS label, count(*) AS rows
  FROM cleaned WHERE neighborhood IS NOT NULL GROUP BY neighborhood
  UNION ALL
  SELECT 'house_style', house_style, count(*) FROM cleaned
  WHERE house_style IS NOT NULL GROUP BY house_style
)
SELECT "column", label, rows,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, label) - 1 AS INTEGER)
         AS position
FROM counts
"""


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index listings' categories in the vocabularies fitted on cleaned sales; unseen gets the size."""
    vocab = vocabulary_lists(_cleaned(spark, tables_dir), list(recipe.CATEGORY_INDEXES))
    indexed = index_categories(_listings(spark, tables_dir), vocab, recipe.CATEGORY_INDEXES,
                               handle_invalid="keep")
    return indexed.select("listing_id", *recipe.CATEGORY_INDEXES.values())


CATEGORY_INDEX_SQL = f"""
WITH vocab AS ({CATEGORY_VOCABULARY_SQL}),
sizes AS (SELECT "column", count(*) AS size FROM vocab GROUP BY "column")
SELECT l.listing_id,
       CAST(coalesce(n.position, (SELECT size FROM sizes WHERE "column" = 'neighborhood'))
            AS DOUBLE) AS Neighborhood_Index,
       CAST(coalesce(h.position, (SELECT size FROM sizes WHERE "column" = 'house_style'))
            AS DOUBLE) AS HouseStyle_Index
FROM listings l
LEFT JOIN vocab n ON n."column" = 'neighborhood' AND n.label = l.neighborhood
LEFT JOIN vocab h ON h."column" = 'house_style' AND h.label = l.house_style
"""

MEDIAN_COLUMNS = ["lot_frontage", "full_bath", "gr_liv_area", "lot_area", "sale_price"]


def exact_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median of five sale columns over all delivered rows."""
    df = _sales(spark, tables_dir)
    out = lower_medians(df, MEDIAN_COLUMNS).select(
        "column", "n", F.col("value").cast("double").alias("median"))
    found = {r["column"] for r in out.select("column").collect()}
    empty = [c for c in MEDIAN_COLUMNS if c not in found]
    if empty:
        raise ValueError(f"cannot compute a median: no non-null value in column(s) {empty}")
    return out


EXACT_MEDIAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, CAST(quantile_disc({c}, 0.5) AS DOUBLE) AS median "
    f"FROM house_sales"
    for c in MEDIAN_COLUMNS
)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with null frontage and bathrooms filled by each column's exact lower median."""
    df = _listings(spark, tables_dir)
    cols = ["lot_frontage", "full_bath"]
    fills = {c: int(v) for c, v in median_fill_values(df, cols).items()}
    return FillValues.of(fills).transform(df).select("listing_id", *cols)


IMPUTE_MEDIAN_SQL = """
SELECT listing_id,
       coalesce(lot_frontage, (SELECT quantile_disc(lot_frontage, 0.5) FROM listings)) AS lot_frontage,
       coalesce(full_bath, (SELECT quantile_disc(full_bath, 0.5) FROM listings)) AS full_bath
FROM listings
"""

APPROX_COLUMNS = ["lot_frontage", "full_bath", "total_bsmt_sf", "sale_price"]


def approx_median_impute(spark: SparkSession, tables_dir: str, relative_error: float = 0.001
                         ) -> DataFrame:
    """Approximate medians (rank error at most ``relative_error * n``) used as fill values."""
    df = _sales(spark, tables_dir)
    return approx_lower_quantiles(df, APPROX_COLUMNS, 0.5, relative_error).select(
        "column", "n", F.col("value").alias("fill"))


def global_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest price, living area, lot area, garage area and arrival time, in one pass."""
    return _sales(spark, tables_dir).agg(
        F.max("sale_price").alias("max_price"),
        F.max("gr_liv_area").alias("max_living_area"),
        F.max("lot_area").alias("max_lot_area"),
        F.max("garage_area").alias("max_garage_area"),
        F.max("ingested_at").alias("last_ingested"),
    )


GLOBAL_MAX_SQL = """
SELECT max(sale_price) AS max_price, max(gr_liv_area) AS max_living_area,
       max(lot_area) AS max_lot_area, max(garage_area) AS max_garage_area,
       max(ingested_at) AS last_ingested
FROM house_sales
"""


def fill_with_max(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls with the column's largest value (one ungrouped aggregate for all columns)."""
    row = df.agg(*[F.max(c).alias(c) for c in columns]).collect()[0]
    fills = {c: F.lit(row[c]).cast(df.schema[c].dataType) for c in columns if row[c] is not None}
    return df.withColumns({c: F.coalesce(F.col(c), value) for c, value in fills.items()})


def impute_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with null garage capacity and area filled by each column's maximum."""
    cols = ["garage_cars", "garage_area"]
    return fill_with_max(_listings(spark, tables_dir), cols).select("listing_id", *cols)


IMPUTE_MAX_SQL = """
SELECT listing_id,
       coalesce(garage_cars, max(garage_cars) OVER ()) AS garage_cars,
       coalesce(garage_area, max(garage_area) OVER ()) AS garage_area
FROM listings
"""


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and side of every distinct sale id under the seeded key hash."""
    ids = _sales(spark, tables_dir).select(recipe.KEY).distinct()
    return ids.withColumn("bucket", key_bucket(recipe.KEY, recipe.SPLIT_SEED)).withColumn(
        "side", side_label("bucket", recipe.TEST_FRACTION))


KEYED_TRAIN_TEST_SPLIT_SQL = f"""
SELECT sale_id, CAST({CANONICAL_BUCKET_SQL.format(key='sale_id')} AS INTEGER) AS bucket,
       CASE WHEN {CANONICAL_BUCKET_SQL.format(key='sale_id')} >= 8000 THEN 'test' ELSE 'train' END
         AS side
FROM (SELECT DISTINCT sale_id FROM house_sales) AS ids
"""


def random_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of a seeded 80/20 random split of the listings."""
    train, test = random_split(_listings(spark, tables_dir), (0.8, 0.2), recipe.SPLIT_SEED)
    return (
        train.select(F.lit("train").alias("side"))
        .unionByName(test.select(F.lit("test").alias("side")))
        .groupBy("side").agg(F.count(F.lit(1)).alias("rows"))
    )


EVALUATE_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("rmse", T.DoubleType())])


def evaluate_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of a stand-in prediction (100 dollars per square foot) on current sale versions."""
    current = latest_sale(_sales(spark, tables_dir), [recipe.LABEL, "gr_liv_area"]).select(
        recipe.LABEL, (F.col("gr_liv_area") * 100.0).alias("prediction"))
    n, rmse = rmse_row(current, recipe.LABEL, "prediction")
    return spark.createDataFrame([(n, rmse)], EVALUATE_SCHEMA)


EVALUATE_RMSE_SQL = """
WITH current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) AS rn
                 FROM house_sales) AS r WHERE rn = 1
)
SELECT count(*) AS n, sqrt(avg(power(sale_price - 100.0 * gr_liv_area, 2))) AS rmse FROM current
"""


def _split_living_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, tables_dir).select(recipe.KEY, recipe.LABEL, recipe.LIVING_AREA)
    return cleaned.withColumn("bucket", key_bucket(recipe.KEY, recipe.SPLIT_SEED))


def fit_living_area_line(train: DataFrame):
    """Ordinary least squares of price on living area (closed-form normal equations)."""
    assembled = VectorAssembler(inputCols=[recipe.LIVING_AREA], outputCol="x").transform(train)
    return LinearRegression(featuresCol="x", labelCol=recipe.LABEL, solver="normal",
                            regParam=0.0, standardization=False).fit(assembled)


def batch_predict_rows(model, df: DataFrame) -> DataFrame:
    """Add ``prediction`` from a fitted single-feature line; rows and columns pass through."""
    assembled = VectorAssembler(inputCols=[recipe.LIVING_AREA], outputCol="__x").transform(df)
    return model.setFeaturesCol("__x").setPredictionCol("prediction").transform(assembled).drop("__x")


LINE_SCHEMA = T.StructType([
    T.StructField("slope", T.DoubleType()), T.StructField("intercept", T.DoubleType()),
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
])


def living_area_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope, intercept and holdout RMSE of price on living area over the keyed split."""
    rows = _split_living_area(spark, tables_dir)
    train, test = rows.where(F.col("bucket") < 8000), rows.where(F.col("bucket") >= 8000)
    model = fit_living_area_line(train)
    n_test, rmse = rmse_row(batch_predict_rows(model, test), recipe.LABEL, "prediction")
    n_train = model.summary.numInstances
    return spark.createDataFrame(
        [(float(model.coefficients[0]), float(model.intercept), int(n_train), n_test, rmse)],
        LINE_SCHEMA)


SPLIT_CLEANED_SQL = f"""
SELECT *, {CANONICAL_BUCKET_SQL.format(key='sale_id')} AS bucket
FROM house_sales WHERE {CLEAN_FILTER_SQL}
"""

LIVING_AREA_LINEAR_FIT_SQL = f"""
WITH rows AS ({SPLIT_CLEANED_SQL}),
line AS (
  SELECT regr_slope(sale_price, gr_liv_area) AS slope,
         regr_intercept(sale_price, gr_liv_area) AS intercept, count(*) AS n_train
  FROM rows WHERE bucket < 8000
)
SELECT slope, intercept, n_train, count(*) AS n_test,
       sqrt(avg(power(sale_price - intercept - slope * gr_liv_area, 2))) AS rmse
FROM rows, line WHERE bucket >= 8000 GROUP BY slope, intercept, n_train
"""


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the living-area line for every held-out cleaned row."""
    rows = _split_living_area(spark, tables_dir)
    model = fit_living_area_line(rows.where(F.col("bucket") < 8000))
    scored = batch_predict_rows(model, rows.where(F.col("bucket") >= 8000))
    return scored.select(recipe.KEY, recipe.LABEL, recipe.LIVING_AREA, "prediction")


BATCH_PREDICT_SQL = f"""
WITH rows AS ({SPLIT_CLEANED_SQL}),
line AS (
  SELECT regr_slope(sale_price, gr_liv_area) AS slope,
         regr_intercept(sale_price, gr_liv_area) AS intercept
  FROM rows WHERE bucket < 8000
)
SELECT sale_id, sale_price, gr_liv_area, intercept + slope * gr_liv_area AS prediction
FROM rows, line WHERE bucket >= 8000
"""

BASELINE_SCHEMA = T.StructType([
    T.StructField("mean_price", T.DoubleType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()), T.StructField("rmse", T.DoubleType()),
])


def mean_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE of always predicting the training mean price."""
    rows = _split_living_area(spark, tables_dir)
    stats = rows.where(F.col("bucket") < 8000).agg(
        F.avg(recipe.LABEL).alias("m"), F.count(F.lit(1)).alias("n")).collect()[0]
    mean_price = float(stats["m"])
    test = rows.where(F.col("bucket") >= 8000).withColumn("prediction", F.lit(mean_price))
    n_test, rmse = rmse_row(test, recipe.LABEL, "prediction")
    return spark.createDataFrame([(mean_price, int(stats["n"]), n_test, rmse)], BASELINE_SCHEMA)


MEAN_BASELINE_RMSE_SQL = f"""
WITH rows AS ({SPLIT_CLEANED_SQL}),
m AS (SELECT avg(sale_price) AS mean_price, count(*) AS n_train FROM rows WHERE bucket < 8000)
SELECT mean_price, n_train, count(*) AS n_test, sqrt(avg(power(sale_price - mean_price, 2))) AS rmse
FROM rows, m WHERE bucket >= 8000 GROUP BY mean_price, n_train
"""


def derived_areas(sales: DataFrame) -> DataFrame:
    """``TotalSF`` and ``PricePerSF`` of records that skipped cleaning; each null becomes its own column's lower median.

    A missing area is not rebuilt from the parts that are present, and the
    price per area is not computed again from a filled area. A column without
    any value is an error that names it.
    """
    total = sum_of(recipe.TOTAL_SF_TERMS)
    derived = sales.withColumn(recipe.TOTAL_SF, total).withColumn(
        recipe.PRICE_PER_SF, ratio(F.col(recipe.LABEL), F.col(recipe.TOTAL_SF)))
    # Apart, so that whole areas are compared as whole numbers.
    fills = {c: median_fill_values(derived, [c])[c] for c in (recipe.TOTAL_SF, recipe.PRICE_PER_SF)}
    return FillValues.of(fills).transform(derived)


def fill_derived_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor area and price per area of every delivered record, with missing ones filled by their medians."""
    return derived_areas(_sales(spark, tables_dir)).select(recipe.KEY, recipe.ARRIVAL, recipe.TOTAL_SF, recipe.PRICE_PER_SF)


FILL_DERIVED_AREAS_SQL = """
WITH derived AS (
  SELECT sale_id, ingested_at, CAST(gr_liv_area AS BIGINT) + total_bsmt_sf + garage_area AS sf, sale_price / nullif(sf, 0) AS per_sf
  FROM house_sales
)
SELECT sale_id, ingested_at, coalesce(sf, (SELECT quantile_disc(sf, 0.5) FROM derived)) AS TotalSF,
       coalesce(per_sf, (SELECT quantile_disc(per_sf, 0.5) FROM derived)) AS PricePerSF
FROM derived
"""


def vectorize_column(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add ``output``: an array whose single element is ``column`` as a double. A null or NaN fails the job."""
    return ArrayAssembler(inputCols=[column], outputCol=output, handleInvalid="error").transform(df)


def vectorize_living_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The living area of every listing as a one-element feature array."""
    return vectorize_column(_listings(spark, tables_dir), recipe.LIVING_AREA, "GrLivAreaVec").select("listing_id", "GrLivAreaVec")


VECTORIZE_LIVING_AREA_SQL = "SELECT listing_id, [CAST(gr_liv_area AS DOUBLE)] AS GrLivAreaVec FROM listings"
