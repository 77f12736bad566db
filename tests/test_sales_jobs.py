from tests.sql_check import assert_same_rows


def test_build_features_on_odd_tables(spark, odd):
    from parcelcast.plans import features

    out = features.build_features(spark, odd)
    assert assert_same_rows(out, odd, features.BUILD_FEATURES_SQL) > 0


def test_cleaned_sales_are_the_complete_rows_with_their_age(spark, tiny):
    from parcelcast.plans.cleaning import preprocess_sales

    raw = spark.read.parquet(f"{tiny}/house_sales.parquet").toPandas()
    want = raw.dropna(subset=["garage_cars", "garage_area", "total_bsmt_sf"])
    got = preprocess_sales(spark, tiny).select("sale_id", "ingested_at", "sale_price", "Age").toPandas()
    rows = lambda df, age: sorted(zip(df["sale_id"], df["ingested_at"], df["sale_price"], age))
    assert rows(got, got["Age"]) == rows(want, 2024.0 - want["year_built"])
