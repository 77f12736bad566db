"""Hand-worked inputs for the semantics that are easy to get wrong."""

import math

import pytest
from pyspark.sql import types as T

from parcelcast.functions.columns import (
    age_at_date,
    normalize_column_names,
    parse_process_date,
    require_non_null,
    sum_feature,
)
from parcelcast.operators.quantiles import lower_medians, median_fill_values
from parcelcast.operators.stages import ArrayAssembler, FillValues
from parcelcast.operators.vocabulary import category_index, category_vocabulary, vocabulary_lists
from parcelcast.plans.cleaning import clean_sales
from parcelcast.plans.features import fit_feature_pipeline, fitted_statistics
from parcelcast.sources.specs import read_sources

HOUSES = T.StructType([
    T.StructField(n, t) for n, t in [
        ("sale_id", T.LongType()), ("year_built", T.IntegerType()),
        ("gr_liv_area", T.IntegerType()), ("total_bsmt_sf", T.IntegerType()),
        ("garage_area", T.IntegerType()), ("garage_cars", T.IntegerType()),
        ("overall_qual", T.IntegerType()), ("lot_frontage", T.IntegerType()),
        ("neighborhood", T.StringType()), ("sale_price", T.IntegerType()),
    ]
])

# Eight houses made up for this test: a zero divisor, a house built after the
# process year, tied labels, an even-count median, and three rows the cleaning
# filter drops.
HOUSE_ROWS = [
    (1, 2000, 1000, 500, 500, 2, 5, 60, "B", 200000),
    (2, 1990, 1500, 700, 300, 1, 7, 80, "A", 300000),
    (3, 2025, 800, 0, 200, 1, 4, None, "C", 90000),
    (4, 1950, 0, 0, 0, 0, 1, 70, "C", 50000),
    (5, 1975, 2000, 600, 400, 2, 8, 100, "D", 330000),
    (6, 1980, 900, 100, 100, None, 5, 500, "A", 100000),
    (7, 1980, 900, 100, None, 1, 5, 500, "A", 100000),
    (8, 1980, 900, None, 100, 1, 5, 500, "A", 100000),
]

EXPECTED = {
    1: (24.0, 2000, 100.0, 1005, 60, 2.0),
    2: (34.0, 2500, 120.0, 1507, 80, 1.0),
    3: (-1.0, 1000, 90.0, 804, 70, 0.0),
    4: (74.0, 0, 100.0, 1, 70, 0.0),
    5: (49.0, 3000, 110.0, 2008, 100, 3.0),
}


def test_hand_worked_features(spark):
    raw = spark.createDataFrame(HOUSE_ROWS, HOUSES)
    cleaned = clean_sales(raw, "2024-09-15")
    feats = ["TotalSF", "PricePerSF", "Qual_LivArea", "lot_frontage", "Neighborhood_Index", "Age"]
    model = fit_feature_pipeline(cleaned, feats, vector=False)
    out = {r["sale_id"]: r for r in model.transform(cleaned).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    for rid, (age, total, ppsf, qual, frontage, nb) in EXPECTED.items():
        r = out[rid]
        assert (r["Age"], r["TotalSF"], r["PricePerSF"], r["Qual_LivArea"], r["lot_frontage"],
                r["Neighborhood_Index"]) == (age, total, ppsf, qual, frontage, nb)
        assert r["features"] == [float(total), ppsf, float(qual), float(frontage), nb, age]
    types = dict(model.transform(cleaned).dtypes)
    assert types["TotalSF"] == "bigint" and types["lot_frontage"] == "int"
    stats = fitted_statistics(model)
    assert stats["medians"] == {"lot_frontage": 70, "PricePerSF": 100.0}
    assert stats["vocabularies"] == {"neighborhood": ["C", "A", "B", "D"]}


def test_process_date_must_be_well_formed():
    assert parse_process_date("2024-09-15").year == 2024
    for bad in ("2024-9-15", "15/09/2024", "2024-13-01", "", "2024-09-15T00:00"):
        with pytest.raises(ValueError):
            parse_process_date(bad)


def test_age_is_negative_after_process_year_and_null_for_null(spark):
    df = spark.createDataFrame([(2025,), (None,), (1990,)], "year_built int")
    got = [r["Age"] for r in age_at_date(df, "year_built", "2024-01-01").collect()]
    assert got == [-1.0, None, 34.0]


def test_column_names_lose_spaces_keep_order_and_refuse_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Lot Shape/Kind` int, `a.b c` int, `Year Built` int")
    assert normalize_column_names(df).columns == ["LotShape/Kind", "a.bc", "YearBuilt"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, AB int")
    with pytest.raises(ValueError, match="collide"):
        normalize_column_names(clash)


def test_require_non_null_keeps_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    kept = [r["x"] for r in require_non_null(df, ["x"]).collect()]
    assert len(kept) == 2 and 1.0 in kept and any(math.isnan(v) for v in kept)
    assert require_non_null(df, []).count() == 3


def test_sums_are_64_bit(spark):
    df = spark.createDataFrame([(2147483647, 1)], "a int, b int")
    row = sum_feature(df, ["a", "b"], "s").collect()[0]
    assert row["s"] == 2147483648


def test_lower_median_cases(spark):
    ints = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    assert median_fill_values(ints, ["x"]) == {"x": 2.0}
    large = spark.createDataFrame([(2**53 + 1,), (None,), (1,), (2**53 + 1,)], "x bigint")
    assert median_fill_values(large, ["x"]) == {"x": 2**53 + 1}
    nans = spark.createDataFrame([(v,) for v in (1.0, 2.0, float("nan"), float("nan"),
                                                 float("nan"), None)], "x double")
    assert median_fill_values(nans, ["x"]) == {"x": 1.0}
    empty = spark.createDataFrame([(None,), (None,)], "x int")
    with pytest.raises(ValueError, match="x"):
        median_fill_values(empty, ["x"])


def test_fill_values_keep_types_and_fill_nan(spark):
    df = spark.createDataFrame([(None, None), (3, float("nan")), (4, 1.5)], "a int, b double")
    out = FillValues.of({"a": 7, "b": 2.5}).transform(df)
    assert dict(out.dtypes) == {"a": "int", "b": "double"}
    assert [(r["a"], r["b"]) for r in out.collect()] == [(7, 2.5), (3, 2.5), (4, 1.5)]


def test_max_fill_uses_the_largest_index(spark):
    from parcelcast.plans.transforms import fill_with_max

    df = spark.createDataFrame([(0.0,), (0.0,), (2.0,), (None,)], "i double")
    assert [r["i"] for r in fill_with_max(df, ["i"]).collect()] == [0.0, 0.0, 2.0, 2.0]


def test_vocabulary_order_and_index_policies(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("B",)], "s string")
    vocab = vocabulary_lists(df, ["s"])
    assert vocab == {"s": ["c", "B", "a", "b"]}
    rows = category_vocabulary(df, ["s"]).orderBy("position").collect()
    assert [(r["label"], r["rows"], r["position"]) for r in rows] == [
        ("c", 2, 0), ("B", 1, 1), ("a", 1, 2), ("b", 1, 3)]
    new = spark.createDataFrame([("zz",), (None,), ("a",)], "s string")
    kept = category_index(new, vocab, {"s": "s_idx"}, "keep")
    assert [r["s_idx"] for r in kept.collect()] == [4.0, 4.0, 2.0]
    assert category_index(new, vocab, {"s": "s_idx"}, "skip").count() == 1
    with pytest.raises(Exception):
        category_index(new, vocab, {"s": "s_idx"}, "error").collect()


def test_index_sizes_are_per_column(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "p string, q string")
    vocab = vocabulary_lists(df, ["p", "q"])
    new = spark.createDataFrame([("zz", "zz")], "p string, q string")
    row = category_index(new, vocab, {"p": "pi", "q": "qi"}, "keep").collect()[0]
    assert (row["pi"], row["qi"]) == (3.0, 2.0)


def test_assembler_policies(spark):
    df = spark.createDataFrame(
        [(1, 2.0, [3.0, 4.0]), (None, 1.0, [1.0, 1.0]), (1, float("nan"), [1.0, 1.0])],
        "a int, b double, c array<double>")
    make = lambda policy: ArrayAssembler(inputCols=["a", "c", "b"], outputCol="f",
                                         handleInvalid=policy)
    assert [r["f"] for r in make("skip").transform(df).collect()] == [[1.0, 3.0, 4.0, 2.0]]
    kept = [r["f"] for r in make("keep").transform(df).collect()]
    assert math.isnan(kept[1][0]) and math.isnan(kept[2][3])
    with pytest.raises(Exception):
        make("error").transform(df).collect()


def test_unknown_source_kind_is_refused_before_reading(spark, scratch_dir):
    with pytest.raises(ValueError, match="kind"):
        read_sources(spark, scratch_dir, "dev", [{"kind": "table", "name": "t", "path": "p"}])
    with pytest.raises(ValueError, match="two source specs"):
        read_sources(spark, scratch_dir, "dev", [{"name": "t", "path": "p"},
                                                 {"name": "t", "path": "q"}])


def test_grouped_median_with_null_group(spark):
    df = spark.createDataFrame([(None, 5), (None, 1), ("a", 3), ("a", 4)], "g string, v int")
    got = {r["g"]: r["value"] for r in lower_medians(df, ["v"], by=["g"]).collect()}
    assert got == {None: 1.0, "a": 3.0}


def test_sums_keep_fractions_and_largest_dates_fill_gaps(spark):
    import datetime

    from parcelcast.functions.columns import interaction_feature, sum_feature
    from parcelcast.plans.transforms import fill_with_max

    df = spark.createDataFrame([(2.5, 1)], "a double, b int")
    assert sum_feature(df, ["a", "b"], "s").first()["s"] == 3.5
    assert interaction_feature(df, "a", "a", "s").first()["s"] == 5.0
    day = datetime.date(2024, 3, 1)
    dates = spark.createDataFrame([(day,), (None,)], "d date")
    assert [r["d"] for r in fill_with_max(dates, ["d"]).collect()] == [day, day]
