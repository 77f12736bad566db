"""Comparable sales, price index, backtests and models in service, against plain numpy and pandas versions."""

from __future__ import annotations

import itertools
import math
import os
import random
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from parcelcast.operators.shuffled import with_random_partner
from parcelcast.plans import backtest, market, service, training, valuation
from parcelcast.plans.reconcile import reconcile_deliveries
from parcelcast.sources.releases import release, released

PLAIN = ["overall_qual", "gr_liv_area", "garage_cars", "garage_area", "total_bsmt_sf", "year_built", "year_remod_add", "lot_area",
         "fireplaces"]
REQUIRED = ["garage_cars", "garage_area", "total_bsmt_sf"]


@pytest.fixture(scope="module")
def sales(tiny) -> pd.DataFrame:
    return pd.read_parquet(f"{tiny}/house_sales.parquet").sort_values("ingested_at")


def current(sales: pd.DataFrame) -> pd.DataFrame:
    return sales.drop_duplicates("sale_id", keep="last")


def inputs(rows: pd.DataFrame, fit: pd.DataFrame, places: bool = True) -> np.ndarray:
    """Model inputs with medians and vocabularies of ``fit``; sums of other inputs are left out, as they change no prediction."""
    columns = [rows[c].astype(float) for c in PLAIN] + [rows["gr_liv_area"].astype(float) ** 2]
    for name in ("lot_frontage", "full_bath"):
        columns.append(rows[name].fillna(fit[name].dropna().quantile(0.5, interpolation="lower")).astype(float))
    for name in ["neighborhood", "house_style"] if places else ["house_style"]:
        counts = Counter(fit[name].dropna())
        order = {label: i for i, label in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))}
        columns.append(rows[name].map(lambda v: order.get(v, len(order))).astype(float))
    return np.column_stack(columns)


def fit_and_predict(train: np.ndarray, price: np.ndarray, test: np.ndarray) -> np.ndarray:
    mean, scale = train.mean(axis=0), train.std(axis=0)
    scale[scale == 0] = 1
    table = lambda x: np.column_stack([np.ones(len(x)), (x - mean) / scale])
    return table(test) @ np.linalg.lstsq(table(train), price, rcond=1e-10)[0]


def rmse(price: np.ndarray, expected: np.ndarray) -> float:
    return float(np.sqrt(np.mean((price - expected) ** 2)))


def known_at(sales: pd.DataFrame, year: int) -> pd.DataFrame:
    known = sales[(sales["ingested_at"] < pd.Timestamp(f"{year}-01-01", tz=sales["ingested_at"].dt.tz)) & (sales["yr_sold"] < year)]
    return current(known).dropna(subset=REQUIRED)


def side(sales: pd.DataFrame) -> np.ndarray:
    from hashlib import md5

    return np.array([int(md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 10000 for key in sales["sale_id"]])


def test_yearly_backtest_matches_a_fit_for_each_year(spark, tiny, sales):
    found = {r["yr_sold"]: r for r in backtest.yearly_backtest(spark, tiny).collect()}
    newest = current(sales).dropna(subset=REQUIRED)
    expected = set()
    for year in sorted(set(newest["yr_sold"])):
        train, test = known_at(sales, year), newest[newest["yr_sold"] == year]
        if len(train) and len(test):
            expected.add(year)
            guess = fit_and_predict(inputs(train, train), train["sale_price"].to_numpy(float), inputs(test, train))
            row, price = found[year], test["sale_price"].to_numpy(float)
            assert (row["n_train"], row["n_test"]) == (len(train), len(test))
            assert row["rmse"] == pytest.approx(rmse(price, guess), rel=1e-6)
            assert row["mean_error"] == pytest.approx((price - guess).mean(), abs=1e-6 * row["rmse"])
    assert found.keys() == expected


def test_corrected_years_keep_what_was_known(spark):
    """Versions made up for this test: a correction moves a sale into a later year, where it can't train that year's model yet."""
    rows = [(1, "2019-06-01", 2019, 10), (1, "2019-06-01", 2019, 10), (1, "2020-03-01", 2021, 11), (1, "2022-02-01", 2019, 12)]
    frame = spark.createDataFrame(rows, "sale_id long, at string, yr_sold int, sale_price int").withColumn("ingested_at", F.to_timestamp("at"))
    found = {r["sale_price"]: (r["known_from"], r["known_until"], r["is_current"]) for r in backtest.known_versions(frame).collect()}
    assert found == {10: (2020, 2022, False), 11: (2022, 2023, False), 12: (2023, None, True)}


def test_neighborhood_models_match_their_own_fits(spark, tiny, sales):
    clean = sales.dropna(subset=REQUIRED)
    place = clean["neighborhood"].map(lambda v: " ".join(unicodedata.normalize("NFC", v).split()).lower()).to_numpy()
    held_out, price = side(clean) >= 8000, clean["sale_price"].to_numpy(float)
    table, local = inputs(clean, clean), inputs(clean, clean, places=False)
    for_all = fit_and_predict(table[~held_out], price[~held_out], table)
    found = {r["neighborhood"]: r for r in backtest.neighborhood_models(spark, tiny, least_rows=60).collect()}
    assert found.keys() == set(place[held_out])
    for name, row in found.items():
        train, test = (place == name) & ~held_out, (place == name) & held_out
        assert (row["n_train"], row["n_test"]) == (train.sum(), test.sum())
        assert row["global_rmse"] == pytest.approx(rmse(price[test], for_all[test]), rel=1e-6)
        if train.sum() < 60:
            assert row["local_rmse"] is None and not row["use_local"]
        else:
            assert row["local_rmse"] == pytest.approx(rmse(price[test], fit_and_predict(local[train], price[train], local[test])), rel=1e-5)
            assert row["use_local"] == (row["local_rmse"] < row["global_rmse"])
    assert any(r["local_rmse"] for r in found.values())


def test_suspicious_prices_come_from_models_of_the_other_folds(spark, tiny, sales):
    newest = current(sales).dropna(subset=REQUIRED)
    fold, table, price = side(newest) // 2000, inputs(newest, newest), newest["sale_price"].to_numpy(float)
    expected = np.zeros(len(newest))
    for k in range(5):
        expected[fold == k] = fit_and_predict(table[fold != k], price[fold != k], table[fold == k])
    deviation = np.where(expected > 0, np.abs(price - expected) / expected, np.nan)
    limit = 5 * pd.Series(deviation).dropna().quantile(0.5, interpolation="lower")
    found = backtest.flag_suspicious_prices(spark, tiny).toPandas().set_index("sale_id").loc[newest["sale_id"]]
    assert np.allclose(found["expected_price"], expected, rtol=1e-5)
    assert found["suspicious"].tolist() == (~(deviation <= limit)).tolist() and 0 < found["suspicious"].sum() < len(found) / 10


def test_price_index_matches_least_squares_over_all_pairs(spark, tiny, sales):
    newest = current(sales)
    newest = newest[newest["sale_price"] > 0].sort_values(["pid", "yr_sold", "mo_sold", "sale_id"])
    pairs = [(a.yr_sold, b.yr_sold, math.log(b.sale_price / a.sale_price))
             for a, b in itertools.pairwise(newest.itertuples()) if a.pid == b.pid]
    years = sorted({y for a, b, _ in pairs for y in (a, b)})
    table = np.array([[(y == b) - (y == a) for y in years[1:]] for a, b, _ in pairs], float)
    levels = np.append(0, np.linalg.lstsq(table, np.array([c for *_, c in pairs]), rcond=None)[0])
    found = {r["yr_sold"]: (r["pairs"], r["price_index"]) for r in market.repeat_sales_price_index(spark, tiny).collect()}
    assert found == {y: (sum(b == y for _, b, _ in pairs), pytest.approx(100 * math.exp(v), rel=1e-9)) for y, v in zip(years, levels, strict=True)}


def test_years_that_no_pair_links_have_no_index():
    assert market.yearly_levels([]) == {}
    found = market.yearly_levels([(2001, 2001, 3, 0.4), (2003, 2004, 1, 0.1), (2001, 2002, 2, 0.4)])
    assert found == {2001: 0.0, 2002: pytest.approx(0.2), 2003: None, 2004: None}


def test_listing_ranges_cover_their_share_of_held_out_sales(spark, tiny, sales):
    """Errors made up for this test: the margin of a place is the error of rank ceil(0.8 (n + 1)), or that of all places."""
    chance = random.Random(2)
    rows = [(place, chance.choice([chance.random() * 100, 5.0])) for place, n in (("a", 200), ("b", 9), ("c", 4), ("d", 3)) for _ in range(n)]
    own, shared = valuation.price_margins(spark.createDataFrame(rows, "canonical string, error double"))
    rank = lambda values: sorted(values)[-(-4 * (len(values) + 1) // 5) - 1]
    assert {r["canonical"]: r["own_margin"] for r in own.collect()} == {p: rank([e for q, e in rows if q == p]) for p in "abc"}
    assert shared.first()[0] == rank([e for _, e in rows])
    found = valuation.listing_price_ranges(spark, tiny).toPandas()
    complete = pd.read_parquet(f"{tiny}/listings.parquet").dropna(subset=REQUIRED)
    assert sorted(found["listing_id"]) == sorted(complete["listing_id"]) and (found["margin"] > 0).all()


def test_a_better_model_goes_into_service_and_a_failed_run_changes_nothing(spark, tiny, scratch_dir, sales):
    rows = {r["role"]: r for r in service.promote_retrained_model(spark, tiny).collect()}
    judged = {r["yr_sold"]: r for r in backtest.yearly_backtest(spark, tiny).collect()}
    assert rows["challenger"]["rmse"] == pytest.approx(judged[2024]["rmse"], rel=1e-3)
    assert rows["current"]["n_train"] == judged[2023]["n_train"]
    better = rows["challenger"]["rmse"] < rows["current"]["rmse"]
    assert (rows["challenger"]["in_service"], rows["current"]["in_service"]) == (better, not better)

    log = service.service_log(scratch_dir, "prod")
    assert released(spark, log) is None
    release(spark, log, "current")
    one = service.Candidate("x", os.path.join(scratch_dir, "missing"), 1)
    with pytest.raises(Exception):
        service.promote_if_better(spark, one, one, spark.range(1), scratch_dir, "prod")
    assert released(spark, log) == "current" and released(spark, service.service_log(scratch_dir, "dev")) is None


def test_every_listing_has_one_published_estimate(spark, tiny):
    found = service.publish_listing_estimates(spark, tiny).toPandas()
    listings = pd.read_parquet(f"{tiny}/listings.parquet").set_index("listing_id")
    assert sorted(found["listing_id"]) == sorted(listings.index)
    complete = listings[REQUIRED].notna().all(axis=1).loc[found["listing_id"]].to_numpy()
    assert ((found["source"] == "model") == complete).all()
    assert (found["estimate"].isna() == (found["source"] == "none")).all()


def test_random_partners_are_a_permutation(spark):
    frame = spark.range(1000).withColumn("v", F.when(F.col("id") % 7 > 0, F.col("id"))).repartition(5)
    orders = []
    for seed in (1, 2):
        found = with_random_partner(frame, "other", seed).collect()
        assert sorted(r["id"] for r in found) == sorted(r["other"]["id"] for r in found) == list(range(1000))
        assert all(r["other"]["v"] == (r["other"]["id"] if r["other"]["id"] % 7 else None) for r in found)
        orders.append([r["other"]["id"] for r in sorted(found, key=lambda r: r["id"])])
    assert orders[0] != orders[1] and sum(a == b for a, b in enumerate(orders[0])) < 10


def test_a_changed_table_unbalances_its_file(spark, tiny):
    delivered = spark.read.parquet(f"{tiny}/house_sales.parquet")
    newest = delivered.dropDuplicates(["sale_id", "ingested_at"]).join(
        delivered.groupBy("sale_id").agg(F.max("ingested_at").alias("ingested_at")), ["sale_id", "ingested_at"])
    stored = newest.dropna(subset=REQUIRED).select("sale_id", "ingested_at", "source_file").persist()
    unbalanced = lambda table: {r["source_file"] for r in reconcile_deliveries(delivered, table).where("not balanced").collect()}
    one = stored.orderBy("sale_id").first()
    same = (F.col("sale_id") == one["sale_id"])
    assert unbalanced(stored) == set()
    assert unbalanced(stored.where(~same)) == {one["source_file"]}
    assert unbalanced(stored.unionByName(stored.where(same))) == {one["source_file"]}
    moved = stored.withColumn("source_file", F.when(same, "elsewhere.csv").otherwise(F.col("source_file")))
    assert unbalanced(moved) == {one["source_file"], "elsewhere.csv"}


def test_rows_of_one_year_stay_in_many_tasks(spark, tiny):
    rows = training.cleaned_sales(spark, tiny).withColumn("year", F.lit(2020)).repartition(4)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        found = backtest.grouped_features(rows, rows, "year").select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    finally:
        spark.conf.set(setting, before)
    assert len(found) == 4 and sum(r["count"] for r in found) == rows.count()


def test_window_medians_match_sorting(spark):
    # Prices at the borders of bands, one price many times over, a missing one, and months without sales.
    draw = random.Random(5)
    edges = [market.BAND * i + d for i in (0, 1, 2, 40) for d in (-1, 0, 1)]
    rows = [(p, draw.choice([1, 2, 3, 9, 20]), draw.choice([*edges, None, 7, 7, 7, 7])) for p in "ab" for _ in range(300)]
    found = market.window_medians(spark.createDataFrame(rows, "neighborhood string, sold int, sale_price int"), 22, 12)
    wanted = {}
    for place, month in itertools.product("ab", range(1, 23)):
        prices = sorted(y for p, sold, y in rows if p == place and y is not None and 0 <= month - sold < 12)
        if prices:
            wanted[place, month] = (len(prices), prices[(len(prices) - 1) // 2])
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == wanted


def test_comparables_below_and_between_all_areas_read_each_line_once(spark):
    """Sales and listings made up for this test: listings lie below, between and above the areas sold, with ties."""
    draw = random.Random(3)
    sold = [(i, "a", 5, draw.randrange(100, 130, 3), draw.randrange(10, 40), draw.randrange(50, 90)) for i in range(120)]
    asked = [(i, "a", 5, area, month) for i, (area, month) in enumerate(itertools.product((1, 90, 100, 111, 112, 128, 500), (12, 30, 41)))]
    sales = spark.createDataFrame(sold, "sale_id long, canonical string, overall_qual int, gr_liv_area int, month int, sale_price int")
    listings = spark.createDataFrame(asked, "listing_id long, canonical string, overall_qual int, gr_liv_area int, month int")
    result = valuation.comparable_sales(listings, sales)
    # A frame from each row to the end of its group is read anew for every row.
    assert "currentrow$(), unboundedfollowing$()" not in result._jdf.queryExecution().optimizedPlan().toString()
    found = {r["listing_id"]: r["comparables"] for r in result.collect()}
    for key, _, _, area, month in asked:
        near = sorted((abs(s[3] - area), -s[4], s[0]) for s in sold if 1 <= month - s[4] <= 24)
        assert found[key] == [s[2] for s in near[:5]]
