"""Price estimates that users can follow: comparable sales, and ranges around model estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.functions.columns import month_number, utc_date
from parcelcast.functions.hashing import key_bucket
from parcelcast.operators.labels import label_mapping, with_canonical
from parcelcast.operators.quantiles import lower_quantiles
from parcelcast.plans import recipe
from parcelcast.plans.catalog import read_table
from parcelcast.plans.reports import current_sales
from parcelcast.plans.scoring import clean_listings, score
from parcelcast.plans.tracking import fit_no_leak_pipeline
from parcelcast.plans.training import PREDICTION, cleaned_sales

PLACE = "canonical"


def comparable_sales(listings: DataFrame, sales: DataFrame, count: int = 5, months: int = 24) -> DataFrame:
    """The ``count`` most similar recent sales of every listing, and their mean price.

    ``listings`` has ``listing_id``, ``canonical``, ``overall_qual``,
    ``gr_liv_area`` and ``month``; ``sales`` the same but ``sale_id`` and
    ``sale_price``. Comparable are sales of the same place and quality in the
    ``months`` months before the listing's. The nearest living areas win, then
    later months, then smaller ids. Listings without any have an empty list and no estimate.

    No group of sales meets whole in one task: of one month and living area
    only ``count`` sales can ever be taken, and listings that ask for the same
    place, quality, month and area share one search.
    """
    group = [PLACE, "overall_qual"]
    point = [*group, "month", "gr_liv_area"]
    asked = listings.select(*point).distinct()
    span = asked.agg(F.min("month"), F.max("month")).first()
    first, last = (0, -1) if span[0] is None else (span[0] - months, span[1] - 1)
    oldest = Window.partitionBy(*point).orderBy("sale_id")
    chosen = sales.where(F.col("month").between(first, last)).withColumn("rank", F.row_number().over(oldest)).where(F.col("rank") <= count)
    # A sale counts for each of the months that follow it and in which its group has listings. Those months meet the sales
    # of an area all at once, latest first, so that no sale is copied for every month.
    sold = F.array_sort(F.collect_list(F.struct((-F.col("month")).alias("age"), "sale_id", "sale_price", "gr_liv_area")))
    known = lambda m: F.filter("sold", lambda s: (-s["age"] >= m - months) & (-s["age"] < m))
    offers = F.transform("months", lambda m: F.struct(m.alias("month"), F.slice(known(m), 1, count).alias("sales")))
    by_area = chosen.groupBy(*group, "gr_liv_area").agg(sold.alias("sold")).join(
        asked.groupBy(*group).agg(F.collect_set("month").alias("months")), group).select(
        *group, "gr_liv_area", F.explode(offers).alias("offer")).select(*point[:2], "offer.month", "gr_liv_area", "offer.sales").where(F.size("sales") > 0)
    # The nearest ``count`` sales up to each area and as many above it hold all that can be taken.
    areas = Window.partitionBy(*group, "month").orderBy("gr_liv_area")
    up_to = F.reverse(F.collect_list("sales").over(areas.rowsBetween(1 - count, 0)))
    beyond = F.collect_list("sales").over(areas.rowsBetween(1, count))
    near = F.concat(*[F.slice(F.flatten(side), 1, count) for side in (up_to, beyond)])
    by_area = by_area.withColumn("near", near).drop("sales")
    mixed = by_area.withColumn("is_asked", F.lit(False)).unionByName(
        asked.select(*point, F.lit(None).cast(by_area.schema["near"].dataType).alias("near"), F.lit(True).alias("is_asked")))
    line = Window.partitionBy(*group, "month").orderBy("gr_liv_area", "is_asked")
    below = F.last("near", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Below the smallest area sold, the first sales of all are the nearest. A frame that began at each row would be read anew for each.
    above = F.first("near", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = mixed.withColumn("near", F.coalesce(below, above)).where("is_asked and near is not null")
    ranked = F.transform("near", lambda s: F.struct(
        F.abs(s["gr_liv_area"] - F.col("gr_liv_area")).alias("apart"), s["age"].alias("age"), s["sale_id"].alias("sale_id"),
        s["sale_price"].alias("sale_price")))
    found = found.select(*point, F.slice(F.array_sort(ranked), 1, count).alias("taken"))
    total = F.aggregate("taken.sale_price", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return listings.join(found, point, "left").select(
        "listing_id", F.coalesce("taken.sale_id", F.array().cast("array<bigint>")).alias("comparables"),
        (total / F.size("taken")).alias("estimate"))


def comparable_sales_estimate(spark: SparkSession, tables_dir: str, wanted: Column | None = None) -> DataFrame:
    """The five most comparable sales of the two years before each listing, and their mean price.

    With ``wanted``, a condition on the listings' columns, only for listings that meet it.
    """
    listings = read_table(spark, tables_dir, "listings")
    if wanted is not None:
        listings = listings.where(wanted)
    inputs = [recipe.NEIGHBORHOOD, "overall_qual", "gr_liv_area"]
    sales = current_sales(spark, tables_dir, [*inputs, "yr_sold", "mo_sold", recipe.LABEL])
    # Labels of all versions: the current ones alone would have to be found a second time.
    mapping = label_mapping([listings, read_table(spark, tables_dir, "house_sales")], recipe.NEIGHBORHOOD, PLACE)
    listed = utc_date("listed_at")
    asked = listings.select("listing_id", *inputs, month_number(F.year(listed), F.month(listed)).alias("month"))
    sold = sales.select(recipe.KEY, recipe.LABEL, *inputs, month_number(F.col("yr_sold"), F.col("mo_sold")).alias("month"))
    return comparable_sales(with_canonical(asked, recipe.NEIGHBORHOOD, PLACE, mapping),
                            with_canonical(sold, recipe.NEIGHBORHOOD, PLACE, mapping))


COMPARABLE_SALES_ESTIMATE_SQL = r"""
WITH sold AS (
  SELECT *, lower(trim(regexp_replace(nfc_normalize(neighborhood), '\s+', ' ', 'g'))) AS place, yr_sold * 12 + mo_sold AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) AS rn FROM house_sales) AS r WHERE rn = 1
),
listed AS (
  SELECT *, lower(trim(regexp_replace(nfc_normalize(neighborhood), '\s+', ' ', 'g'))) AS place,
         year(listed_at) * 12 + month(listed_at) AS month FROM listings
),
ranked AS (
  SELECT l.listing_id, s.sale_id, s.sale_price, row_number() OVER (
           PARTITION BY l.listing_id ORDER BY abs(l.gr_liv_area - s.gr_liv_area), s.month DESC, s.sale_id) AS pos
  FROM listed l JOIN sold s ON s.place = l.place AND s.overall_qual = l.overall_qual AND l.month - s.month BETWEEN 1 AND 24
)
SELECT l.listing_id, coalesce(list(r.sale_id ORDER BY r.pos) FILTER (WHERE r.sale_id IS NOT NULL), []) AS comparables,
       avg(r.sale_price) AS estimate
FROM listings l LEFT JOIN (SELECT * FROM ranked WHERE pos <= 5) AS r USING (listing_id) GROUP BY l.listing_id
"""


def price_margins(errors: DataFrame, coverage: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Margins that cover a new error with probability ``coverage``: by place, and one for all places.

    ``errors`` has ``canonical`` and ``error``. Of ``n`` errors the one of rank
    ``ceil(coverage * (n + 1))`` is taken. Places with too few errors for that have no row.
    """
    own = lower_quantiles(errors, ["error"], coverage, by=[PLACE], spare=1).select(PLACE, F.col("value").alias("own_margin"))
    return own, lower_quantiles(errors, ["error"], coverage, spare=1).select(F.col("value").alias("shared_margin"))


def listing_price_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate and margin of every complete listing; the range would have held for 80% of held-out sales around it.

    The margin is null if there are too few held-out sales in all.
    """
    cleaned = cleaned_sales(spark, tables_dir)
    model = fit_no_leak_pipeline(cleaned)
    listings = read_table(spark, tables_dir, "listings")
    mapping = label_mapping([listings, cleaned], recipe.NEIGHBORHOOD, PLACE)
    held_out = model.transform(cleaned.where(key_bucket(recipe.KEY, recipe.SPLIT_SEED) >= 8000)).select(
        recipe.NEIGHBORHOOD, F.abs(F.col(recipe.LABEL) - F.col(PREDICTION)).alias("error"))
    own, shared = price_margins(with_canonical(held_out, recipe.NEIGHBORHOOD, PLACE, mapping))
    scored = with_canonical(score(model, clean_listings(listings)), recipe.NEIGHBORHOOD, PLACE, mapping)
    shared = shared.first()
    margin = F.coalesce("own_margin", F.lit(shared["shared_margin"] if shared else None).cast("double"))
    return scored.join(own, PLACE, "left").select("listing_id", PREDICTION, margin.alias("margin"))
