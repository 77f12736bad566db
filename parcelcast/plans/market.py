"""How prices move over time: an index from repeat sales, and a rolling report by neighborhood."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.functions.columns import month_number
from parcelcast.plans import recipe
from parcelcast.plans.reports import canonical_current_sales, current_sales
from parcelcast.sources.paths import checkpointed

#: Width of a price band.
BAND = 4096
INDEX_SCHEMA = "yr_sold int, pairs bigint, price_index double"


def yearly_levels(links: list[tuple[int, int, int, float]]) -> dict[int, float | None]:
    """The level of every year that best explains the price changes between pairs of years.

    ``links`` holds (earlier year, later year, pairs, sum of logarithmic price
    changes). The earliest year has level 0; a year that no chain of links
    joins to it has none. Years are few, so their equations are solved directly.
    """
    years = sorted({y for link in links for y in link[:2]})
    joined, size = set(years[:1]), 0
    while len(joined) > size:
        size = len(joined)
        joined |= {y for a, b, _, _ in links if a in joined or b in joined for y in (a, b)}
    place = {y: i for i, y in enumerate(sorted(joined))}
    equations, changes = np.zeros((len(place), len(place))), np.zeros(len(place))
    for a, b, pairs, change in links:
        if a != b and a in place:
            i, j = place[a], place[b]
            equations[[i, j], [i, j]] += pairs
            equations[[i, j], [j, i]] -= pairs
            changes[i] -= change
            changes[j] += change
    levels = np.append(0.0, np.linalg.solve(equations[1:, 1:], changes[1:])) if place else []
    return {y: float(levels[place[y]]) if y in place else None for y in years}


def price_index(sales: DataFrame) -> DataFrame:
    """Yearly price index from parcels that sold more than once; the earliest year stands at 100.

    ``sales`` has one row per sale. Only counts and sums for each pair of years reach the driver.
    """
    order = Window.partitionBy("pid").orderBy("yr_sold", "mo_sold", recipe.KEY)
    later = F.lead(F.struct("yr_sold", recipe.LABEL)).over(order)
    pairs = sales.where(F.col(recipe.LABEL) > 0).withColumn("later", later).where(F.col("later").isNotNull())
    links = pairs.groupBy("yr_sold", F.col("later.yr_sold").alias("later_year")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.log(F.col(f"later.{recipe.LABEL}") / F.col(recipe.LABEL))).alias("change"))
    found = [tuple(r) for r in links.collect()]
    rows = [(year, sum(n for _, b, n, _ in found if b == year), None if level is None else 100 * float(np.exp(level)))
            for year, level in yearly_levels(found).items()]
    return sales.sparkSession.createDataFrame(rows, INDEX_SCHEMA)


def repeat_sales_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly price index from all parcels that sold more than once."""
    return price_index(current_sales(spark, tables_dir, ["pid", "yr_sold", "mo_sold", recipe.LABEL]))


def window_medians(sold: DataFrame, last: int, months: int) -> DataFrame:
    """``sales`` and the lower ``median_price`` per neighborhood and window, named by its last ``month``.

    Counts in price bands tell which band holds a window's median. Only the
    sales of that band are then ordered, so that few rows are copied to the
    windows that they fall in.
    """
    place, price = recipe.NEIGHBORHOOD, recipe.LABEL
    counts = sold.where(F.col(price).isNotNull()).groupBy(place, "sold", price).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "band", F.floor(F.col(price) / BAND))
    until = F.sequence("sold", F.least(F.col("sold") + months - 1, F.lit(last).cast("int")))
    bands = counts.groupBy(place, "sold", "band").agg(F.sum("n").alias("n")).select(
        place, "band", "n", F.explode(until).alias("month")).groupBy(place, "month", "band").agg(F.sum("n").alias("n"))
    window = Window.partitionBy(place, "month")
    upto = lambda order: F.sum("n").over(window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    holding = bands.withColumn("sales", F.sum("n").over(window)).withColumn("before", upto("band") - F.col("n")).withColumn(
        "rank", F.ceil(F.col("sales") / 2) - F.col("before")).where("rank between 1 and n").select(place, "band", "month", "sales", "rank")
    near = counts.join(holding, [place, "band"]).where(F.col("month").between(F.col("sold"), F.col("sold") + months - 1))
    prices = near.groupBy(place, "month", "sales", "rank", price).agg(F.sum("n").alias("n")).withColumn("upto", upto(price))
    return prices.where("rank between upto - n + 1 and upto").select(place, "month", "sales", F.col(price).cast("int").alias("median_price"))


def rolling_medians(sales: DataFrame, months: int = 12) -> DataFrame:
    """Sales and lower median price per neighborhood over ``months`` months, for every month, with the change in a year.

    A neighborhood's rows run from its first sale to the latest sale of all.
    """
    place = recipe.NEIGHBORHOOD
    month = month_number(F.col("yr_sold"), F.col("mo_sold"))
    sold = checkpointed(sales.select(place, month.alias("sold"), recipe.LABEL))
    last = sold.agg(F.max("sold")).first()[0]
    calendar = sold.groupBy(place).agg(F.min("sold").alias("first")).select(
        place, F.explode(F.sequence("first", F.lit(last).cast("int"))).alias("month"))
    year = Window.partitionBy(place).orderBy("month")
    rows = calendar.join(window_medians(sold, last, months), [place, "month"], "left").withColumn(
        "earlier", F.lag("median_price", 12).over(year))
    return rows.select(
        place, F.floor(F.col("month") / 12).cast("int").alias("yr_sold"), (F.col("month") % 12 + 1).cast("int").alias("mo_sold"),
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"), "median_price",
        (F.try_divide(F.col("median_price").cast("double"), F.col("earlier").cast("double")) - 1).alias("change"))


def rolling_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price of the past twelve months per neighborhood and month, and its change from a year earlier."""
    return rolling_medians(canonical_current_sales(spark, tables_dir, ["yr_sold", "mo_sold"]))


ROLLING_MARKET_REPORT_SQL = r"""
WITH sold AS (
  SELECT lower(trim(regexp_replace(nfc_normalize(neighborhood), '\s+', ' ', 'g'))) AS neighborhood,
         yr_sold * 12 + mo_sold - 1 AS sold, sale_price
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) AS rn FROM house_sales) AS r WHERE rn = 1
),
calendar AS (
  SELECT neighborhood, unnest(range(min(sold), (SELECT max(sold) FROM sold) + 1)) AS month FROM sold GROUP BY neighborhood
),
report AS (
  SELECT c.neighborhood, c.month, count(s.sale_price) AS sales, quantile_disc(s.sale_price, 0.5) AS median_price
  FROM calendar c LEFT JOIN sold s ON s.neighborhood = c.neighborhood AND c.month - s.sold BETWEEN 0 AND 11 GROUP BY ALL
)
SELECT r.neighborhood, CAST(r.month // 12 AS INT) AS yr_sold, CAST(r.month % 12 + 1 AS INT) AS mo_sold, r.sales, r.median_price,
       r.median_price / nullif(e.median_price, 0) - 1 AS change
FROM report r LEFT JOIN report e ON e.neighborhood = r.neighborhood AND e.month = r.month - 12
"""
