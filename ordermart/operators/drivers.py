"""Explain a category's revenue change by price, volume and changes of the range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numeric import sum_scaled, unscale


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Split each category's revenue change from one year to the next into four parts that add up to it.

    A product sold in both years (more units than were returned) changes
    revenue by its price and by its volume; all revenue of other products is
    added or dropped.  ``lines`` are distinct silver lines; undated ones are
    left out.  The report starts in the second year of the data.
    """
    years = (
        lines.filter("order_year is not null").groupBy("category", "product_id", "order_year")
        .agg(F.coalesce(sum_scaled(F.col("sales"), 2), F.lit(0)).alias("cents"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )
    span = years.agg(F.min("order_year").alias("first"), F.max("order_year").alias("last"))
    # Each year counts once for itself and once as the year before the next.
    pairs = years.select("category", "product_id", "order_year", "cents", "units", F.lit(0).alias("old_cents"), F.lit(0).alias("old_units")).union(
        years.select("category", "product_id", F.col("order_year") + 1, F.lit(0), F.lit(0), "cents", "units"))
    products = pairs.groupBy("category", "product_id", "order_year").agg(*[F.sum(c).alias(c) for c in ("cents", "units", "old_cents", "old_units")])
    products = products.filter((F.col("order_year") > span.select("first").scalar()) & (F.col("order_year") <= span.select("last").scalar()))
    continues = (F.col("units") > 0) & (F.col("old_units") > 0)
    # What this year's units would have brought at last year's price.
    at_old_price = F.try_divide(F.col("old_cents").cast("double") * F.col("units"), F.col("old_units"))

    def total(value, where):
        return F.sum(F.when(where, value).otherwise(0))

    return products.groupBy("category", "order_year").agg(
        unscale(F.sum("cents"), 2).alias("revenue"),
        unscale(F.sum("old_cents"), 2).alias("previous_revenue"),
        unscale(total(F.col("cents") - at_old_price, continues), 2).alias("price_effect"),
        unscale(total(at_old_price - F.col("old_cents"), continues), 2).alias("volume_effect"),
        unscale(total(F.col("cents"), ~continues), 2).alias("added"),
        unscale(-total(F.col("old_cents"), ~continues), 2).alias("dropped"),
    )


# DuckDB statement over ``orders_cleaned`` (the distinct lines): last year's products are joined to this year's.
REVENUE_CHANGE_DRIVERS_SQL = """
WITH sold AS (
  SELECT category, product_id, order_year, sum(coalesce(CAST(round(sales * 100) AS BIGINT), 0)) / 100.0 AS revenue, sum(coalesce(quantity, 0)) AS units
  FROM orders_cleaned WHERE order_year IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT coalesce(n.category, o.category) AS category, coalesce(n.order_year, o.order_year + 1) AS order_year,
    coalesce(n.revenue, 0) AS now, coalesce(o.revenue, 0) AS old, n.units AS u, o.units AS v, coalesce(n.units > 0 AND o.units > 0, false) AS continues
  FROM sold n FULL JOIN sold o
    ON n.category IS NOT DISTINCT FROM o.category AND n.product_id IS NOT DISTINCT FROM o.product_id AND n.order_year = o.order_year + 1
)
SELECT category, CAST(order_year AS BIGINT) AS order_year, round(sum(now), 2) AS revenue, round(sum(old), 2) AS previous_revenue,
  coalesce(sum(u * (now / u - old / v)) FILTER (continues), 0) AS price_effect,
  coalesce(sum((u - v) * old / v) FILTER (continues), 0) AS volume_effect,
  round(coalesce(sum(now) FILTER (NOT continues), 0), 2) AS added, round(0 - coalesce(sum(old) FILTER (NOT continues), 0), 2) AS dropped
FROM compared WHERE order_year > (SELECT min(order_year) FROM sold) AND order_year <= (SELECT max(order_year) FROM sold)
GROUP BY ALL
"""
