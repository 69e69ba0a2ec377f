"""Gold dimensions: customers, products and delivery geography.

Each dimension is one grouped aggregate over silver, grouped on the natural
key together with its descriptive attributes, so an id that carries two names
or segments yields two rows (reported by the unique-key checks).  Null is a
group of its own.  Money sums and means are exact fixed-point aggregates, so
results do not depend on partitioning.  Spark plans each as a partial
aggregate before the shuffle; distinct order counts shuffle on
(key, order_id) first, which spreads a hot customer over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numeric import exact_mean, exact_sum

CUSTOMER_KEYS = ["customer_id", "customer_name", "segment"]
PRODUCT_KEYS = ["product_id", "product_name", "category", "sub_category"]
GEOGRAPHY_KEYS = ["city", "state", "region", "country", "postal_code"]


def dim_customers(silver: DataFrame) -> DataFrame:
    """One row per (customer_id, customer_name, segment) with lifetime measures.

    ``loss_making_orders`` counts loss-making lines, not orders, and
    ``customer_lifespan_days`` is last minus first order date.
    """
    return (
        silver.groupBy(*CUSTOMER_KEYS)
        .agg(
            F.count_distinct("order_id").cast("long").alias("total_orders"),
            exact_sum(F.col("sales")).alias("lifetime_sales"),
            exact_sum(F.col("profit")).alias("lifetime_profit"),
            exact_mean(F.col("profit_margin_pct"), 2, 2).alias("avg_profit_margin"),
            F.count_if(F.col("is_loss_making")).cast("long").alias("loss_making_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("customer_lifespan_days", F.datediff("last_order_date", "first_order_date").cast("long"))
    )


def dim_products(silver: DataFrame) -> DataFrame:
    """One row per (product_id, product_name, category, sub_category).

    ``avg_selling_price`` is the mean line revenue and ``times_sold_at_loss``
    counts loss-making lines.
    """
    return silver.groupBy(*PRODUCT_KEYS).agg(
        F.count_distinct("order_id").cast("long").alias("times_ordered"),
        exact_mean(F.col("sales"), 2, 2).alias("avg_selling_price"),
        exact_mean(F.col("discount"), 4, 2).alias("avg_discount_given"),
        exact_mean(F.col("profit_margin_pct"), 2, 2).alias("avg_profit_margin"),
        exact_sum(F.col("profit")).alias("total_profit_generated"),
        F.count_if(F.col("is_loss_making")).cast("long").alias("times_sold_at_loss"),
    )


def dim_geography(silver: DataFrame) -> DataFrame:
    """One row per delivery address group (city, state, region, country, postal_code)."""
    return silver.groupBy(*GEOGRAPHY_KEYS).agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"),
        exact_sum(F.col("sales")).alias("total_sales"),
        exact_sum(F.col("profit")).alias("total_profit"),
        exact_mean(F.col("profit_margin_pct"), 2, 2).alias("avg_profit_margin"),
    )


def _duck_sum(col: str, places: int = 2) -> str:
    return f"(sum(CAST(round({col} * {10**places}) AS BIGINT)) / {10**places}.0 + 0.0)"


def _duck_mean(col: str, places_in: int, places_out: int) -> str:
    return (
        f"(round(sum(CAST(round({col} * {10**places_in}) AS BIGINT)) * {10**places_out}.0 "
        f"/ (count({col}) * {10**places_in}.0)) / {10**places_out}.0 + 0.0)"
    )


# DuckDB statements over the view ``orders_cleaned``; used to test the dimensions.
DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, segment,
  count(DISTINCT order_id) AS total_orders,
  {_duck_sum('sales')} AS lifetime_sales,
  {_duck_sum('profit')} AS lifetime_profit,
  {_duck_mean('profit_margin_pct', 2, 2)} AS avg_profit_margin,
  CAST(count_if(is_loss_making) AS BIGINT) AS loss_making_orders,
  min(order_date) AS first_order_date,
  max(order_date) AS last_order_date,
  CAST(date_diff('day', min(order_date), max(order_date)) AS BIGINT) AS customer_lifespan_days
FROM orders_cleaned
GROUP BY customer_id, customer_name, segment
"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, sub_category,
  count(DISTINCT order_id) AS times_ordered,
  {_duck_mean('sales', 2, 2)} AS avg_selling_price,
  {_duck_mean('discount', 4, 2)} AS avg_discount_given,
  {_duck_mean('profit_margin_pct', 2, 2)} AS avg_profit_margin,
  {_duck_sum('profit')} AS total_profit_generated,
  CAST(count_if(is_loss_making) AS BIGINT) AS times_sold_at_loss
FROM orders_cleaned
GROUP BY product_id, product_name, category, sub_category
"""

DIM_GEOGRAPHY_SQL = f"""
SELECT city, state, region, country, postal_code,
  count(DISTINCT order_id) AS total_orders,
  count(DISTINCT customer_id) AS unique_customers,
  {_duck_sum('sales')} AS total_sales,
  {_duck_sum('profit')} AS total_profit,
  {_duck_mean('profit_margin_pct', 2, 2)} AS avg_profit_margin
FROM orders_cleaned
GROUP BY city, state, region, country, postal_code
"""
