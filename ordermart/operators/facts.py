"""Gold facts: the order-line fact table and the profitability aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numeric import exact_mean, exact_sum, exact_sum_rounded, scaled, unscale

FACT_SALES_COLUMNS = [
    "order_id", "row_id", "customer_id", "product_id", "order_date", "ship_date", "order_year",
    "order_month", "order_year_month", "ship_mode", "days_to_ship", "shipping_speed",
    "customer_name", "segment", "customer_total_orders", "product_name", "category",
    "sub_category", "city", "state", "region", "country", "postal_code", "quantity", "sales",
    "discount", "discounted_sales", "profit", "profit_margin_pct", "is_loss_making",
]

PROFITABILITY_KEYS = ["order_year", "order_year_month", "region", "category", "sub_category", "segment", "shipping_speed"]
# Order of groups inside a region for the running revenue.
RUNNING_ORDER = ["order_year_month", "category", "sub_category", "segment", "shipping_speed"]


def fact_sales(silver: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver lines left-joined to the customer and product dimensions by id.

    Adds ``customer_total_orders``.  The product join adds no column but, like
    the customer join, repeats a line once per dimension row sharing its id,
    so a conflicting id multiplies fact rows exactly as the published
    dimensions imply.  Both dimensions grow with the data, so no broadcast is
    forced: adaptive execution broadcasts a side only once its measured size
    is under the threshold, and splits skewed partitions otherwise.
    """
    cust = customers.select("customer_id", F.col("total_orders").alias("customer_total_orders"))
    prod = products.select("product_id")
    joined = silver.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    return joined.select(*FACT_SALES_COLUMNS)


def _by_order(silver: DataFrame, key: str, found: DataFrame, name: str) -> DataFrame:
    """For each order a map ``name`` from the values of ``key`` on its lines to what ``found`` (key, value) has for them."""
    keys = silver.select("order_id", key).filter(F.col(key).isNotNull()).distinct()
    return keys.join(found, key).groupBy("order_id").agg(F.map_from_entries(F.collect_list(F.struct(key, "value"))).alias(name))


def stored_fact_sales(silver: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The rows of :func:`fact_sales` for a stored silver table, whose lines all have an order_id.

    The table is read once for each dimension.  Only ids move to the
    dimensions; what they find there is gathered for each order, which has few
    lines.  Whole lines move to their order at most, and not at all if the
    table is bucketed by order.
    """
    totals = customers.filter("customer_id is not null").groupBy("customer_id").agg(
        F.collect_list(F.struct(F.col("total_orders").alias("customer_total_orders"))).alias("value"))
    repeats = products.filter("product_id is not null").groupBy("product_id").agg(F.count("*").cast("int").alias("value")).filter("value > 1")
    joined = silver.join(_by_order(silver, "customer_id", totals, "_totals"), "order_id", "left")
    joined = joined.join(_by_order(silver, "product_id", repeats, "_repeats"), "order_id", "left")
    times = F.coalesce(F.try_element_at("_repeats", "product_id"), F.lit(1))
    lines = joined.withColumn("_time", F.explode(F.array_repeat(F.lit(True), times)))
    return lines.select("*", F.inline_outer(F.try_element_at("_totals", "customer_id"))).select(*FACT_SALES_COLUMNS)


def fact_profitability(sales: DataFrame) -> DataFrame:
    """Dashboard aggregate by year, month, region, category, sub-category, segment and speed."""
    return with_running_revenue(profitability_groups(sales))


def profitability_groups(sales: DataFrame) -> DataFrame:
    """The measures of each group, without the running revenue."""
    return sales.groupBy(*PROFITABILITY_KEYS).agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        exact_sum(F.col("sales")).alias("total_revenue"),
        exact_sum(F.col("discounted_sales")).alias("total_discounted_revenue"),
        exact_sum(F.col("profit")).alias("total_profit"),
        exact_mean(F.col("profit_margin_pct"), 2, 2).alias("avg_profit_margin"),
        exact_sum_rounded(F.col("discount"), 4, 2).alias("total_discount_given"),
        exact_mean(F.col("days_to_ship"), 0, 1).alias("avg_days_to_ship"),
        F.count_if(F.col("is_loss_making")).cast("long").alias("loss_making_orders"),
    )


def with_running_revenue(groups: DataFrame) -> DataFrame:
    """Add ``running_revenue_by_region`` to finished groups.

    It accumulates revenue within a region over groups ordered by month, then
    category, sub-category, segment and shipping speed (ascending, nulls
    first) and never resets.  The number of groups follows the months and
    categories and not the order lines.
    """
    so_far = Window.partitionBy("region").orderBy(*[F.col(c).asc_nulls_first() for c in RUNNING_ORDER]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = F.sum(F.coalesce(scaled(F.col("total_revenue"), 2), F.lit(0))).over(so_far)
    return groups.select(
        *PROFITABILITY_KEYS,
        "total_orders",
        "total_units_sold",
        "total_revenue",
        "total_discounted_revenue",
        "total_profit",
        "avg_profit_margin",
        "total_discount_given",
        "avg_days_to_ship",
        "loss_making_orders",
        unscale(running, 2).alias("running_revenue_by_region"),
    )


# DuckDB statements used to test the facts.  FACT_SALES_SQL reads the views
# ``orders_cleaned``, ``dim_customers`` and ``dim_products``;
# FACT_PROFITABILITY_SQL reads ``fact_sales``.
FACT_SALES_SQL = """
SELECT s.order_id, s.row_id, s.customer_id, s.product_id, s.order_date, s.ship_date, s.order_year,
  s.order_month, s.order_year_month, s.ship_mode, s.days_to_ship, s.shipping_speed,
  s.customer_name, s.segment, c.total_orders AS customer_total_orders, s.product_name, s.category,
  s.sub_category, s.city, s.state, s.region, s.country, s.postal_code, s.quantity, s.sales,
  s.discount, s.discounted_sales, s.profit, s.profit_margin_pct, s.is_loss_making
FROM orders_cleaned s
LEFT JOIN (SELECT customer_id, total_orders FROM dim_customers) c ON s.customer_id = c.customer_id
LEFT JOIN (SELECT product_id FROM dim_products) p ON s.product_id = p.product_id
"""

FACT_PROFITABILITY_SQL = """
SELECT order_year, order_year_month, region, category, sub_category, segment, shipping_speed,
  total_orders, total_units_sold, rev_cents / 100.0 + 0.0 AS total_revenue, total_discounted_revenue,
  total_profit, avg_profit_margin, total_discount_given, avg_days_to_ship, loss_making_orders,
  sum(coalesce(rev_cents, 0)) OVER (
    PARTITION BY region
    ORDER BY order_year_month ASC NULLS FIRST, category ASC NULLS FIRST, sub_category ASC NULLS FIRST,
             segment ASC NULLS FIRST, shipping_speed ASC NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100.0 + 0.0 AS running_revenue_by_region
FROM (
  SELECT order_year, order_year_month, region, category, sub_category, segment, shipping_speed,
    count(DISTINCT order_id) AS total_orders,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    sum(CAST(round(sales * 100) AS BIGINT)) AS rev_cents,
    sum(CAST(round(discounted_sales * 100) AS BIGINT)) / 100.0 + 0.0 AS total_discounted_revenue,
    sum(CAST(round(profit * 100) AS BIGINT)) / 100.0 + 0.0 AS total_profit,
    round(sum(CAST(round(profit_margin_pct * 100) AS BIGINT)) * 100.0 / (count(profit_margin_pct) * 100.0)) / 100.0 + 0.0 AS avg_profit_margin,
    round(sum(CAST(round(discount * 10000) AS BIGINT)) / 100.0) / 100.0 + 0.0 AS total_discount_given,
    round(sum(days_to_ship) * 10.0 / count(days_to_ship)) / 10.0 + 0.0 AS avg_days_to_ship,
    CAST(count_if(is_loss_making) AS BIGINT) AS loss_making_orders
  FROM fact_sales
  GROUP BY order_year, order_year_month, region, category, sub_category, segment, shipping_speed
) g
"""
