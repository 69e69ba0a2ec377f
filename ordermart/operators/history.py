"""Which name and segment each customer had when, and reports that look back through it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numeric import sum_scaled, unscale


def customer_history(lines: DataFrame) -> DataFrame:
    """One row per customer and period with the same name and segment.

    On each order date the line with the highest row_id that has a value
    decides; without one the value of the customer's previous order date
    stays.  ``lines`` are reduced to order dates first, so a customer with a
    large share of all lines has at most one row a day to put in order.
    """
    dated = lines.filter("customer_id is not null and order_date is not null")
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("row_id"))).alias(c) for c in ("customer_name", "segment")]
    days = dated.groupBy("customer_id", "order_date").agg(*latest)
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    days = days.select("customer_id", "order_date", *[F.last(c, ignorenulls=True).over(by_date).alias(c) for c in ("customer_name", "segment")])
    pair = F.struct("customer_name", "segment")
    starts = days.withColumn("new", ~F.coalesce(pair.eqNullSafe(F.lag(pair).over(by_date)), F.lit(False))).filter("new")
    following = F.lead("order_date").over(by_date)
    return starts.select(
        "customer_id", F.row_number().over(by_date).cast("long").alias("version"), "customer_name", "segment",
        F.col("order_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"),
    )


def revenue_by_segment_then_and_now(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Yearly customers, lines, revenue and profit by the segment at the time of the order and the present one.

    The customer's order dates and periods are put in one order, and each date
    takes the period before it, so no date is compared with every period.
    """
    dated = lines.filter("customer_id is not null and order_date is not null")
    days = dated.groupBy("customer_id", F.col("order_date").alias("day"), "order_year").agg(
        F.count("*").alias("lines"), sum_scaled(F.col("sales"), 2).alias("revenue"), sum_scaled(F.col("profit"), 2).alias("profit"))
    period = history.select("customer_id", F.col("valid_from").alias("day"), F.struct("segment").alias("period"))
    both = days.unionByName(period, allowMissingColumns=True)
    whole = Window.partitionBy("customer_id").orderBy("day", F.col("period").isNull())
    then = F.last("period", ignorenulls=True).over(whole)
    now = F.last("period", ignorenulls=True).over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = both.select("*", then.alias("then"), now.alias("now")).filter("lines is not null")
    return rows.groupBy("order_year", F.col("then.segment").alias("segment_then"), F.col("now.segment").alias("segment_now")).agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("lines").alias("lines"),
        unscale(F.sum("revenue"), 2).alias("revenue"), unscale(F.sum("profit"), 2).alias("profit"))


# DuckDB statement over ``orders_cleaned`` (the distinct lines): the periods of each customer.
CUSTOMER_HISTORY_SQL = """
WITH days AS (
  SELECT customer_id, order_date, arg_max(customer_name, row_id) FILTER (customer_name IS NOT NULL) AS name, arg_max(segment, row_id) FILTER (segment IS NOT NULL) AS seg
  FROM orders_cleaned WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
), filled AS (
  SELECT customer_id, order_date, last_value(name IGNORE NULLS) OVER w AS name, last_value(seg IGNORE NULLS) OVER w AS seg
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
), marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(name) OVER w IS DISTINCT FROM name OR lag(seg) OVER w IS DISTINCT FROM seg AS starts
  FROM filled WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_id, row_number() OVER w AS version, name AS customer_name, seg AS segment, order_date AS valid_from,
  CAST(lead(order_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, lead(order_date) OVER w IS NULL AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
"""

# DuckDB statement over ``orders_cleaned`` and ``customer_history``: every line falls in one period.
REVENUE_BY_SEGMENT_THEN_AND_NOW_SQL = """
SELECT o.order_year, h.segment AS segment_then, n.segment AS segment_now, count(DISTINCT o.customer_id) AS customers, count(*) AS lines,
  sum(CAST(round(o.sales * 100) AS BIGINT)) / 100.0 + 0.0 AS revenue, sum(CAST(round(o.profit * 100) AS BIGINT)) / 100.0 + 0.0 AS profit
FROM orders_cleaned o
JOIN customer_history h ON h.customer_id = o.customer_id AND o.order_date BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')
JOIN customer_history n ON n.customer_id = o.customer_id AND n.is_current
GROUP BY ALL
"""
