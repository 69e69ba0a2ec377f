"""Day-by-day reports per region: orders in transit and unusual revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numeric import sum_scaled, unscale

WEEKS = 4
UNUSUAL_SCORE = 6.0


def _every_day(first: str, last: str) -> Column:
    return F.explode(F.sequence(F.col(first), F.col(last))).alias("day")


def _joined(days: DataFrame, values: DataFrame) -> DataFrame:
    """Left join on region and day, null regions equal."""
    values = values.withColumnsRenamed({"region": "_region", "day": "_day"})
    return days.join(values, F.col("region").eqNullSafe(F.col("_region")) & (F.col("day") == F.col("_day")), "left").drop("_region", "_day")


def orders_awaiting_shipment(lines: DataFrame) -> DataFrame:
    """Orders placed but not shipped at the end of each day, per region.

    An order adds itself on the day it is placed and takes itself off on the
    day it ships; running sums over a region's days give the rest, so no order
    is repeated for each day it waits.  The oldest one comes from the latest
    shipping day of all orders placed on the same day.
    """
    dated = lines.filter("order_date is not null and ship_date is not null")
    orders = dated.groupBy("region", "order_id").agg(F.min("order_date").alias("placed"), F.max("ship_date").alias("shipped"), F.coalesce(sum_scaled(F.col("sales"), 2), F.lit(0)).alias("cents"))
    orders = orders.filter("placed < shipped")
    by_placed = orders.groupBy("region", "placed", "shipped").agg(F.count("*").alias("n"), F.sum("cents").alias("cents"))
    on = by_placed.select("region", F.col("placed").alias("day"), "n", "cents")
    off = by_placed.select("region", F.col("shipped").alias("day"), -F.col("n"), -F.col("cents"))
    moves = on.union(off).groupBy("region", "day").agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"))
    spans = by_placed.groupBy("region").agg(F.min("placed").alias("first"), F.date_sub(F.max("shipped"), 1).alias("last"))
    so_far = Window.partitionBy("region").orderBy("day")
    days = _joined(spans.select("region", _every_day("first", "last")), moves)
    days = days.select("region", "day", F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("orders"), F.sum(F.coalesce("cents", F.lit(0))).over(so_far).alias("cents"))
    waits = by_placed.groupBy("region", "placed").agg(F.date_sub(F.max("shipped"), 1).alias("last"))
    oldest = waits.select("region", "placed", _every_day("placed", "last")).groupBy("region", "day").agg(F.min("placed").alias("oldest"))
    return _joined(days, oldest).select("region", "day", "orders", unscale(F.col("cents"), 2).alias("waiting_sales"), F.datediff("day", "oldest").cast("long").alias("oldest_wait_days"))


def median(values: Column) -> Column:
    """Median of the non-null elements of an array; null when there are none."""
    known = F.array_sort(F.filter(values, lambda v: v.isNotNull()))
    n = F.size(known)
    return (F.get(known, F.floor((n - 1) / 2).cast("int")) + F.get(known, F.floor(n / 2).cast("int"))) / 2


def unusual_revenue_days(lines: DataFrame, limit: float = UNUSUAL_SCORE) -> DataFrame:
    """Each region's daily revenue, what the same weekday brings in the weeks around it, and whether it broke from that.

    Deviations are measured by their median in the region, which a few
    extraordinary days don't move.
    """
    dated = lines.filter("order_date is not null")
    revenue = dated.groupBy("region", F.col("order_date").alias("day")).agg(sum_scaled(F.col("sales"), 2).alias("cents"))
    spans = revenue.groupBy("region").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = _joined(spans.select("region", _every_day("first", "last")), revenue).withColumn("revenue", unscale(F.coalesce("cents", F.lit(0)), 2))
    # Every day has a row, so whole weeks are a fixed number of rows apart.
    by_day = Window.partitionBy("region").orderBy("day")
    around = [f("revenue", 7 * k).over(by_day) for k in range(1, WEEKS + 1) for f in (F.lag, F.lead)]
    days = days.select("region", "day", "revenue", F.array(*around).alias("around")).withColumn("expected", median(F.col("around")))
    residual = F.col("revenue") - F.col("expected")
    spread = F.percentile(F.abs(residual), F.lit(0.5)).over(Window.partitionBy("region"))
    score = F.when(spread != 0, residual / F.nullif(spread, F.lit(0.0)))
    days = days.withColumn("exact", score)
    return days.select("region", "day", "revenue", "expected", F.round("exact", 2).alias("score"), F.coalesce(F.abs("exact") > limit, F.lit(False)).alias("unusual"))


# DuckDB statements over ``orders_cleaned`` (the distinct lines): every waiting order is compared with every day.
ORDERS_AWAITING_SHIPMENT_SQL = """
WITH orders AS (
  SELECT region, order_id, min(order_date) AS placed, max(ship_date) AS shipped, sum(CAST(round(coalesce(sales, 0) * 100) AS BIGINT)) AS cents
  FROM orders_cleaned WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL HAVING placed < shipped
), days AS (
  SELECT region, CAST(unnest(generate_series(min(placed), max(shipped) - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM orders GROUP BY region
)
SELECT d.region, d.day, count(o.order_id) AS orders, coalesce(sum(o.cents), 0) / 100.0 + 0.0 AS waiting_sales, date_diff('day', min(o.placed), d.day) AS oldest_wait_days
FROM days d LEFT JOIN orders o ON o.region IS NOT DISTINCT FROM d.region AND d.day >= o.placed AND d.day < o.shipped
GROUP BY d.region, d.day
"""

UNUSUAL_REVENUE_DAYS_SQL = f"""
WITH days AS (
  SELECT region, CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM orders_cleaned WHERE order_date IS NOT NULL GROUP BY region
), daily AS (
  SELECT d.region, d.day, coalesce(sum(CAST(round(o.sales * 100) AS BIGINT)), 0) / 100.0 + 0.0 AS revenue
  FROM days d LEFT JOIN orders_cleaned o ON o.region IS NOT DISTINCT FROM d.region AND o.order_date = d.day GROUP BY ALL
), levels AS (
  SELECT a.region, a.day, a.revenue, median(b.revenue) AS expected
  FROM daily a LEFT JOIN daily b ON a.region IS NOT DISTINCT FROM b.region AND a.day <> b.day
    AND abs(date_diff('day', a.day, b.day)) <= {7 * WEEKS} AND date_diff('day', a.day, b.day) % 7 = 0
  GROUP BY ALL
), spreads AS (SELECT region, median(abs(revenue - expected)) AS spread FROM levels GROUP BY region)
SELECT l.region, l.day, revenue, expected, round((revenue - expected) / nullif(spread, 0), 2) AS score,
  coalesce(abs((revenue - expected) / nullif(spread, 0)) > {UNUSUAL_SCORE}, false) AS unusual
FROM levels l JOIN spreads s ON l.region IS NOT DISTINCT FROM s.region
"""
