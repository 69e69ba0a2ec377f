"""Revenue and margin reports over silver.

Every report is one or two grouped aggregates (partial aggregation before the
shuffle) with small windows over already-aggregated rows.  Sums of money use
exact fixed-point arithmetic; "to n places" always means halves away from
zero.  Null keys are groups of their own unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_index
from ordermart.functions.derive import FAST, SAME_DAY, SLOW, STANDARD
from ordermart.functions.numeric import exact_mean, exact_sum, round_half_away, round_ratio, scaled, sum_scaled, unscale
from ordermart.operators import sql_fragments as q


def _cents(col: str = "sales"):
    return sum_scaled(F.col(col), 2)


def monthly_region_revenue(silver: DataFrame) -> DataFrame:
    """Monthly lines, orders, revenue and profit per region, with year-to-date revenue.

    The running revenue resets each order year; lines without an order date
    are left out.
    """
    monthly = (
        silver.filter(F.col("order_date").isNotNull())
        .groupBy("region", "order_year_month", "order_year")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count_distinct("order_id").cast("long").alias("orders"),
            _cents().alias("_rev"),
            exact_sum(F.col("profit")).alias("profit"),
        )
    )
    ytd = Window.partitionBy("region", "order_year").orderBy("order_year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "region", "order_year_month", "order_year", "lines", "orders",
        unscale(F.col("_rev"), 2).alias("revenue"), "profit",
        unscale(F.sum("_rev").over(ytd), 2).alias("ytd_revenue"),
    )


def category_rollup(silver: DataFrame) -> DataFrame:
    """Lines, revenue, profit and loss lines by sub-category, category subtotal and grand total.

    ``level`` is 2 for (category, sub_category), 1 for a category subtotal and
    0 for the grand total, which tells a rolled-up null from a real one.
    Lines are added up once, and only the finest groups are rolled up.
    """
    finest = silver.groupBy("category", "sub_category").agg(
        F.count("*").alias("lines"), _cents().alias("_rev"), _cents("profit").alias("_profit"), F.count_if("is_loss_making").alias("loss_lines")
    )
    rolled = finest.rollup("category", "sub_category").agg(
        F.grouping_id().alias("_gid"),
        F.sum("lines").alias("lines"),
        unscale(F.sum("_rev"), 2).alias("revenue"),
        unscale(F.sum("_profit"), 2).alias("profit"),
        F.sum("loss_lines").alias("loss_lines"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("long")
    return rolled.select(level.alias("level"), "category", "sub_category", "lines", "revenue", "profit", "loss_lines")


def yoy_category_growth(silver: DataFrame) -> DataFrame:
    """Yearly revenue per category, the previous year's revenue and the growth percentage."""
    yearly = (
        silver.filter(F.col("order_year").isNotNull())
        .groupBy("category", "order_year")
        .agg(exact_sum(F.col("sales")).alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("revenue").over(w))
    with_prev = yearly.withColumn("prev_revenue", prev)
    growth = F.when(F.col("prev_revenue") != 0, round_half_away((F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue") * 100, 2))
    return with_prev.select("category", "order_year", "revenue", "prev_revenue", growth.alias("growth_pct"))


def discount_band(discount):
    """``none`` at 0, ``low`` up to 0.2, ``mid`` up to 0.4, ``high`` above, ``unknown`` when null."""
    return (
        F.when(discount.isNull(), "unknown")
        .when(discount == 0, "none")
        .when(discount <= 0.2, "low")
        .when(discount <= 0.4, "mid")
        .otherwise("high")
    )


def discount_band_margin(silver: DataFrame) -> DataFrame:
    """Revenue, profit, loss share and mean margin per category and discount band."""
    out = silver.groupBy("category", discount_band(F.col("discount")).alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        exact_sum(F.col("sales")).alias("revenue"),
        exact_sum(F.col("profit")).alias("profit"),
        F.count_if(F.col("is_loss_making")).cast("long").alias("loss_lines"),
        exact_mean(F.col("profit_margin_pct"), 2, 2).alias("avg_margin"),
    )
    return out.select("category", "band", "lines", "revenue", "profit", "loss_lines",
                      round_ratio(F.col("loss_lines"), F.col("lines"), 4).alias("loss_share"), "avg_margin")


def ship_mode_performance(silver: DataFrame) -> DataFrame:
    """Lines, orders, mean days to ship and lines per shipping-speed bucket, per ship mode."""
    speed = F.col("shipping_speed")
    return silver.groupBy("ship_mode").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        exact_mean(F.col("days_to_ship"), 0, 2).alias("avg_days_to_ship"),
        F.count_if(speed == SAME_DAY).cast("long").alias("same_day"),
        F.count_if(speed == FAST).cast("long").alias("fast"),
        F.count_if(speed == STANDARD).cast("long").alias("standard"),
        F.count_if(speed == SLOW).cast("long").alias("slow"),
    )


def _label_of_month_index(idx):
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def region_revenue_moving_average(silver: DataFrame) -> DataFrame:
    """Monthly revenue per region over every calendar month of its range, with a 3-month trailing mean.

    Empty months count as zero.  The calendar comes from each region's first
    and last month (one small row per region, expanded with ``sequence``).
    """
    dated = silver.filter(F.col("order_date").isNotNull()).select("region", month_index(F.col("order_date")).alias("m"), "sales")
    monthly = dated.groupBy("region", "m").agg(_cents().alias("_rev"))
    spans = monthly.groupBy("region").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    calendar = spans.select("region", F.explode(F.sequence("lo", "hi")).alias("m")).alias("cal")
    sums = monthly.alias("sums")
    cond = [F.col("cal.region").eqNullSafe(F.col("sums.region")), F.col("cal.m") == F.col("sums.m")]
    filled = calendar.join(sums, cond, "left").select(F.col("cal.region").alias("region"), F.col("cal.m").alias("m"), F.coalesce(F.col("sums._rev"), F.lit(0)).alias("_rev"))
    trailing = Window.partitionBy("region").orderBy("m").rowsBetween(-2, Window.currentRow)
    return filled.select(
        "region",
        _label_of_month_index(F.col("m")).alias("order_year_month"),
        unscale(F.col("_rev"), 2).alias("revenue"),
        (F.round(F.avg(F.col("_rev").cast("double")).over(trailing)) / 100.0 + F.lit(0.0)).alias("moving_avg_3m"),
    )


def order_summary(silver: DataFrame) -> DataFrame:
    """One row per order_id as it stands: lines, units, revenue, profit, products, date, longest ship time."""
    return silver.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        exact_sum(F.col("sales")).alias("revenue"),
        exact_sum(F.col("profit")).alias("profit"),
        F.count_distinct("product_id").cast("long").alias("products"),
        F.min("order_date").alias("order_date"),
        F.max("days_to_ship").cast("long").alias("max_days_to_ship"),
    )


def monthly_sales_pivot(silver: DataFrame) -> DataFrame:
    """Revenue per category and year in twelve month columns plus the year total.

    A conditional sum per month keeps this a single aggregate; a month with
    no line or only null sales is null.
    """
    cents = scaled(F.col("sales"), 2)
    months = [unscale(F.sum(F.when(F.col("order_month") == m, cents)), 2).alias(f"m{m:02d}") for m in range(1, 13)]
    return (
        silver.filter(F.col("order_date").isNotNull())
        .groupBy("category", "order_year")
        .agg(*months, exact_sum(F.col("sales")).alias("total"))
    )


def profitability_cube(silver: DataFrame) -> DataFrame:
    """Lines, revenue and profit for all eight subsets of (region, category, segment).

    ``grouping_id`` has bit 4 set when region is rolled up, 2 for category
    and 1 for segment.  Lines are added up once; the cube is made of the
    finest groups.
    """
    finest = silver.groupBy("region", "category", "segment").agg(F.count("*").alias("lines"), _cents().alias("_rev"), _cents("profit").alias("_profit"))
    return finest.cube("region", "category", "segment").agg(
        F.grouping_id().cast("long").alias("grouping_id"),
        F.sum("lines").alias("lines"),
        unscale(F.sum("_rev"), 2).alias("revenue"),
        unscale(F.sum("_profit"), 2).alias("profit"),
    ).select("grouping_id", "region", "category", "segment", "lines", "revenue", "profit")


def sales_percentiles(silver: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of line sales per category (linear interpolation).

    Lines are first counted per category and price.  Running counts over the
    prices, which can spill, then tell which price stands at a position.
    """
    prices = silver.groupBy("category", "sales").agg(F.count("sales").alias("_n"))
    by_price = Window.partitionBy("category").orderBy("sales")
    counted = prices.select(
        "category", "sales", "_n",
        F.sum("_n").over(by_price).alias("_upto"),
        F.sum("_n").over(Window.partitionBy("category")).alias("_lines"),
    )
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    found = []
    for name, share in shares.items():
        position = F.lit(share) * (F.col("_lines") - 1)
        found += [
            F.min(F.when(F.col("_upto") > F.floor(position), F.col("sales"))).alias(f"{name}_low"),
            F.min(F.when(F.col("_upto") > F.ceil(position), F.col("sales"))).alias(f"{name}_high"),
        ]
    out = counted.groupBy("category").agg(F.sum("_n").alias("lines"), *found)
    between = {name: F.lit(share) * (F.col("lines") - 1) % 1 for name, share in shares.items()}
    return out.select(
        "category", "lines", *[(F.col(f"{n}_low") + (F.col(f"{n}_high") - F.col(f"{n}_low")) * part).alias(n) for n, part in between.items()]
    )


def weekday_revenue(silver: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value by order year and weekday (1 Monday to 7 Sunday)."""
    out = (
        silver.filter(F.col("order_date").isNotNull())
        .groupBy("order_year", (F.weekday("order_date") + 1).cast("long").alias("weekday"))
        .agg(F.count_distinct("order_id").cast("long").alias("orders"), _cents().alias("_rev"))
    )
    aov = F.when(F.col("orders") > 0, F.round(F.col("_rev") / F.col("orders")) / 100.0 + F.lit(0.0))
    return out.select("order_year", "weekday", "orders", unscale(F.col("_rev"), 2).alias("revenue"), aov.alias("avg_order_value"))


def segment_share_by_region(silver: DataFrame) -> DataFrame:
    """Each segment's share of its region's revenue per year."""
    seg = (
        silver.filter(F.col("order_year").isNotNull())
        .groupBy("order_year", "region", "segment")
        .agg(_cents().alias("_rev"))
    )
    region_total = F.sum("_rev").over(Window.partitionBy("order_year", "region"))
    seg = seg.withColumn("_region", region_total)
    share = F.when(F.col("_region") != 0, round_ratio(F.col("_rev"), F.col("_region"), 4))
    return seg.select("order_year", "region", "segment", unscale(F.col("_rev"), 2).alias("revenue"),
                      unscale(F.col("_region"), 2).alias("region_revenue"), share.alias("share"))


def discount_revenue_given_up(silver: DataFrame) -> DataFrame:
    """Gross revenue, net of discount, and the revenue given up, per category and year."""
    both = F.col("sales").isNotNull() & F.col("discounted_sales").isNotNull()
    sales_c, net_c = scaled(F.col("sales"), 2), scaled(F.col("discounted_sales"), 2)
    out = (
        silver.filter(F.col("order_year").isNotNull())
        .groupBy("category", "order_year")
        .agg(
            exact_sum(F.col("sales")).alias("gross"),
            exact_sum(F.col("discounted_sales")).alias("net"),
            F.sum(F.when(both, sales_c - net_c)).alias("_given"),
            F.sum(F.when(both, sales_c)).alias("_base"),
        )
    )
    share = F.when(F.col("_base") != 0, round_ratio(F.col("_given"), F.col("_base"), 4))
    return out.select("category", "order_year", "gross", "net", unscale(F.col("_given"), 2).alias("given_up"), share.alias("given_up_share"))


def geography_rollup(silver: DataFrame) -> DataFrame:
    """Orders, customers and revenue by (country, region, state) with subtotals at each level.

    ``level`` is 3 for a state, 2 for a region subtotal, 1 for a country
    subtotal and 0 for the grand total.  An order's lines in a state are added
    up before the levels are formed.
    """
    places = ["country", "region", "state"]
    orders = silver.groupBy(*places, "order_id", "customer_id").agg(_cents().alias("_rev"))
    rolled = orders.rollup(*places).agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
        unscale(F.sum("_rev"), 2).alias("revenue"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0).cast("long")
    return rolled.select(level.alias("level"), "country", "region", "state", "orders", "customers", "revenue")


# DuckDB statements over the view ``orders_cleaned`` used to test the reports above.
MONTHLY_REGION_REVENUE_SQL = f"""
SELECT region, order_year_month, order_year, count(*) AS lines, count(DISTINCT order_id) AS orders,
  {q.exact_sum('sales')} AS revenue, {q.exact_sum('profit')} AS profit,
  sum(sum({q.cents('sales')})) OVER (PARTITION BY region, order_year ORDER BY order_year_month
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100.0 + 0.0 AS ytd_revenue
FROM orders_cleaned WHERE order_date IS NOT NULL
GROUP BY region, order_year_month, order_year
"""

CATEGORY_ROLLUP_SQL = f"""
SELECT CAST(2 - grouping(category) - grouping(sub_category) AS BIGINT) AS level, category, sub_category,
  count(*) AS lines, {q.exact_sum('sales')} AS revenue, {q.exact_sum('profit')} AS profit,
  CAST(count_if(is_loss_making) AS BIGINT) AS loss_lines
FROM orders_cleaned GROUP BY ROLLUP (category, sub_category)
"""

YOY_CATEGORY_GROWTH_SQL = f"""
SELECT a.category, a.order_year, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN {q.round_away('(a.revenue - b.revenue) / b.revenue * 100', 2)} END AS growth_pct
FROM (SELECT category, order_year, {q.exact_sum('sales')} AS revenue FROM orders_cleaned
      WHERE order_year IS NOT NULL GROUP BY category, order_year) a
LEFT JOIN (SELECT category, order_year, {q.exact_sum('sales')} AS revenue FROM orders_cleaned
      WHERE order_year IS NOT NULL GROUP BY category, order_year) b
  ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
"""

DISCOUNT_BAND_MARGIN_SQL = f"""
SELECT category, band, count(*) AS lines, {q.exact_sum('sales')} AS revenue, {q.exact_sum('profit')} AS profit,
  CAST(count_if(is_loss_making) AS BIGINT) AS loss_lines,
  {q.round_away('count_if(is_loss_making) / count(*)', 4)} AS loss_share,
  {q.exact_mean('profit_margin_pct', 2, 2)} AS avg_margin
FROM (SELECT *, CASE WHEN discount IS NULL THEN 'unknown' WHEN discount = 0 THEN 'none'
        WHEN discount <= 0.2 THEN 'low' WHEN discount <= 0.4 THEN 'mid' ELSE 'high' END AS band
      FROM orders_cleaned)
GROUP BY category, band
"""

SHIP_MODE_PERFORMANCE_SQL = f"""
SELECT ship_mode, count(*) AS lines, count(DISTINCT order_id) AS orders,
  {q.exact_mean('days_to_ship', 0, 2)} AS avg_days_to_ship,
  CAST(count_if(shipping_speed = 'Same Day') AS BIGINT) AS same_day,
  CAST(count_if(shipping_speed = 'Fast') AS BIGINT) AS fast,
  CAST(count_if(shipping_speed = 'Standard') AS BIGINT) AS standard,
  CAST(count_if(shipping_speed = 'Slow') AS BIGINT) AS slow
FROM orders_cleaned GROUP BY ship_mode
"""

REGION_REVENUE_MOVING_AVERAGE_SQL = f"""
SELECT region, {q.month_label('m')} AS order_year_month, rev / 100.0 + 0.0 AS revenue,
  round(avg(rev) OVER (PARTITION BY region ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) / 100.0 + 0.0 AS moving_avg_3m
FROM (
  SELECT c.region, c.m, coalesce(s.rev, 0) AS rev
  FROM (SELECT region, unnest(generate_series(lo, hi)) AS m
        FROM (SELECT region, min(m) AS lo, max(m) AS hi
              FROM (SELECT region, {q.month_index('order_date')} AS m FROM orders_cleaned WHERE order_date IS NOT NULL)
              GROUP BY region)) c
  LEFT JOIN (SELECT region, {q.month_index('order_date')} AS m, sum({q.cents('sales')}) AS rev
             FROM orders_cleaned WHERE order_date IS NOT NULL GROUP BY ALL) s
    ON c.region IS NOT DISTINCT FROM s.region AND c.m = s.m
)
"""

ORDER_SUMMARY_SQL = f"""
SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  {q.exact_sum('sales')} AS revenue, {q.exact_sum('profit')} AS profit,
  count(DISTINCT product_id) AS products, min(order_date) AS order_date,
  max(days_to_ship) AS max_days_to_ship
FROM orders_cleaned GROUP BY order_id
"""

MONTHLY_SALES_PIVOT_SQL = (
    "SELECT category, order_year, "
    + ", ".join(f"sum(CASE WHEN order_month = {m} THEN {q.cents('sales')} END) / 100.0 + 0.0 AS m{m:02d}" for m in range(1, 13))
    + f", {q.exact_sum('sales')} AS total FROM orders_cleaned WHERE order_date IS NOT NULL GROUP BY category, order_year"
)

PROFITABILITY_CUBE_SQL = f"""
SELECT CAST(grouping(region, category, segment) AS BIGINT) AS grouping_id, region, category, segment,
  count(*) AS lines, {q.exact_sum('sales')} AS revenue, {q.exact_sum('profit')} AS profit
FROM orders_cleaned GROUP BY CUBE (region, category, segment)
"""

SALES_PERCENTILES_SQL = """
SELECT category, count(sales) AS lines,
  quantile_cont(sales, 0.5) AS p50, quantile_cont(sales, 0.9) AS p90, quantile_cont(sales, 0.99) AS p99
FROM orders_cleaned GROUP BY category
"""

WEEKDAY_REVENUE_SQL = f"""
SELECT order_year, CAST(isodow(order_date) AS BIGINT) AS weekday, count(DISTINCT order_id) AS orders,
  {q.exact_sum('sales')} AS revenue,
  CASE WHEN count(DISTINCT order_id) > 0 THEN round(sum({q.cents('sales')}) / count(DISTINCT order_id)) / 100.0 + 0.0 END AS avg_order_value
FROM orders_cleaned WHERE order_date IS NOT NULL GROUP BY order_year, isodow(order_date)
"""

SEGMENT_SHARE_BY_REGION_SQL = f"""
SELECT order_year, region, segment, rev / 100.0 + 0.0 AS revenue, reg / 100.0 + 0.0 AS region_revenue,
  CASE WHEN reg <> 0 THEN {q.round_away('rev / reg', 4)} END AS share
FROM (SELECT order_year, region, segment, sum({q.cents('sales')}) AS rev,
        sum(sum({q.cents('sales')})) OVER (PARTITION BY order_year, region) AS reg
      FROM orders_cleaned WHERE order_year IS NOT NULL GROUP BY order_year, region, segment)
"""

DISCOUNT_REVENUE_GIVEN_UP_SQL = f"""
SELECT category, order_year, gross, net, given / 100.0 + 0.0 AS given_up,
  CASE WHEN base <> 0 THEN {q.round_away('given / base', 4)} END AS given_up_share
FROM (SELECT category, order_year, {q.exact_sum('sales')} AS gross, {q.exact_sum('discounted_sales')} AS net,
        sum(CASE WHEN sales IS NOT NULL AND discounted_sales IS NOT NULL THEN {q.cents('sales')} - {q.cents('discounted_sales')} END) AS given,
        sum(CASE WHEN sales IS NOT NULL AND discounted_sales IS NOT NULL THEN {q.cents('sales')} END) AS base
      FROM orders_cleaned WHERE order_year IS NOT NULL GROUP BY category, order_year)
"""

GEOGRAPHY_ROLLUP_SQL = f"""
SELECT CAST(3 - grouping(country) - grouping(region) - grouping(state) AS BIGINT) AS level, country, region, state,
  count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, {q.exact_sum('sales')} AS revenue
FROM orders_cleaned GROUP BY ROLLUP (country, region, state)
"""


def order_size_distribution(silver: DataFrame) -> DataFrame:
    """How many orders have each number of lines and of distinct sub-categories, with their revenue.

    Sizes the baskets behind the affinity reports: one row per (lines,
    sub_categories) pair over orders as they stand.
    """
    orders = silver.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("sub_category").cast("long").alias("sub_categories"),
        _cents().alias("_rev"),
    )
    return orders.groupBy("lines", "sub_categories").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        unscale(F.sum("_rev"), 2).alias("revenue"),
    )


ORDER_SIZE_DISTRIBUTION_SQL = f"""
SELECT lines, sub_categories, count(*) AS orders, sum(rev) / 100.0 + 0.0 AS revenue
FROM (SELECT order_id, count(*) AS lines, count(DISTINCT sub_category) AS sub_categories,
        sum({q.cents('sales')}) AS rev FROM orders_cleaned GROUP BY order_id)
GROUP BY lines, sub_categories
"""
