"""Customer reports: rankings, recency-frequency-monetary, cohorts, repeat buying, churn, variants.

Line-level input is first reduced to one row per customer (or per customer
and month) with partial aggregation, so a customer holding a large share of
all lines costs no more than any other after the first shuffle.  Dates
relative to "the end of the data" use a scalar subquery for the latest order
date, evaluated once as its own aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_index, year_month
from ordermart.functions.numeric import exact_sum, round_ratio, sum_scaled, unscale
from ordermart.operators.ranking import global_running_sum
from ordermart.operators import sql_fragments as q

CHURN_DAYS = 180


def latest_order_date(silver: DataFrame):
    """The latest non-null order date of all lines, as a scalar subquery column."""
    return silver.agg(F.max("order_date")).scalar()


def top_customers_per_segment(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue in each segment, ties sharing a rank and all kept.

    Spark pushes a per-partition rank limit below the shuffle for a
    ``rank() <= k`` filter, so each segment's window sees only candidates.
    """
    revenue = (
        silver.filter(F.col("customer_id").isNotNull())
        .groupBy("segment", "customer_id")
        .agg(sum_scaled(F.col("sales"), 2).alias("_rev"))
        .filter(F.col("_rev").isNotNull())
    )
    ranked = revenue.withColumn("rank", F.rank().over(Window.partitionBy("segment").orderBy(F.col("_rev").desc())))
    return ranked.filter(F.col("rank") <= k).select("segment", "customer_id", unscale(F.col("_rev"), 2).alias("revenue"), F.col("rank").cast("long"))


def customer_rfm(silver: DataFrame) -> DataFrame:
    """Recency (days before the latest order date in the data), frequency and monetary value per customer."""
    as_of = latest_order_date(silver)
    per = (
        silver.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").cast("long").alias("frequency"),
            exact_sum(F.col("sales")).alias("monetary"),
        )
    )
    return per.select("customer_id", "last_order_date", F.datediff(as_of, F.col("last_order_date")).cast("long").alias("recency_days"), "frequency", "monetary")


def customer_churn_flags(silver: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Customers with no order in the last ``days`` days of the data, with last order and lifetime revenue."""
    as_of = latest_order_date(silver)
    per = (
        silver.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"), exact_sum(F.col("sales")).alias("lifetime_revenue"))
        .filter(F.col("last_order_date").isNotNull())
    )
    since = F.datediff(as_of, F.col("last_order_date")).cast("long")
    return per.select("customer_id", "last_order_date", since.alias("days_since"), (since > days).alias("churned"), "lifetime_revenue")


def _customer_months(silver: DataFrame) -> DataFrame:
    """One row per (customer, calendar month) with its revenue in cents; the input of the cohort reports."""
    return (
        silver.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", month_index(F.col("order_date")).alias("m"))
        .agg(sum_scaled(F.col("sales"), 2).alias("_rev"))
    )


def _with_cohort(months: DataFrame) -> DataFrame:
    first = months.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    joined = months.join(first, "customer_id")
    return joined.withColumn("months_since", (F.col("m") - F.col("cohort")).cast("long"))


def _cohort_label(idx):
    return year_month(F.make_date((F.floor(idx / 12)).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1)))


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Active customers per first-order-month cohort and months since, with retention."""
    lines = _with_cohort(_customer_months(silver))
    active = lines.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).cast("long").alias("active_customers"))
    sizes = lines.filter(F.col("months_since") == 0).groupBy("cohort").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    out = active.join(sizes, "cohort")
    return out.select(
        _cohort_label(F.col("cohort")).alias("cohort_month"), "months_since", "active_customers", "cohort_size",
        round_ratio(F.col("active_customers"), F.col("cohort_size"), 4).alias("retention"),
    )


def cohort_cumulative_revenue(silver: DataFrame) -> DataFrame:
    """Revenue and cumulative revenue per cohort by months since the cohort month, per customer too."""
    lines = _with_cohort(_customer_months(silver))
    per = lines.groupBy("cohort", "months_since").agg(F.sum("_rev").alias("_rev"))
    sizes = lines.filter(F.col("months_since") == 0).groupBy("cohort").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    running = Window.partitionBy("cohort").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per.join(sizes, "cohort").withColumn("_cum", F.sum("_rev").over(running))
    per_customer = F.round(F.col("_cum") / F.col("cohort_size")) / 100.0 + F.lit(0.0)
    return out.select(
        _cohort_label(F.col("cohort")).alias("cohort_month"), "months_since",
        unscale(F.col("_rev"), 2).alias("revenue"), unscale(F.col("_cum"), 2).alias("cumulative_revenue"),
        "cohort_size", per_customer.alias("revenue_per_customer"),
    )


def repeat_purchase_rate(silver: DataFrame) -> DataFrame:
    """Share of customers with two or more orders, per segment and year."""
    per_customer = (
        silver.filter(F.col("customer_id").isNotNull() & F.col("order_year").isNotNull())
        .groupBy("segment", "order_year", "customer_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    out = per_customer.groupBy("segment", "order_year").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("_orders") >= 2).cast("long").alias("repeat_customers"),
    )
    return out.withColumn("repeat_rate", round_ratio(F.col("repeat_customers"), F.col("customers"), 4))


def customer_revenue_pareto(silver: DataFrame) -> DataFrame:
    """Customers by revenue (descending, then id) with position and cumulative share of all revenue."""
    revenue = (
        silver.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(sum_scaled(F.col("sales"), 2).alias("_rev"))
        .filter(F.col("_rev").isNotNull())
    )
    ranked = global_running_sum(revenue, [F.col("_rev").desc(), F.col("customer_id").asc()], "_rev")
    return ranked.select(
        "customer_id", "position", unscale(F.col("_rev"), 2).alias("revenue"),
        F.try_divide(F.col("running_total").cast("double"), F.col("grand_total").cast("double")).alias("cumulative_share"),
    )


def interpurchase_gap(silver: DataFrame) -> DataFrame:
    """Distinct order days per customer with the mean and longest gap between consecutive days.

    The mean of consecutive gaps is (last - first) / (days - 1), so only the
    longest gap needs a window, over one row per (customer, day).
    """
    days = (
        silver.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    per = days.withColumn("_gap", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("order_days"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.max("_gap").cast("long").alias("max_gap_days"),
    )
    mean = F.when(F.col("order_days") > 1, round_ratio(F.datediff("_last", "_first"), F.col("order_days") - 1, 2))
    return per.select("customer_id", "order_days", mean.alias("mean_gap_days"), "max_gap_days")


def attribute_variants(silver: DataFrame) -> DataFrame:
    """Customer and product ids carrying more than one cleaned name/segment (or name/category) variant."""
    def variants(kind, key, attrs):
        per = (
            silver.filter(F.col(key).isNotNull())
            .groupBy(key, *attrs)
            .agg(F.count(F.lit(1)).cast("long").alias("lines"))
        )
        per = per.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
        label = F.concat_ws(" | ", *[F.coalesce(F.col(a), F.lit("")) for a in attrs])
        return per.filter(F.col("_n") >= 2).select(F.lit(kind).alias("kind"), F.col(key).alias("id"), label.alias("variant"), "lines")

    return variants("customer", "customer_id", ["customer_name", "segment"]).unionByName(
        variants("product", "product_id", ["product_name", "category", "sub_category"])
    )


# DuckDB statements over the view ``orders_cleaned`` used to test the reports above.
TOP_CUSTOMERS_PER_SEGMENT_SQL = f"""
SELECT segment, customer_id, rev / 100.0 + 0.0 AS revenue, rank FROM (
  SELECT segment, customer_id, rev, CAST(rank() OVER (PARTITION BY segment ORDER BY rev DESC) AS BIGINT) AS rank
  FROM (SELECT segment, customer_id, sum({q.cents('sales')}) AS rev FROM orders_cleaned
        WHERE customer_id IS NOT NULL GROUP BY segment, customer_id) WHERE rev IS NOT NULL
) WHERE rank <= 10
"""

CUSTOMER_RFM_SQL = f"""
SELECT customer_id, max(order_date) AS last_order_date,
  CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM orders_cleaned)) AS BIGINT) AS recency_days,
  count(DISTINCT order_id) AS frequency, {q.exact_sum('sales')} AS monetary
FROM orders_cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_CHURN_FLAGS_SQL = f"""
SELECT customer_id, last_order_date, days_since, days_since > 180 AS churned, lifetime_revenue FROM (
  SELECT customer_id, max(order_date) AS last_order_date,
    CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM orders_cleaned)) AS BIGINT) AS days_since,
    {q.exact_sum('sales')} AS lifetime_revenue
  FROM orders_cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id
) WHERE last_order_date IS NOT NULL
"""

_COHORT_LINES = f"""
  SELECT l.customer_id, l.m, l.m - c.cohort AS months_since, c.cohort, l.sales
  FROM (SELECT customer_id, {q.month_index('order_date')} AS m, sales FROM orders_cleaned
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL) l
  JOIN (SELECT customer_id, min({q.month_index('order_date')}) AS cohort FROM orders_cleaned
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id) c USING (customer_id)
"""

COHORT_RETENTION_SQL = f"""
SELECT {q.month_label('a.cohort')} AS cohort_month, CAST(a.months_since AS BIGINT) AS months_since, a.active AS active_customers,
  s.size AS cohort_size, {q.round_away('a.active / s.size', 4)} AS retention
FROM (SELECT cohort, months_since, count(DISTINCT customer_id) AS active FROM ({_COHORT_LINES}) GROUP BY ALL) a
JOIN (SELECT cohort, count(DISTINCT customer_id) AS size FROM ({_COHORT_LINES}) GROUP BY ALL) s USING (cohort)
"""

COHORT_CUMULATIVE_REVENUE_SQL = f"""
SELECT {q.month_label('cohort')} AS cohort_month, CAST(months_since AS BIGINT) AS months_since,
  rev / 100.0 + 0.0 AS revenue, cum / 100.0 + 0.0 AS cumulative_revenue, size AS cohort_size,
  round(cum / size) / 100.0 + 0.0 AS revenue_per_customer
FROM (
  SELECT a.cohort, a.months_since, a.rev, s.size,
    sum(a.rev) OVER (PARTITION BY a.cohort ORDER BY a.months_since ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM (SELECT cohort, months_since, sum({q.cents('sales')}) AS rev FROM ({_COHORT_LINES}) GROUP BY ALL) a
  JOIN (SELECT cohort, count(DISTINCT customer_id) AS size FROM ({_COHORT_LINES}) GROUP BY ALL) s USING (cohort)
)
"""

REPEAT_PURCHASE_RATE_SQL = f"""
SELECT segment, order_year, count(*) AS customers, CAST(count_if(n >= 2) AS BIGINT) AS repeat_customers,
  {q.round_away('count_if(n >= 2) / count(*)', 4)} AS repeat_rate
FROM (SELECT segment, order_year, customer_id, count(DISTINCT order_id) AS n FROM orders_cleaned
      WHERE customer_id IS NOT NULL AND order_year IS NOT NULL GROUP BY ALL)
GROUP BY segment, order_year
"""

CUSTOMER_REVENUE_PARETO_SQL = f"""
SELECT customer_id, CAST(row_number() OVER w AS BIGINT) AS position, rev / 100.0 + 0.0 AS revenue,
  sum(rev) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(rev) OVER () AS cumulative_share
FROM (SELECT customer_id, sum({q.cents('sales')}) AS rev FROM orders_cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE rev IS NOT NULL
WINDOW w AS (ORDER BY rev DESC, customer_id ASC)
"""

INTERPURCHASE_GAP_SQL = f"""
SELECT customer_id, count(*) AS order_days,
  CASE WHEN count(*) > 1 THEN {q.round_away("date_diff('day', min(order_date), max(order_date)) / (count(*) - 1)", 2)} END AS mean_gap_days,
  CAST(max(gap) AS BIGINT) AS max_gap_days
FROM (SELECT customer_id, order_date,
        date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM orders_cleaned WHERE customer_id IS NOT NULL AND order_date IS NOT NULL))
GROUP BY customer_id
"""

CUSTOMER_ATTRIBUTE_VARIANTS_SQL = """
SELECT 'customer' AS kind, customer_id AS id, coalesce(customer_name, '') || ' | ' || coalesce(segment, '') AS variant, lines
FROM (SELECT customer_id, customer_name, segment, count(*) AS lines,
        count(*) OVER (PARTITION BY customer_id) AS n
      FROM orders_cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id, customer_name, segment) WHERE n >= 2
UNION ALL
SELECT 'product', product_id, coalesce(product_name, '') || ' | ' || coalesce(category, '') || ' | ' || coalesce(sub_category, ''), lines
FROM (SELECT product_id, product_name, category, sub_category, count(*) AS lines,
        count(*) OVER (PARTITION BY product_id) AS n
      FROM orders_cleaned WHERE product_id IS NOT NULL GROUP BY product_id, product_name, category, sub_category) WHERE n >= 2
"""
