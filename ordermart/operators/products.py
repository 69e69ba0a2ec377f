"""Product rankings within categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numeric import round_ratio, scaled, sum_scaled, unscale
from ordermart.operators import sql_fragments as q
from ordermart.operators.ranking import global_running_sum


def top_products_by_profit(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k most profitable products per category over all their names, ties kept."""
    profit = (
        silver.filter(F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(sum_scaled(F.col("profit"), 2).alias("_p"))
        .filter(F.col("_p").isNotNull())
    )
    ranked = profit.withColumn("rank", F.rank().over(Window.partitionBy("category").orderBy(F.col("_p").desc())))
    return ranked.filter(F.col("rank") <= k).select("category", "product_id", unscale(F.col("_p"), 2).alias("total_profit"), F.col("rank").cast("long"))


def _same(columns: list[str], left: str, right: str) -> list[Column]:
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]


def product_rank_change(silver: DataFrame) -> DataFrame:
    """Each product's revenue rank in its category per year and its move since the previous year.

    A category's whole catalogue is never sorted by one task: equal revenues
    are counted, running counts over range partitions give positions, and a
    position less the category's first one is the rank.
    """
    revenue = (
        silver.filter(F.col("product_id").isNotNull() & F.col("order_year").isNotNull())
        .groupBy("category", "order_year", "product_id")
        .agg(sum_scaled(F.col("sales"), 2).alias("_rev"))
        .filter(F.col("_rev").isNotNull())
    )
    tied = revenue.groupBy("category", "order_year", "_rev").agg(F.count("*").alias("_n"))
    counted = global_running_sum(tied, [F.col("category"), F.col("order_year"), F.col("_rev").desc()], "_n")
    better = counted.select("category", "order_year", "_rev", (F.col("running_total") - F.col("_n")).alias("_before"))
    first = better.groupBy("category", "order_year").agg(F.min("_before").alias("_first"))
    ranks = better.alias("b").join(first.alias("f"), _same(["category", "order_year"], "b", "f")).select("b.*", (F.col("_before") - F.col("_first") + 1).alias("rank"))
    ranked = revenue.alias("r").join(ranks.alias("k"), _same(["category", "order_year", "_rev"], "r", "k")).select("r.*", "k.rank")
    history = Window.partitionBy("category", "product_id").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(history) == F.col("order_year") - 1, F.lag("rank").over(history)).cast("long")
    out = ranked.withColumn("prev_rank", prev)
    return out.select("category", "order_year", "product_id", unscale(F.col("_rev"), 2).alias("revenue"), "rank", "prev_rank",
                      (F.col("prev_rank") - F.col("rank")).cast("long").alias("rank_change"))


# DuckDB statements over the view ``orders_cleaned`` used to test the rankings above.
TOP_PRODUCTS_BY_PROFIT_SQL = f"""
SELECT category, product_id, p / 100.0 + 0.0 AS total_profit, rank FROM (
  SELECT category, product_id, p, CAST(rank() OVER (PARTITION BY category ORDER BY p DESC) AS BIGINT) AS rank
  FROM (SELECT category, product_id, sum({q.cents('profit')}) AS p FROM orders_cleaned
        WHERE product_id IS NOT NULL GROUP BY category, product_id) WHERE p IS NOT NULL
) WHERE rank <= 10
"""

PRODUCT_RANK_CHANGE_SQL = f"""
SELECT a.category, a.order_year, a.product_id, a.rev / 100.0 + 0.0 AS revenue, a.rank, b.rank AS prev_rank,
  b.rank - a.rank AS rank_change
FROM (SELECT *, CAST(rank() OVER (PARTITION BY category, order_year ORDER BY rev DESC) AS BIGINT) AS rank
      FROM (SELECT category, order_year, product_id, sum({q.cents('sales')}) AS rev FROM orders_cleaned
            WHERE product_id IS NOT NULL AND order_year IS NOT NULL GROUP BY ALL) WHERE rev IS NOT NULL) a
LEFT JOIN (SELECT *, CAST(rank() OVER (PARTITION BY category, order_year ORDER BY rev DESC) AS BIGINT) AS rank
      FROM (SELECT category, order_year, product_id, sum({q.cents('sales')}) AS rev FROM orders_cleaned
            WHERE product_id IS NOT NULL AND order_year IS NOT NULL GROUP BY ALL) WHERE rev IS NOT NULL) b
  ON a.category IS NOT DISTINCT FROM b.category AND a.product_id = b.product_id AND b.order_year = a.order_year - 1
"""


def product_return_lines(silver: DataFrame) -> DataFrame:
    """Returns per product and month: lines with negative quantity or sales, and their units and value.

    ``return_share`` is return lines over all lines of the product in that
    month; months without a return are left out.  Lines without an order
    date or product id are not attributed.
    """
    is_return = (F.col("quantity") < 0) | (F.col("sales") < 0)
    per = (
        silver.filter(F.col("product_id").isNotNull() & F.col("order_year_month").isNotNull())
        .groupBy("product_id", "order_year_month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count_if(is_return).cast("long").alias("return_lines"),
            F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))).cast("long").alias("returned_units"),
            F.sum(F.when(F.col("sales") < 0, -scaled(F.col("sales"), 2))).alias("_value"),
        )
        .filter(F.col("return_lines") > 0)
    )
    share = round_ratio(F.col("return_lines"), F.col("lines"), 4)
    return per.select("product_id", "order_year_month", "lines", "return_lines", "returned_units",
                      unscale(F.col("_value"), 2).alias("returned_value"), share.alias("return_share"))



PRODUCT_RETURN_LINES_SQL = f"""
SELECT product_id, order_year_month, lines, return_lines, returned_units, returned_value,
  {q.round_away('return_lines / lines', 4)} AS return_share
FROM (SELECT product_id, order_year_month, count(*) AS lines,
        CAST(count_if(quantity < 0 OR sales < 0) AS BIGINT) AS return_lines,
        CAST(sum(CASE WHEN quantity < 0 THEN -quantity END) AS BIGINT) AS returned_units,
        sum(CASE WHEN sales < 0 THEN -{q.cents('sales')} END) / 100.0 + 0.0 AS returned_value
      FROM orders_cleaned WHERE product_id IS NOT NULL AND order_year_month IS NOT NULL
      GROUP BY product_id, order_year_month)
WHERE return_lines > 0
"""
