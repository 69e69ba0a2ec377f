"""Market-basket analysis over sub-categories: pair affinity, frequent sets and rules.

An order's basket is its set of distinct sub-categories.
Frequent sets of any size use Spark MLlib's parallel FP-growth, which
partitions conditional transactions by item instead of enumerating subsets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.3


def basket_items(silver: DataFrame) -> DataFrame:
    """Distinct (order_id, sub_category) pairs of lines with both set."""
    return silver.filter(F.col("order_id").isNotNull() & F.col("sub_category").isNotNull()).select(
        "order_id", F.col("sub_category").alias("item")
    ).distinct()


def baskets(silver: DataFrame) -> DataFrame:
    """One row per order with its sorted set of sub-categories (bounded by the vocabulary)."""
    return basket_items(silver).groupBy("order_id").agg(F.array_sort(F.collect_set("item")).alias("items"))


def sub_category_pair_affinity(silver: DataFrame) -> DataFrame:
    """Every pair of different sub-categories bought in one order, with support and lift.

    ``item_a < item_b`` in code-point order; support is the share of orders
    holding both, lift divides it by the product of the two single supports.
    A basket holds the few sub-categories of one order, so its pairs are few;
    tasks add them up before anything is shuffled.
    """
    items = basket_items(silver)
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    n_orders = items.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    pairs = F.flatten(F.transform("items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b")))))
    both = baskets(silver).select(F.inline(pairs)).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).cast("long").alias("orders_with_both"))
    a = counts.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a"))
    b = counts.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b"))
    support = F.col("orders_with_both") / n_orders
    lift = support / ((F.col("orders_a") / n_orders) * (F.col("orders_b") / n_orders))
    return both.join(a, "item_a").join(b, "item_b").select("item_a", "item_b", "orders_with_both", support.alias("support"), lift.alias("lift"))


def fp_growth_model(silver: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE):
    """Fit FP-growth on the sub-category baskets."""
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets(silver).select("items"))


def frequent_sub_category_sets(silver: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every set of sub-categories contained in at least ``min_support`` of all baskets."""
    model = fp_growth_model(silver, min_support)
    n_baskets = basket_items(silver).select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("long").alias("size"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / n_baskets).alias("support"),
    )


def sub_category_association_rules(silver: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules 'baskets with these sub-categories also hold that one' from the frequent sets."""
    model = fp_growth_model(silver, min_support, min_confidence)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support",
        "confidence",
        "lift",
    )


# DuckDB statement over ``orders_cleaned``: pair counts by a self-join of the baskets.
SUB_CATEGORY_PAIR_AFFINITY_SQL = """
SELECT x.item AS item_a, y.item AS item_b, count(*) AS orders_with_both,
  count(*) / n.n AS support,
  (count(*) / n.n) / ((ca.c / n.n) * (cb.c / n.n)) AS lift
FROM (SELECT DISTINCT order_id, sub_category AS item FROM orders_cleaned WHERE order_id IS NOT NULL AND sub_category IS NOT NULL) x
JOIN (SELECT DISTINCT order_id, sub_category AS item FROM orders_cleaned WHERE order_id IS NOT NULL AND sub_category IS NOT NULL) y
  ON x.order_id = y.order_id AND x.item < y.item
JOIN (SELECT sub_category AS item, count(DISTINCT order_id) AS c FROM orders_cleaned WHERE order_id IS NOT NULL GROUP BY 1) ca ON ca.item = x.item
JOIN (SELECT sub_category AS item, count(DISTINCT order_id) AS c FROM orders_cleaned WHERE order_id IS NOT NULL GROUP BY 1) cb ON cb.item = y.item
CROSS JOIN (SELECT count(DISTINCT order_id) AS n FROM orders_cleaned WHERE order_id IS NOT NULL AND sub_category IS NOT NULL) n
GROUP BY x.item, y.item, n.n, ca.c, cb.c
"""
