"""Bring gold up to date after silver changed, rebuilding only what the changed lines reach.

A changed line reaches further than its own row: its customer's order count
stands on all of that customer's lines, a new name for a product repeats the
product's lines, and the revenue of one month is part of every later running
total of its region.  Each function takes the stored table and returns the new
one, equal to a full rebuild over the new lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.facts import PROFITABILITY_KEYS, fact_sales, profitability_groups, with_running_revenue


def matching(df: DataFrame, keys_df: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi- or anti-join in which null keys equal each other."""
    return df.join(keys_df, [df[k].eqNullSafe(keys_df[k]) for k in keys], how)


def updated_groups(stored: DataFrame, old_lines: DataFrame, new_lines: DataFrame, after: DataFrame, keys: list[str],
                   build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A dimension with the groups of the changed lines rebuilt from ``after`` and all others kept.

    ``old_lines`` and ``new_lines`` are the changed lines before and after; a
    group without lines disappears.
    """
    touched = old_lines.select(*keys).union(new_lines.select(*keys)).distinct()
    return matching(stored, touched, keys, "left_anti").unionByName(build(matching(after, touched, keys, "left_semi")))


def changed_ids(old: DataFrame, new: DataFrame, key: str, value: str | None = None) -> DataFrame:
    """Ids whose dimension rows changed: their number (``moved``), or else only their values in column ``value``."""
    def by_id(dim: DataFrame, name: str) -> DataFrame:
        values = F.col(value) if value else F.lit(0).cast("long")
        return dim.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(values)).alias(name))

    both = by_id(old, "old").join(by_id(new, "new"), key, "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(key, (~F.size("old").eqNullSafe(F.size("new"))).alias("moved"))


def reached(lines: DataFrame, row_ids: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Mark lines whose fact rows change (``stale``), and those whose number or amounts do (``moved``)."""
    marked = lines.join(row_ids.select("row_id", F.lit(True).alias("_line")), "row_id", "left")
    marked = marked.join(customers.select("customer_id", F.col("moved").alias("_customer")), "customer_id", "left")
    marked = marked.join(products.select("product_id", F.col("moved").alias("_product")), "product_id", "left")
    stale = F.col("_line").isNotNull() | F.col("_customer").isNotNull() | F.col("_product").isNotNull()
    moved = F.coalesce("_line", F.lit(False)) | F.coalesce("_customer", F.lit(False)) | F.coalesce("_product", F.lit(False))
    return marked.withColumn("stale", stale).withColumn("moved", moved).drop("_line", "_customer", "_product")


def updated_fact_sales(stored: DataFrame, after: DataFrame, row_ids: DataFrame, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The fact table, and the keys of the profitability groups that its changed rows belong to.

    ``old`` and ``new`` hold the customer and product dimensions before and after.
    """
    customers = changed_ids(old["dim_customers"], new["dim_customers"], "customer_id", "total_orders")
    products = changed_ids(old["dim_products"], new["dim_products"], "product_id")
    before = reached(stored, row_ids, customers, products)
    now = reached(after, row_ids, customers, products)
    rebuilt = fact_sales(now.filter("stale"), new["dim_customers"], new["dim_products"])
    groups = before.filter("moved").select(*PROFITABILITY_KEYS).union(now.filter("moved").select(*PROFITABILITY_KEYS)).distinct()
    return before.filter("not stale").select(*stored.columns).unionByName(rebuilt), groups


def updated_profitability(stored: DataFrame, sales: DataFrame, groups: DataFrame) -> DataFrame:
    """The profitability table with ``groups`` rebuilt from ``sales`` and every running total carried on."""
    kept = matching(stored, groups, PROFITABILITY_KEYS, "left_anti").drop("running_revenue_by_region")
    rebuilt = profitability_groups(matching(sales, groups, PROFITABILITY_KEYS, "left_semi"))
    return with_running_revenue(kept.unionByName(rebuilt))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows were added and removed, all columns compared and repeats counted.

    Rows are equal if 128 bits of hashes over all their columns are, so whole rows never move.
    """
    # Hashes skip nulls, so each column also says whether it is null.
    values = [v for c in before.columns for v in (F.col(c), F.col(c).isNull())]
    row = [F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit(1), *values).alias("_b")]
    both = before.select(*row, F.lit(-1).alias("_n")).union(after.select(*row, F.lit(1).alias("_n")))
    change = both.groupBy("_a", "_b").agg(F.sum("_n").alias("_n"))
    return change.agg(
        F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)).cast("long").alias("rows_added"),
        F.coalesce(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.lit(0)).cast("long").alias("rows_removed"),
    )
