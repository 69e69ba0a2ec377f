"""Approximate and sampled reports for dashboards and audits at scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for distinct customers.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.001
#: Steps of a sampling rate.
DRAWS = 1_000_000_000
SAMPLE_FRACTION = 0.01


def approx_distinct_customers(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers per region and month with HyperLogLog++ sketches.

    Each task builds a fixed-size sketch per group and only sketches cross
    the shuffle, so memory and network do not grow with the number of lines.
    """
    return (
        silver.filter(F.col("order_year_month").isNotNull())
        .groupBy("region", "order_year_month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"))
    )


def approx_sales_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of line sales per sub-category (bounded rank error)."""
    out = silver.groupBy("sub_category").agg(
        F.count("sales").cast("long").alias("lines"),
        F.percentile_approx("sales", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select("sub_category", "lines", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))


def heavy_hitter_products(silver: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products whose units reach ``share`` of all units sold (positive quantities only).

    Units per product come from a partially aggregated grouped sum (each task
    keeps one counter per product it has seen, spilling if needed), so the
    reported units are exact and within any sketch's error bound; the total
    is a scalar subquery over the same lines.
    """
    sold = silver.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    total = sold.agg(F.sum("quantity")).scalar()
    units = sold.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("est_units"))
    return units.filter(F.col("est_units") >= total * share)


def _drawn(rate: float | Column, seed: int) -> Column:
    """Whether a line's hash with the seed falls below ``rate``; it doesn't depend on how the table is laid out."""
    return F.pmod(F.xxhash64(F.lit(seed), "row_id", "order_id", "_copy"), F.lit(DRAWS)) < rate * F.lit(float(DRAWS))


def _numbered(silver: DataFrame) -> DataFrame:
    """Number the copies of a line in ``_copy``, so that each is drawn for itself."""
    return silver.withColumn("_copy", F.row_number().over(Window.partitionBy("row_id", "order_id").orderBy("region", "sales", "profit")))


def stratified_line_sample(silver: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 7) -> DataFrame:
    """Keep each line with probability ``fraction``, the same in every region.

    One rate for all strata gives a stratified sample with proportional
    allocation.  The same seed picks the same lines under any file layout;
    repeats of a line are drawn one by one.
    """
    return _numbered(silver.select("row_id", "order_id", "region", "sales", "profit")).filter(_drawn(fraction, seed)).select("row_id", "order_id", "region", "sales", "profit")


def sample_by_region(silver: DataFrame, fractions: dict[str | None, float], seed: int = 7) -> DataFrame:
    """Sample with a rate per region (``None`` keys the null region); other regions are dropped."""
    rate = F.lit(0.0)
    for region, f in fractions.items():
        cond = F.col("region").isNull() if region is None else F.col("region") == region
        rate = F.when(cond, F.lit(float(f))).otherwise(rate)
    return _numbered(silver).filter(_drawn(rate, seed)).drop("_copy")


# DuckDB statement over ``orders_cleaned``: exact heavy hitters at the default share.
HEAVY_HITTER_PRODUCTS_SQL = f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS est_units
FROM orders_cleaned WHERE product_id IS NOT NULL AND quantity > 0
GROUP BY product_id
HAVING sum(quantity) >= {HEAVY_HITTER_SHARE} * (SELECT sum(quantity) FROM orders_cleaned WHERE product_id IS NOT NULL AND quantity > 0)
"""
