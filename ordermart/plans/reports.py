"""Named reports over a data folder.

Each function takes the session and the folder holding ``order_lines_raw``
(and, for merges, ``order_lines_resend``) and returns the report as a lazy
DataFrame over the model profile of silver.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import baskets, customers, daily, drift, drivers, duplicates, history, lifetime, merge, models, products, recommend, revenue, sketches
from ordermart.plans.gold import cleaned_lines, default_store
from ordermart.session import cut_lineage
from ordermart.sources.export import text_export
from ordermart.sources.tables import read_input

RESEND = "order_lines_resend"
log = logging.getLogger(__name__)


def monthly_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_region_revenue(cleaned_lines(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.category_rollup(cleaned_lines(spark, data_dir))


def yoy_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.yoy_category_growth(cleaned_lines(spark, data_dir))


def discount_band_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.discount_band_margin(cleaned_lines(spark, data_dir))


def ship_mode_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.ship_mode_performance(cleaned_lines(spark, data_dir))


def region_revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.region_revenue_moving_average(cleaned_lines(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.order_summary(cleaned_lines(spark, data_dir))


def monthly_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_sales_pivot(cleaned_lines(spark, data_dir))


def profitability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.profitability_cube(cleaned_lines(spark, data_dir))


def sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.sales_percentiles(cleaned_lines(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.weekday_revenue(cleaned_lines(spark, data_dir))


def segment_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.segment_share_by_region(cleaned_lines(spark, data_dir))


def discount_revenue_given_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.discount_revenue_given_up(cleaned_lines(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.geography_rollup(cleaned_lines(spark, data_dir))


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_per_segment(cleaned_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm(cleaned_lines(spark, data_dir))


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_churn_flags(cleaned_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(cleaned_lines(spark, data_dir))


def cohort_cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_cumulative_revenue(cleaned_lines(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(cleaned_lines(spark, data_dir))


def customer_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_revenue_pareto(cleaned_lines(spark, data_dir))


def interpurchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.interpurchase_gap(cleaned_lines(spark, data_dir))


def customer_attribute_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.attribute_variants(cleaned_lines(spark, data_dir))


def product_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_return_lines(cleaned_lines(spark, data_dir))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.order_size_distribution(cleaned_lines(spark, data_dir))


def top_products_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_by_profit(cleaned_lines(spark, data_dir))


def product_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_rank_change(cleaned_lines(spark, data_dir))


def sub_category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.sub_category_pair_affinity(cleaned_lines(spark, data_dir))


def frequent_sub_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_sub_category_sets(cleaned_lines(spark, data_dir))


def sub_category_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.sub_category_association_rules(cleaned_lines(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers(cleaned_lines(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_sales_quantiles(cleaned_lines(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products(cleaned_lines(spark, data_dir))


def stratified_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.stratified_line_sample(cleaned_lines(spark, data_dir))


def discount_margin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.discount_margin_regression(cleaned_lines(spark, data_dir))


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_behaviour_clusters(cleaned_lines(spark, data_dir))


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_churn_model(cleaned_lines(spark, data_dir))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.monthly_revenue_forecast(cleaned_lines(spark, data_dir))


def loss_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier years, keep the model in the table store, score every line.

    The held-out area under the ROC curve on the latest year is written next
    to the saved model (``<model>-metrics``) and logged.
    """
    rows = cut_lineage(models.loss_training_rows(cleaned_lines(spark, data_dir)))
    latest = rows.agg(F.max("order_year")).first()[0]
    model = models.fit_loss_classifier(rows, latest)
    path = f"{default_store(spark).root}/models/loss_line_classifier/model-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    scored = cut_lineage(models.score_loss(model, rows))
    auc = models.held_out_auc(scored, latest)
    spark.createDataFrame([(latest, auc)], "held_out_year bigint, area_under_roc double").write.json(f"{path}-metrics")
    log.info("loss model saved to %s; held-out AUC %.4f on %s", path, auc, latest)
    return scored.select("row_id", "order_year", "p_loss")


def deduplicated_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver over the distinct raw lines and return it read back."""
    out = merge.deduplicated_silver(read_input(spark, data_dir, "order_lines_raw"))
    return default_store(spark).replace(out, "orders_deduplicated", namespace="silver")


def resend_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.resend_change_report(read_input(spark, data_dir, "order_lines_raw"), read_input(spark, data_dir, RESEND))


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace ``gold.dim_customers_history``."""
    lines = merge.deduplicated_silver(read_input(spark, data_dir, "order_lines_raw"))
    return default_store(spark).replace(history.customer_history(lines), "dim_customers_history")


def revenue_by_segment_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = merge.deduplicated_silver(read_input(spark, data_dir, "order_lines_raw"))
    return history.revenue_by_segment_then_and_now(lines, history.customer_history(lines))


def orders_awaiting_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.orders_awaiting_shipment(merge.deduplicated_silver(read_input(spark, data_dir, "order_lines_raw")))


def unusual_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.unusual_revenue_days(merge.deduplicated_silver(read_input(spark, data_dir, "order_lines_raw")))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.customer_lifetime_value(cleaned_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.product_recommendations(cleaned_lines(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.revenue_change_drivers(merge.deduplicated_silver(read_input(spark, data_dir, "order_lines_raw")))


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the day's export with the raw lines loaded before it."""
    return drift.export_drift(read_input(spark, data_dir, "order_lines_raw"), text_export(read_input(spark, data_dir, "order_export")))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_customers(cleaned_lines(spark, data_dir))


def late_arrival_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.late_arrival_lines(read_input(spark, data_dir, "order_lines_raw"))


def late_line_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_input(spark, data_dir, "order_lines_raw")
    resend = read_input(spark, data_dir, RESEND)
    return merge.late_line_revenue_impact(merge.deduplicated_silver(raw), merge.upsert_silver_by_row_id(raw, resend))
