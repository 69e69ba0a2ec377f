"""Refresh jobs and data-quality reports over a data folder.

Each function takes the session and the folder holding the input tables
(``order_lines_raw``, ``order_export``, ``order_lines_resend``) and returns
a DataFrame; jobs that publish tables write them to the session's table store
(see :func:`ordermart.session.warehouse_dir`).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numeric import exact_sum
from ordermart.operators import quality
from ordermart.operators.dimensions import CUSTOMER_KEYS, PRODUCT_KEYS
from ordermart.plans import refresh
from ordermart.plans.gold import cleaned_lines, default_store, private_store, staged_silver
from ordermart.sources.export import infer_types, text_export
from ordermart.sources.tables import read_input

EXPORT = "order_export"
log = logging.getLogger(__name__)
RAW_LINES = "order_lines_raw"


def bronze_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as bronze holds it (normalised headers, null tokens as nulls), ungated."""
    return text_export(read_input(spark, data_dir, EXPORT))


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the export and replace the bronze table; returns bronze read back."""
    return refresh.ingest_bronze(read_input(spark, data_dir, EXPORT), default_store(spark))


def raw_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three raw-file checks on the export."""
    return quality.raw_checks(bronze_export(spark, data_dir))


def clean_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven silver checks on the model profile of the raw lines."""
    return quality.clean_checks(cleaned_lines(spark, data_dir))


def clean_to_silver_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """The script profile of silver over the ingested export, gated, then published.

    The seven checks run every time.  Silver is replaced only if all pass;
    otherwise the failed ones are logged and the previous table stays.
    The cleaned rows are returned either way.
    """
    rows, failed = refresh.gated_silver(bronze_export(spark, data_dir), default_store(spark), profile="script")
    if failed:
        log.warning("silver kept as it was; failed checks: %s", ", ".join(failed))
    return rows


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column types a type-inferring loader would give the export's text."""
    return infer_types(bronze_export(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped and written per stage, with each stage's columns."""
    return refresh.load_audit(read_input(spark, data_dir, RAW_LINES))


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and the five gold tables; one row count per gold table read back."""
    store = default_store(spark)
    gold = refresh.build_gold(staged_silver(spark, data_dir), store)
    return refresh.row_counts(spark, gold)


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, then run the model tests over the staged, silver and gold tables."""
    store = default_store(spark)
    silver = staged_silver(spark, data_dir)
    gold = refresh.build_gold(silver, store)
    return quality.model_tests({"stg_orders": read_input(spark, data_dir, RAW_LINES), "orders_cleaned": silver, **gold})


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on the raw lines; every check evaluated, by stage.

    The per-stage audit (rows read, dropped and written) is logged.
    """
    result = refresh.full_refresh(read_input(spark, data_dir, RAW_LINES), default_store(spark))
    for stage in result.audit:
        log.info("%s: read %d, dropped %d, written %d", stage["stage"], stage["rows_read"], stage["rows_dropped"], stage["rows_written"])
    if not result.succeeded:
        log.warning("refresh stopped at %s", result.failed_stage)
    return refresh.checks_frame(spark, result.checks)


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a restartable refresh to completion; one row count per table read back."""
    tables = refresh.restartable_refresh(read_input(spark, data_dir, RAW_LINES), default_store(spark), run_id=uuid.uuid4().hex)
    return refresh.row_counts(spark, tables)


def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines whose margin lies outside plus or minus 100 percent."""
    return quality.margin_outliers(cleaned_lines(spark, data_dir))


def unique_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product ids with more than one dimension row."""
    lines = cleaned_lines(spark, data_dir)
    return quality.unique_key_conflicts(lines.select(*CUSTOMER_KEYS).distinct(), lines.select(*PRODUCT_KEYS).distinct())


def quarantine_failed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the passing lines as silver and the failing ones, whole and with their reasons, as a quarantine table."""
    store = default_store(spark)
    silver = staged_silver(spark, data_dir)
    store.replace(quality.passing_lines(silver), "orders_cleaned", namespace="silver")
    return store.replace(quality.quarantine_lines(silver), "orders_quarantine", namespace="silver").select("row_id", "order_id", "failed_checks")


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and total revenue across silver and the gold tables built from it; published tables stay as they are."""
    store = private_store(spark)
    silver = staged_silver(spark, data_dir)
    gold = refresh.build_gold(silver, store)
    measures = [
        ("orders_cleaned", silver, "sales"),
        ("dim_customers", gold["dim_customers"], "lifetime_sales"),
        ("dim_geography", gold["dim_geography"], "total_sales"),
        ("fact_sales", gold["fact_sales"], "sales"),
        ("fact_profitability", gold["fact_profitability"], "total_revenue"),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count"), exact_sum(F.col(col)).alias("total_revenue")).select(
            F.lit(name).alias("table_name"), "row_count", "total_revenue"
        )
        for name, df, col in measures
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, lengths and padded values of every raw column."""
    return quality.column_profile(read_input(spark, data_dir, RAW_LINES))
