"""Erase the personal data of inactive customers from every layer."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numeric import exact_sum
from ordermart.operators.clean import clean_orders
from ordermart.operators.erasure import INACTIVE_DAYS, without_inactive_customers
from ordermart.plans.refresh import PROFIT_COLUMNS, build_gold
from ordermart.session import shared_dir, warehouse_dir
from ordermart.sources.tables import CatalogTables, read_input


def erase_customers(bronze: DataFrame, tables: CatalogTables, days: int = INACTIVE_DAYS) -> dict[str, DataFrame]:
    """Replace bronze, silver and gold by tables without the personal data of inactive customers.

    The lines are first written aside without that data, so ``bronze`` may be
    the stored table itself and a stopped run can go on from there.  Silver
    is replaced whatever the quality gate says: erasure may not wait for it.
    """
    spark = bronze.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/erased/{uuid.uuid4().hex}"
    without_inactive_customers(bronze, days).write.parquet(path)
    erased = tables.replace(spark.read.parquet(path), "staging_raw_data", "bronze")
    silver = tables.replace(clean_orders(erased), "orders_cleaned", "silver")
    return {"staging_raw_data": erased, "orders_cleaned": silver, **build_gold(silver, tables)}


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct customer ids and total profit of each table; null where a table has no such column or holds text."""
    parts = []
    for name, df in tables.items():
        profit = next((c for c in PROFIT_COLUMNS if dict(df.dtypes).get(c) == "double"), None)
        parts.append(df.agg(
            F.count("*").alias("row_count"),
            (F.count_distinct("customer_id") if "customer_id" in df.columns else F.lit(None).cast("long")).alias("customers"),
            (exact_sum(F.col(profit)) if profit else F.lit(None).cast("double")).alias("total_profit"),
        ).select(F.lit(name).alias("table_name"), "row_count", "customers", "total_profit"))
    return reduce(DataFrame.unionByName, parts)


def customer_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers inactive for two years from the raw lines and all tables built from them; one row per table."""
    tables = CatalogTables(spark, f"{warehouse_dir(spark).rstrip('/')}/catalog")
    return table_summary(erase_customers(read_input(spark, data_dir, "order_lines_raw"), tables))
