"""DuckDB statements stating what the named reports return, over the raw tables as views.

Each statement binds the cleaned lines (and any derived table it reads) as
CTEs, so it runs on a connection where only ``order_lines_raw``,
``order_export`` and ``order_lines_resend`` exist.  They test the Spark jobs
against an independent engine.  Reports whose result is not fixed exactly
(models, sketches, samples, stamped rows) have no statement.
"""

from __future__ import annotations

from ordermart.operators import baskets, customers, daily, drift, drivers, erasure, history, merge, models, products, quality, revenue, sketches
from ordermart.operators.dimensions import DIM_CUSTOMERS_SQL, DIM_GEOGRAPHY_SQL, DIM_PRODUCTS_SQL
from ordermart.operators.facts import FACT_PROFITABILITY_SQL, FACT_SALES_SQL
from ordermart.schemas import RAW_COLUMNS, SILVER_CONTENT_COLUMNS
from ordermart.sources.export import infer_types_sql, null_tokens_sql

CLEANED = []
GOLD = CLEANED + [
    ("dim_customers", DIM_CUSTOMERS_SQL),
    ("dim_products", DIM_PRODUCTS_SQL),
    ("dim_geography", DIM_GEOGRAPHY_SQL),
    ("fact_sales", FACT_SALES_SQL),
    ("fact_profitability", FACT_PROFITABILITY_SQL),
]
MERGED = [("merged_lines", merge.MERGED_LINES_SQL)]
DEDUPLICATED = [("distinct_lines", merge.DISTINCT_RAW_SQL)]

GOLD_TABLES = ["dim_customers", "dim_products", "dim_geography", "fact_sales", "fact_profitability"]


def _counts(tables: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {rel}" for name, rel in tables)


def _load_audit_sql() -> str:
    raw_cols = ", ".join(f"'{c}'" for c in RAW_COLUMNS)
    silver_cols = ", ".join(f"'{c}'" for c in SILVER_CONTENT_COLUMNS + ["loaded_at"])
    return f"""
SELECT 'bronze' AS stage, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_dropped, count(*) AS rows_written, [{raw_cols}] AS columns FROM order_lines_raw
UNION ALL
SELECT 'silver', count(*), CAST(count_if(order_id IS NULL) AS BIGINT), CAST(count_if(order_id IS NOT NULL) AS BIGINT), [{silver_cols}] FROM order_lines_raw
"""


def _reconciliation_sql() -> str:
    rows = [("orders_cleaned", "sales"), ("dim_customers", "lifetime_sales"), ("dim_geography", "total_sales"),
            ("fact_sales", "sales"), ("fact_profitability", "total_revenue")]
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count, sum(CAST(round({c} * 100) AS BIGINT)) / 100.0 + 0.0 AS total_revenue FROM {t}"
        for t, c in rows
    )


def _full_refresh_sql() -> str:
    raw_checks = quality.RAW_CHECKS_SQL.replace("order_export", "order_lines_raw")
    return f"""
SELECT 'bronze' AS stage, "check", failures, passed FROM raw_checks
UNION ALL
SELECT 'silver', "check", failures, passed FROM clean_checks WHERE (SELECT bool_and(passed) FROM raw_checks)
UNION ALL
SELECT 'gold', model || '.' || column_name || '.' || test, failures, passed FROM model_tests
WHERE (SELECT bool_and(passed) FROM raw_checks) AND (SELECT bool_and(passed) FROM clean_checks)
""", raw_checks


def _erasure_sql() -> str:
    tables = [("staging_raw_data", "erased_lines", True, None), ("orders_cleaned", "orders_cleaned", True, "profit"), ("dim_customers", "dim_customers", True, "lifetime_profit"),
              ("dim_products", "dim_products", False, "total_profit_generated"), ("dim_geography", "dim_geography", False, "total_profit"),
              ("fact_sales", "fact_sales", True, "profit"), ("fact_profitability", "fact_profitability", False, "total_profit")]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, {'count(DISTINCT customer_id)' if ids else 'NULL'} AS customers, "
        f"{f'round(sum({profit}), 2)' if profit else 'NULL'} AS total_profit FROM {rel}"
        for name, rel, ids, profit in tables
    )
