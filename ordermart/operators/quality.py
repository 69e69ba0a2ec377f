"""Data-quality checks that run on every refresh.

Check suites are lazy DataFrames of ``(check, failures, passed)`` (or keyed
by model, column and test for the model tests), computed with one aggregate
per table so each table is scanned once per suite.  A *gate* is the only
place a suite reaches the driver: it collects the handful of result rows and
raises :class:`GateFailed` naming every failed check.

A missing value fails a comparison check, and NaN never passes one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import WHITESPACE_CLASS, is_padded

MIN_ROWS = 1000

# Row checks of the cleaned lines, in report order: name -> condition that must hold.
ROW_CHECK_NAMES = ["no_negative_sales", "no_negative_quantity", "valid_dates", "valid_discount_range", "days_to_ship_positive"]


class GateFailed(ValueError):
    """Raised when a gate finds failing checks; ``failed`` names them all."""

    def __init__(self, stage: str, failed: list[str]):
        self.stage = stage
        self.failed = failed
        super().__init__(f"{stage} gate failed: {', '.join(failed)}")


def _holds(cond: Column, *doubles: Column) -> Column:
    ok = F.coalesce(cond, F.lit(False))
    for d in doubles:
        ok = ok & ~F.coalesce(F.isnan(d), F.lit(False))
    return ok


def row_check_conditions() -> dict[str, Column]:
    """The per-line silver checks: each condition is true exactly when the line passes."""
    sales, qty, disc, days = F.col("sales"), F.col("quantity"), F.col("discount"), F.col("days_to_ship")
    return {
        "no_negative_sales": _holds(sales >= 0, sales),
        "no_negative_quantity": _holds(qty > 0),
        "valid_dates": _holds(F.col("ship_date") >= F.col("order_date")),
        "valid_discount_range": _holds(disc.between(0, 1), disc),
        "days_to_ship_positive": _holds(days >= 0),
    }


def _report(agg_row: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Turn one aggregate row into one ``(check, failures, passed)`` row per check."""
    entries = [F.struct(F.lit(name).alias("check"), failures.cast("long").alias("failures")) for name, failures in checks]
    return agg_row.select(F.inline(F.array(*entries))).withColumn("passed", F.col("failures") == 0)


def raw_checks(raw: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The three raw-file checks: has rows, has an order_id column, more than ``min_rows`` rows."""
    has_order_id = "order_id" in raw.columns
    counted = raw.agg(F.count(F.lit(1)).alias("n"))
    return _report(
        counted,
        [
            ("file_has_rows", F.when(F.col("n") > 0, 0).otherwise(1)),
            ("order_id_column_exists", F.lit(0 if has_order_id else 1)),
            ("minimum_row_count", F.when(F.col("n") > min_rows, 0).otherwise(1)),
        ],
    )


def clean_checks(silver: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The seven silver checks, failures counted per check in one pass."""
    conds = row_check_conditions()
    counted = silver.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_id").isNull()).alias("no_null_order_ids"),
        *[F.count_if(~cond).alias(name) for name, cond in conds.items()],
    )
    names = ["no_null_order_ids"] + list(conds)
    return _report(
        counted,
        [(n, F.col(n)) for n in names] + [("row_count_above_minimum", F.when(F.col("n") > min_rows, 0).otherwise(1))],
    )


def enforce(report: DataFrame, stage: str) -> list[dict]:
    """Collect a check report (a few rows) and raise if any check failed."""
    rows = [r.asDict() for r in report.collect()]
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise GateFailed(stage, failed)
    return rows


def failed_row_checks(silver: DataFrame) -> Column:
    """Array of the row-check names a line fails, in report order."""
    conds = row_check_conditions()
    flagged = F.array(*[F.when(~cond, F.lit(name)) for name, cond in conds.items()])
    return F.filter(flagged, lambda x: x.isNotNull())


def quarantine_lines(silver: DataFrame) -> DataFrame:
    """Whole lines failing at least one row check, with the names of the checks they fail."""
    return silver.withColumn("failed_checks", failed_row_checks(silver)).filter(F.size("failed_checks") > 0)


def passing_lines(silver: DataFrame) -> DataFrame:
    """Lines passing every row check."""
    cond = F.lit(True)
    for c in row_check_conditions().values():
        cond = cond & c
    return silver.filter(cond)


def margin_outliers(silver: DataFrame, lower: float = -100.0, upper: float = 100.0) -> DataFrame:
    """Lines whose margin is above ``upper`` or below ``lower``; null and the bounds themselves pass."""
    m = F.col("profit_margin_pct")
    return silver.filter((m > upper) | (m < lower)).select("row_id", "order_id", "sales", "profit", "profit_margin_pct")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null values of ``key`` that occur in more than one row, with their row counts."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("dim_rows"))
        .filter(F.col("dim_rows") > 1)
    )


def unique_key_conflicts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids with more than one dimension row (each multiplies fact rows)."""
    c = repeated_keys(customers, "customer_id").select(
        F.lit("dim_customers").alias("dimension"), F.col("customer_id").alias("key_value"), F.col("dim_rows").cast("long")
    )
    p = repeated_keys(products, "product_id").select(
        F.lit("dim_products").alias("dimension"), F.col("product_id").alias("key_value"), F.col("dim_rows").cast("long")
    )
    return c.unionByName(p)


# Model tests: (model, column, test).  not_null counts nulls; unique counts
# repeated non-null values; margin_within_100 counts margins outside +-100.
NOT_NULL_TESTS = [
    ("stg_orders", "order_id"),
    ("orders_cleaned", "order_id"),
    ("orders_cleaned", "order_date"),
    ("orders_cleaned", "sales"),
    ("orders_cleaned", "profit_margin_pct"),
    ("orders_cleaned", "days_to_ship"),
    ("dim_customers", "customer_id"),
    ("dim_products", "product_id"),
    ("dim_geography", "city"),
    ("dim_geography", "state"),
    ("fact_sales", "order_id"),
    ("fact_profitability", "total_revenue"),
]
UNIQUE_TESTS = [("dim_customers", "customer_id"), ("dim_products", "product_id")]


def model_tests(tables: dict[str, DataFrame], margin_bound: float = 100.0) -> DataFrame:
    """Run the model tests over ``tables`` (keyed by model name).

    One aggregate per model counts its not-null failures (and, for
    orders_cleaned, the margin test); each unique test is a grouped count.
    """
    parts = []
    by_model: dict[str, list[str]] = {}
    for model, column in NOT_NULL_TESTS:
        by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        df = tables[model]
        aggs = [F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns]
        entries = [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.lit("not_null").alias("test"), F.col(c).alias("failures")) for c in columns]
        if model == "orders_cleaned":
            m = F.col("profit_margin_pct")
            aggs.append(F.count_if((m > margin_bound) | (m < -margin_bound)).cast("long").alias("_margin"))
            entries.append(
                F.struct(F.lit(model).alias("model"), F.lit("profit_margin_pct").alias("column_name"), F.lit("margin_within_100").alias("test"), F.col("_margin").alias("failures"))
            )
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    for model, column in UNIQUE_TESTS:
        dup = repeated_keys(tables[model], column).agg(F.count(F.lit(1)).cast("long").alias("failures"))
        parts.append(dup.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("unique").alias("test"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def column_profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: nulls, distinct non-null values, shortest and longest value, padded values.

    The table is unpivoted to (column, value) so one grouped aggregate covers
    every column; the distinct count then shuffles on (column, value).
    """
    columns = columns or raw.columns
    long = raw.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], columns, "column_name", "value")
    v = F.col("value")
    prof = long.groupBy("column_name").agg(
        F.count_if(v.isNull()).cast("long").alias("null_count"),
        F.count_distinct(v).cast("long").alias("distinct_count"),
        F.min(F.length(v)).cast("long").alias("min_length"),
        F.max(F.length(v)).cast("long").alias("max_length"),
        F.count_if(is_padded(v)).cast("long").alias("padded_count"),
    )
    return prof


def _duck_bad(cond: str) -> str:
    return f"CAST(count_if(NOT coalesce({cond}, false)) AS BIGINT)"


# DuckDB statement over ``orders_cleaned``: the seven silver checks.
CLEAN_CHECKS_SQL = f"""
SELECT check_name AS "check", failures, failures = 0 AS passed FROM (
  SELECT unnest([
    {{'check_name': 'no_null_order_ids', 'failures': CAST(count_if(order_id IS NULL) AS BIGINT)}},
    {{'check_name': 'no_negative_sales', 'failures': {_duck_bad('sales >= 0')}}},
    {{'check_name': 'no_negative_quantity', 'failures': {_duck_bad('quantity > 0')}}},
    {{'check_name': 'valid_dates', 'failures': {_duck_bad('ship_date >= order_date')}}},
    {{'check_name': 'valid_discount_range', 'failures': {_duck_bad('discount BETWEEN 0 AND 1')}}},
    {{'check_name': 'days_to_ship_positive', 'failures': {_duck_bad('days_to_ship >= 0')}}},
    {{'check_name': 'row_count_above_minimum', 'failures': CAST(CASE WHEN count(*) > {MIN_ROWS} THEN 0 ELSE 1 END AS BIGINT)}}
  ], recursive := true) FROM orders_cleaned
)
"""

# DuckDB statement over ``orders_cleaned``: lines outside +-100 margin.
MARGIN_OUTLIERS_SQL = """
SELECT row_id, order_id, sales, profit, profit_margin_pct FROM orders_cleaned
WHERE profit_margin_pct > 100 OR profit_margin_pct < -100
"""

# DuckDB statement over ``orders_cleaned``: failing lines with the checks they fail.
QUARANTINE_SQL = f"""
SELECT row_id, order_id, failed_checks FROM (
  SELECT row_id, order_id, list_filter([
    CASE WHEN NOT coalesce(sales >= 0, false) THEN 'no_negative_sales' END,
    CASE WHEN NOT coalesce(quantity > 0, false) THEN 'no_negative_quantity' END,
    CASE WHEN NOT coalesce(ship_date >= order_date, false) THEN 'valid_dates' END,
    CASE WHEN NOT coalesce(discount BETWEEN 0 AND 1, false) THEN 'valid_discount_range' END,
    CASE WHEN NOT coalesce(days_to_ship >= 0, false) THEN 'days_to_ship_positive' END
  ], lambda x: x IS NOT NULL) AS failed_checks
  FROM orders_cleaned
) WHERE len(failed_checks) > 0
"""

# DuckDB statement over ``dim_customers`` and ``dim_products``: ids with several rows.
UNIQUE_KEY_CONFLICTS_SQL = """
SELECT 'dim_customers' AS dimension, customer_id AS key_value, count(*) AS dim_rows
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_id, count(*)
FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
"""

# DuckDB statement over ``order_export`` (headers already normalised): the raw checks.
RAW_CHECKS_SQL = f"""
SELECT check_name AS "check", failures, failures = 0 AS passed FROM (
  SELECT unnest([
    {{'check_name': 'file_has_rows', 'failures': CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT)}},
    {{'check_name': 'order_id_column_exists', 'failures': CAST(CASE WHEN (SELECT count(*) FROM information_schema.columns
        WHERE table_name = 'order_export' AND column_name = 'order_id') > 0 THEN 0 ELSE 1 END AS BIGINT)}},
    {{'check_name': 'minimum_row_count', 'failures': CAST(CASE WHEN count(*) > {MIN_ROWS} THEN 0 ELSE 1 END AS BIGINT)}}
  ], recursive := true) FROM order_export
)
"""


def model_tests_sql() -> str:
    """DuckDB statement over views named after the models: the model tests."""
    parts = [
        f"SELECT '{m}' AS model, '{c}' AS column_name, 'not_null' AS test, CAST(count_if({c} IS NULL) AS BIGINT) AS failures FROM {m}"
        for m, c in NOT_NULL_TESTS
    ]
    parts += [
        f"SELECT '{m}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
        for m, c in UNIQUE_TESTS
    ]
    parts.append(
        "SELECT 'orders_cleaned', 'profit_margin_pct', 'margin_within_100', "
        "CAST(count_if(profit_margin_pct > 100 OR profit_margin_pct < -100) AS BIGINT) FROM orders_cleaned"
    )
    return "SELECT model, column_name, test, failures, failures = 0 AS passed FROM (" + "\nUNION ALL\n".join(parts) + ")"


def column_profile_sql(table: str, columns: list[str]) -> str:
    """DuckDB statement profiling every column of ``table``."""
    parts = [
        f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, count(DISTINCT {c}) AS distinct_count, "
        f"CAST(min(length({c})) AS BIGINT) AS min_length, CAST(max(length({c})) AS BIGINT) AS max_length, "
        f"CAST(count_if(regexp_matches({c}, '^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$')) AS BIGINT) AS padded_count FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)
