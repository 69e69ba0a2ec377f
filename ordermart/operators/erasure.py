"""Take the personal data of customers who left off their order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import parse_date_mdy
from ordermart.functions.text import WHITESPACE_CLASS, trim_text

PERSONAL_COLUMNS = ["customer_id", "customer_name", "postal_code"]
INACTIVE_DAYS = 730


def without_inactive_customers(raw: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """Raw lines with the personal columns emptied for customers whose latest order is over ``days`` days old.

    Age counts back from the latest order of all lines.  Ids that differ in
    case or padding are one customer.  Customers without any order date stay,
    and so do all lines and their amounts; a second run changes nothing.

    A customer with a later line is active, so only lines past the limit or
    without a date are looked up; the others stay where they are.
    """
    ordered = parse_date_mdy(F.col("order_date"), "order_date")
    customer = F.lower(trim_text(F.col("customer_id")))
    latest = raw.agg(F.max(ordered)).scalar()
    last = raw.filter("customer_id is not null").groupBy(customer.alias("_customer")).agg(F.max(ordered).alias("_last"))
    left = last.filter(F.datediff(latest, F.col("_last")) > days).select("_customer")
    doubtful = F.col("customer_id").isNotNull() & F.coalesce(F.datediff(latest, ordered) > days, F.lit(True))
    marked = raw.filter(doubtful).join(left, customer == F.col("_customer"), "left")
    erased = marked.select(*[F.when(F.col("_customer").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in raw.columns])
    return raw.filter(~doubtful).union(erased)


# DuckDB statement over ``order_lines_raw`` returning the lines after the erasure.
ERASED_LINES_SQL = f"""
WITH dated AS (
  SELECT *, lower(regexp_replace(customer_id, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')) AS customer, strptime(order_date, '%m/%d/%Y')::DATE AS ordered FROM order_lines_raw
), aged AS (
  SELECT *, customer IS NOT NULL AND coalesce(date_diff('day', max(ordered) OVER (PARTITION BY customer), max(ordered) OVER ()) > {INACTIVE_DAYS}, false) AS gone FROM dated
)
SELECT * EXCLUDE (customer, ordered, gone) REPLACE ({", ".join(f"CASE WHEN NOT gone THEN {c} END AS {c}" for c in PERSONAL_COLUMNS)}) FROM aged
"""
