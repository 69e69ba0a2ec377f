"""Erasure of inactive customers, over invented lines."""

import os

from ordermart.operators.erasure import without_inactive_customers
from ordermart.plans.erasure import erase_customers, table_summary
from ordermart.sources.tables import CatalogTables

from .rows import line, raw_frame

LINES = [
    line(row_id="1", customer_id="C-1", order_date="1/1/2015"), line(row_id="2", customer_id=" c-1\t", order_date="1/5/2015", sales="7"),
    line(row_id="3", customer_id="C-2", order_date="1/4/2015"), line(row_id="4", customer_id="c-2", order_date="1/6/2015"),
    line(row_id="5", customer_id="C-3", order_date=None), line(row_id="6", customer_id=None, order_date="1/5/2017"),
    line(row_id="7", customer_id="C-1", order_date=None, order_id=None), line(row_id="7", customer_id="C-1", order_date=None, order_id=None),
]


def test_only_customers_past_the_limit_lose_their_data(spark):
    raw = raw_frame(spark, LINES)
    erased = without_inactive_customers(raw)
    got = sorted((r["row_id"], r["customer_id"], r["customer_name"], r["postal_code"], r["sales"]) for r in erased.collect())
    # C-1 ordered 731 days before the latest order, C-2 exactly 730.
    gone = {"1", "2", "7"}
    assert got == sorted((r["row_id"], *(None if r["row_id"] in gone else r[c] for c in ("customer_id", "customer_name", "postal_code")), r["sales"]) for r in LINES), got
    assert erased.exceptAll(without_inactive_customers(erased)).isEmpty() and without_inactive_customers(raw.limit(0)).isEmpty()


def test_no_stored_copy_keeps_erased_values(spark, tmp_path):
    tables = CatalogTables(spark, str(tmp_path / "marts"))
    stored = tables.replace(raw_frame(spark, LINES), "staging_raw_data", "bronze")
    folder = spark.sql("DESCRIBE TABLE EXTENDED bronze.staging_raw_data").filter("col_name = 'Location'").first()["data_type"]
    first = erase_customers(stored, CatalogTables(spark, str(tmp_path / "elsewhere")))
    before = sorted(map(tuple, table_summary(first).collect()), key=str)
    assert "C-1" not in {r[0] for r in spark.read.parquet(folder).select("customer_id").collect()}
    assert not os.path.exists(tmp_path / "elsewhere" / "bronze" / "staging_raw_data")
    again = erase_customers(spark.table("bronze.staging_raw_data"), tables)
    assert sorted(map(tuple, table_summary(again).collect()), key=str) == before and len(before) == 7
