import os

import pytest
from pyspark.sql import functions as F
from ordermart.operators.dimensions import dim_products
from ordermart.operators.facts import fact_profitability, fact_sales
from ordermart.operators.quality import GateFailed, enforce, model_tests, raw_checks, unique_key_conflicts
from ordermart.plans import refresh
from ordermart.schemas import RAW_COLUMNS
from ordermart.sources.export import infer_types, normalize_columns, read_export_csv, text_export
from ordermart.sources.tables import CatalogTables, TableStore, read_input

from .rows import line, raw_frame


@pytest.mark.parametrize("n,failed", [(0, {"file_has_rows", "minimum_row_count"}), (1000, {"minimum_row_count"}), (1001, set())])
def test_raw_gate_row_counts(spark, n, failed):
    df = spark.range(n).select(F.col("id").cast("string").alias("row_id"), F.lit("A").alias("order_id"))
    report = raw_checks(df).collect()
    assert {r["check"] for r in report if not r["passed"]} == failed


def test_raw_gate_needs_order_id(spark):
    df = spark.range(5).select(F.col("id").cast("string").alias("row_id"))
    with pytest.raises(GateFailed) as err:
        enforce(raw_checks(df), "bronze")
    assert err.value.failed == ["order_id_column_exists", "minimum_row_count"]


def test_header_normalisation_and_collisions(spark):
    df = spark.createDataFrame([("1", "x")], "`Row ID` string, `Sub-Category` string")
    assert normalize_columns(df).columns == ["row_id", "sub_category"]
    clash = spark.createDataFrame([("1", "x")], "`Row ID` string, `row-id` string")
    with pytest.raises(ValueError):
        normalize_columns(clash)


def test_latin1_csv_round_trip(spark, tmp_path):
    # An invented export file: a Latin-1 accent, a quoted field with a comma and
    # doubled quotes, a postal code with a leading zero, and a null token.
    header = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
    body = '1,A-1,1/5/2017,1/6/2017,Ground,C-1,Ren\xe9 Roy,Consumer,France,Lyon,Rh\xf4ne,01040,East,P-1,Furniture,Racks,"Rack, 12"" wide, red",10.5,1,0,NA'
    path = tmp_path / "export.csv"
    path.write_bytes((header + "\n" + body + "\n").encode("latin-1"))
    bronze = text_export(read_export_csv(spark, str(path)))
    assert bronze.columns == RAW_COLUMNS
    (row,) = bronze.collect()
    assert row["customer_name"] == "René Roy" and row["product_name"] == 'Rack, 12" wide, red'
    assert row["postal_code"] == "01040" and row["profit"] is None
    types = {r["column_name"]: r["inferred_type"] for r in infer_types(bronze).collect()}
    assert types["postal_code"] == "bigint" and types["profit"] == "double" and types["order_date"] == "string"


def test_ingest_gate_writes_nothing_on_failure(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    small = raw_frame(spark, [line()])
    with pytest.raises(GateFailed):
        refresh.ingest_bronze(small, store)
    assert not store.exists("staging_raw_data", "bronze")
    refresh.ingest_bronze(small, store, min_rows=0)
    refresh.ingest_bronze(small, store, min_rows=0)
    assert store.read("staging_raw_data", "bronze").count() == 1


def test_clean_gate_keeps_previous_silver(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    good = raw_frame(spark, [line(row_id="1"), line(row_id="2")])
    refresh.clean_to_silver(good, store, min_rows=1)
    bad = raw_frame(spark, [line(row_id="3", quantity="0"), line(row_id="4", discount="2")])
    with pytest.raises(GateFailed) as err:
        refresh.clean_to_silver(bad, store, min_rows=1)
    assert set(err.value.failed) == {"no_negative_quantity", "valid_discount_range"}
    assert sorted(r["row_id"] for r in store.read("orders_cleaned", "silver").collect()) == [1, 2]


def test_full_refresh_stops_at_failed_gate(spark, tmp_path, data_dir):
    store = TableStore(spark, str(tmp_path / "wh"))
    raw = spark.read.parquet(os.path.join(data_dir, "order_lines_raw.parquet"))
    result = refresh.full_refresh(raw, store)
    stages = {r["stage"] for r in result.checks}
    assert stages == {"bronze", "silver"} and result.failed_stage == "silver" and not result.succeeded
    assert store.exists("staging_raw_data", "bronze") and not store.exists("orders_cleaned", "silver")


def test_full_refresh_runs_tests_after_gold(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    rows = [line(row_id=str(i), order_id=f"A-{i // 3}") for i in range(1, 1202)]
    result = refresh.full_refresh(raw_frame(spark, rows), store)
    assert result.succeeded and len([r for r in result.checks if r["stage"] == "gold"]) == 15
    assert store.read("fact_profitability").count() == 1
    audit = {a["stage"]: a for a in result.audit}
    assert audit["silver"]["rows_written"] == 1201 and audit["bronze"]["columns"] == RAW_COLUMNS


def test_restart_after_stop_matches_uninterrupted_run(spark, tmp_path, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "order_lines_raw.parquet"))
    clean_store = TableStore(spark, str(tmp_path / "once"))
    once = refresh.restartable_refresh(raw, clean_store, run_id="r1")
    store = TableStore(spark, str(tmp_path / "stopped"))
    for stage in ["bronze", "dim_products", "fact_sales"]:
        with pytest.raises(refresh.StoppedAt):
            refresh.restartable_refresh(raw, store, run_id="r2", stop_after=stage)
    again = refresh.restartable_refresh(raw, store, run_id="r2")
    def content(df):
        return sorted((tuple(r) for r in df.drop("loaded_at").collect()), key=str)

    for name in once:
        assert content(once[name]) == content(again[name]), name
    assert again["bronze"].count() == raw.count()


def test_resumed_run_ignores_what_another_run_published(spark, tmp_path, small_dir):
    raw = read_input(spark, small_dir, "order_lines_raw")
    store = TableStore(spark, str(tmp_path / "wh"))
    expected = refresh.restartable_refresh(raw, TableStore(spark, str(tmp_path / "once")), run_id="only")
    with pytest.raises(refresh.StoppedAt):
        refresh.restartable_refresh(raw, store, run_id="first", stop_after="bronze")
    refresh.restartable_refresh(raw.limit(100), store, run_id="second")
    resumed = refresh.restartable_refresh(raw, store, run_id="first")
    for name, df in expected.items():
        assert resumed[name].count() == df.count(), name
    assert store.read("staging_raw_data", "bronze").count() == raw.count()


def test_failed_gate_leaves_silver_and_names_the_checks(spark, tmp_path, small_dir):
    store = TableStore(spark, str(tmp_path / "wh"))
    rows, failed = refresh.gated_silver(read_input(spark, small_dir, "order_lines_raw"), store, min_rows=1)
    assert "valid_dates" in failed and rows.count() > 0
    assert not store.exists("orders_cleaned", "silver")


def test_daily_refresh_reads_latin1_csv_to_tested_gold(spark, tmp_path):
    # Made-up order lines in the spelling of the store's export.
    headers = ["Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name", "Segment", "Country", "City", "State",
               "Postal Code", "Region", "Product ID", "Category", "Sub-Category", "Product Name", "Sales", "Quantity", "Discount", "Profit"]
    line = '{0},SO-{0},1/2/2024,1/4/2024,Standard,CU-1,Zoé Müller,Retail,US,Reno,Nevada,01234,West,PR-{0},Toys,Games,"Board ""Go"", large",10.50,2,0.1,{1}'
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, rows in (("a", [(1, "2.25"), (2, "NA")]), ("b", [(3, "-1.00")])):
        text = "\r\n".join([",".join(headers), *[line.format(*r) for r in rows]]) + "\r\n"
        (folder / f"{name}.csv").write_bytes(text.encode("latin-1"))
    relations, tests = refresh.daily_refresh(spark, str(folder), CatalogTables(spark, str(tmp_path / "marts")), min_rows=2)
    totals = {(r["layer"], r["table_name"]): (r["row_count"], r["total_profit"]) for r in refresh.relation_totals(relations).collect()}
    assert totals["bronze", "stg_orders"] == (3, None) and totals["silver", "orders_cleaned"] == (3, 1.25) and totals["gold", "fact_sales"] == (3, 1.25)
    assert spark.sql("SELECT postal_code, product_name FROM silver.orders_cleaned").first() == ("01234", 'Board "Go", large')
    assert tests.count() == 15
