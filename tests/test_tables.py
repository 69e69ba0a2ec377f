import os

import pytest

from ordermart.sources.tables import CatalogTables, TableStore, register_views


def test_replace_publishes_whole_snapshots(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    assert not store.exists("t")
    store.replace(spark.range(3), "t")
    store.replace(spark.range(5), "t")
    assert store.read("t").count() == 5
    snapshots = [p for p in os.listdir(tmp_path / "wh" / "gold" / "t") if p.startswith("snapshot-")]
    assert len(snapshots) == 2


def test_unfinished_snapshot_is_not_current(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.replace(spark.range(4), "t")
    # A write stopped before its commit: files but no success marker.
    stopped = tmp_path / "wh" / "gold" / "t" / "snapshot-99999999999999999999-deadbeef"
    stopped.mkdir()
    spark.range(100).write.parquet(str(stopped / "part"))
    assert store.read("t").count() == 4


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path / "wh")).read("nothing")


def test_views_are_queryable(spark):
    register_views({"stg_orders": spark.createDataFrame([("A-1",)], "order_id string")})
    assert spark.sql("SELECT count(*) FROM stg_orders").first()[0] == 1


def test_catalog_tables_are_overwritten_and_read_by_layer(spark, tmp_path):
    tables = CatalogTables(spark, str(tmp_path / "marts"))
    tables.replace(spark.range(3), "kept_lines", "silver")
    tables.replace(spark.range(5), "kept_lines", "silver")
    tables.view("shown_lines", "kept_lines", "silver")
    assert spark.sql("SELECT count(*) FROM silver.shown_lines").first()[0] == 5
    files = [f for f in os.listdir(tmp_path / "marts" / "silver" / "kept_lines") if f.endswith(".parquet")]
    assert sum(spark.read.parquet(str(tmp_path / "marts" / "silver" / "kept_lines" / f)).count() for f in files) == 5


def test_catalog_tables_count_by_order_without_moving_lines(spark, tmp_path):
    tables = CatalogTables(spark, str(tmp_path / "marts"))
    lines = tables.replace(spark.range(90).selectExpr("concat('A-', id % 30) as order_id", "id % 7 as customer"), "bucketed_lines", "silver")
    counts = lines.groupBy("customer", "order_id").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert counts.agg({"count": "sum"}).first()[0] == 90
