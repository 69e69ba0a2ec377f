import datetime as dt
import os

from pyspark.sql.types import StructField, StructType, TimestampType

from ordermart.operators import merge
from ordermart.operators.gold_update import row_changes
from ordermart.plans.refresh import build_gold
from ordermart.schemas import RAW_COLUMNS, RAW_SCHEMA
from ordermart.sources.tables import TableStore

from .rows import line, raw_frame


def resend_frame(spark, rows):
    schema = StructType(RAW_SCHEMA.fields + [StructField("exported_at", TimestampType())])
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) + (t,) for r, t in rows], schema)


def content(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


T1, T2 = dt.datetime(2025, 1, 2, 1), dt.datetime(2025, 1, 3, 1)


def test_latest_export_wins_whatever_the_order(spark):
    raw = raw_frame(spark, [line(row_id="1"), line(row_id="1"), line(row_id="2", quantity="3")])
    a = resend_frame(spark, [(line(row_id="1", quantity="5"), T1)])
    b = resend_frame(spark, [(line(row_id="1", quantity="7"), T2), (line(row_id="9", order_id="A-9"), T1)])
    state = merge.merge_state(raw)
    ab = merge.merge_resend(merge.merge_resend(state, a), b)
    ba = merge.merge_resend(merge.merge_resend(state, b), a)
    assert content(ab) == content(ba)
    again = merge.merge_resend(ab, b)
    assert content(again) == content(ab)
    silver = {r["row_id"]: r["quantity"] for r in merge.silver_of_state(ab).collect()}
    assert silver == {1: 7, 2: 3, 9: 2}


def test_dropped_version_removes_line(spark):
    raw = raw_frame(spark, [line(row_id="1"), line(row_id="2")])
    resend = resend_frame(spark, [(line(row_id="2", order_id=None), T1)])
    out = merge.upsert_silver_by_row_id(raw, resend)
    assert [r["row_id"] for r in out.collect()] == [1]


def test_change_report(spark):
    raw = raw_frame(spark, [line(row_id="1"), line(row_id="2")])
    resend = resend_frame(spark, [
        (line(row_id="1", quantity="4", sales="200.0"), T1), (line(row_id="1", quantity="4", sales="200.0"), T2),
        (line(row_id="2"), T1), (line(row_id="3"), T1),
    ])
    got = {r["row_id"]: (r["versions"], r["change"], r["changed_columns"]) for r in merge.resend_change_report(raw, resend).collect()}
    assert got == {1: (2, "changed", ["sales", "quantity"]), 2: (1, "unchanged", []), 3: (1, "new", None)}


def test_deduplicated_silver_is_idempotent(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "order_lines_raw.parquet"))
    once = merge.deduplicated_silver(raw)
    assert once.count() == once.select("row_id").distinct().count()
    raw_again = merge.distinct_lines(raw)
    assert content(merge.deduplicated_silver(raw_again)) == content(once)


def test_late_lines_change_only_their_months(spark):
    raw = raw_frame(spark, [line(row_id="1")])
    resend = resend_frame(spark, [(line(row_id="2", order_date="3/1/2016", ship_date="3/2/2016"), T1)])
    before = merge.deduplicated_silver(raw)
    after = merge.upsert_silver_by_row_id(raw, resend)
    got = [tuple(r) for r in merge.late_line_revenue_impact(before, after).collect()]
    assert got == [("EAST", "2016-03", None, 100.0, 100.0)]
    assert set(RAW_COLUMNS) <= set(merge.merge_state(raw).columns)


def test_row_changes_move_hashes_instead_of_rows(spark):
    before = spark.createDataFrame([("a", None), ("b", "b")], "x string, y string")
    after = spark.createDataFrame([(None, "a"), ("b", "b")], "x string, y string")
    changes = row_changes(before, after)
    assert [tuple(r) for r in changes.collect()] == [(1, 1)]
    exchanges = [text for text in changes._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in text]
    assert exchanges and not any("(x#" in text or " y#" in text for text in exchanges)


def test_row_changes_count_repeats_and_equal_nulls(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "b")], "a int, b string")
    after = spark.createDataFrame([(1, None), (1, None), (1, None), (3, "b")], "a int, b string")
    assert [tuple(r) for r in row_changes(before, after).collect()] == [(2, 1)]


def test_superseded_copies_of_a_run_go(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    earlier = TableStore(spark, str(tmp_path / "s"))
    earlier.publish(spark.range(1), "t")
    for n in (2, 3, 4):
        store.publish(spark.range(n), "t")
    store.drop_superseded("t")
    assert store.read("t").count() == 4 and len(os.listdir(tmp_path / "s" / "gold" / "t")) == 2
