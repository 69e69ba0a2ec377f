"""New exports, revenue drivers and double customers over invented lines."""

import os
import random

from pyspark.sql import functions as F

from ordermart.operators import drift, drivers, duplicates, merge

from .rows import line, raw_frame


def test_shifted_columns_fail_and_a_drift_at_the_limit_passes(spark):
    old = raw_frame(spark, [line(region="east")] * 9 + [line(region=None)])
    new = raw_frame(spark, [line(region=" EAST ", ship_mode="air", segment="consumer")] * 8 + [line(region="west"), line(region=None)])
    got = {r["column_name"]: tuple(r)[1:] for r in drift.export_drift(old, new).collect()}
    assert got["region"] == (0.1, 1, 0, True)
    assert got["ship_mode"] == (0.8, 1, 0, False) and got["segment"] == (0.0, 0, 0, True)
    for a, b in ((old, new.limit(0)), (old.limit(0), new), (old.limit(0), new.limit(0))):
        rows = drift.export_drift(a, b).collect()
        assert len(rows) == 6 and all(r["drift"] is None and not r["passed"] for r in rows)


def test_revenue_change_splits_into_its_parts(spark):
    def sold(product, year, quantity, sales, **more):
        return {"product_id": product, "order_date": f"2/1/{year}", "ship_date": None, "quantity": quantity, "sales": sales, **more}

    rows = [sold("A", 2017, "2", "20"), sold("A", 2018, "3", "36"), sold("B", 2017, "1", "7"), sold("C", 2018, "1", "5"),
            sold(None, 2018, None, "4"), sold("D", 2017, "-1", "-3"), sold("D", 2018, "1", "3"), sold("A", 2020, "1", None)]
    lines = merge.deduplicated_silver(raw_frame(spark, [line(row_id=str(i), **r) for i, r in enumerate(rows)]))
    got = {r["order_year"]: tuple(r)[2:] for r in drivers.revenue_change_drivers(lines).collect()}
    # A: 3 units at 12 after 2 units at 10. B and D's return are dropped; C, D and the unnamed product are added.
    assert got == {2018: (48.0, 24.0, 6.0, 10.0, 12.0, -4.0), 2019: (0.0, 48.0, 0.0, 0.0, 0.0, -48.0), 2020: (0.0, 0.0, 0.0, 0.0, 0.0, 0.0)}
    assert drivers.revenue_change_drivers(lines.limit(0)).count() == 0


def test_names_match_with_one_letter_left_out_added_replaced_or_moved(spark):
    names = ["Anna Garlin", "garlin, ANNA", "Ana Garlin", "Anna Garlinn", "Anna Gorlin", "Anna Galrin", "Ana Gorlin", "Bo Li", "Bo Lu", "", None]
    sets = [set(r[0] or []) for r in spark.createDataFrame([(n,) for n in names], "n string").select(duplicates.spellings(F.col("n"))).collect()]
    assert [bool(sets[0] & s) for s in sets] == [True] * 6 + [False] * 5
    assert sets[7] == {"boli"} and not sets[7] & sets[8]


def test_ids_join_through_others(spark):
    rows = [(f"C{k:02}", k) for k in range(12)] + [(f"C{k + 1:02}", k) for k in range(11)] + [("D1", 50), ("D2", 50), ("D2", 50)]
    got = {r["customer_id"]: r["customer_group"] for r in duplicates.joined_groups(spark.createDataFrame(rows, "customer_id string, key int")).collect()}
    assert got == {f"C{k:02}": "C00" for k in range(12)} | {"D1": "D1", "D2": "D1"}
