"""Daily reports and projections over invented lines."""

import datetime as dt
import os
import random

from ordermart.operators import daily, merge

from .rows import line, raw_frame


def silver(spark, rows):
    return merge.deduplicated_silver(raw_frame(spark, [line(row_id=str(i), **r) for i, r in enumerate(rows)]))


def test_orders_wait_until_their_last_line_ships(spark):
    rows = [
        {"order_id": "A", "order_date": "1/1/2017", "ship_date": "1/2/2017", "sales": "10"},
        {"order_id": "A", "order_date": "1/2/2017", "ship_date": "1/4/2017", "sales": None},
        {"order_id": "B", "order_date": "1/3/2017", "ship_date": "1/4/2017", "sales": "5"},
        {"order_id": "C", "order_date": "1/6/2017", "ship_date": "1/7/2017", "sales": "1"},
        {"order_id": "D", "order_date": "1/5/2017", "ship_date": "1/5/2017"},
        {"order_id": "A", "order_date": "1/9/2017", "ship_date": "1/10/2017", "sales": "3", "region": None},
    ]
    got = {(r["region"], r["day"].day): tuple(r)[2:] for r in daily.orders_awaiting_shipment(silver(spark, rows)).collect()}
    assert got == {("EAST", 1): (1, 10.0, 0), ("EAST", 2): (1, 10.0, 1), ("EAST", 3): (2, 15.0, 2), ("EAST", 4): (0, 0.0, None),
                   ("EAST", 5): (0, 0.0, None), ("EAST", 6): (1, 1.0, 0), (None, 9): (1, 3.0, 0)}


def test_missing_and_huge_days_stand_out_and_busy_weekdays_do_not(spark):
    start, rng = dt.date(2017, 1, 2), random.Random(2)
    rows = []
    for k in range(140):
        day = start + dt.timedelta(days=k)
        if k != 60:
            sales = (900 if day.weekday() == 5 else 100) + rng.randint(0, 10) + (5000 if k == 80 else 0)
            rows.append({"order_date": f"{day.month}/{day.day}/{day.year}", "ship_date": None, "sales": str(sales)})
    got = {(r["day"] - start).days: r for r in daily.unusual_revenue_days(silver(spark, rows)).collect()}
    assert len(got) == 140 and {k for k, r in got.items() if r["unusual"]} == {60, 80} and got[60]["revenue"] == 0.0
    assert daily.unusual_revenue_days(silver(spark, rows).limit(0)).count() == 0
