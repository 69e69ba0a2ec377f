"""Customer periods and reports through them, over invented lines worked out by hand."""

import datetime as dt
import random

from ordermart.operators.history import customer_history, revenue_by_segment_then_and_now
from ordermart.operators.merge import deduplicated_silver

from .rows import line, raw_frame

# ann lee is a consumer, then corporate, then a consumer again; the name is missing on one date and misspelt on part of another.
LINES = [
    {"row_id": "1", "order_date": "1/5/2017"},
    {"row_id": "2", "order_date": "2/5/2017", "segment": "corporate", "customer_name": None, "sales": "10"},
    {"row_id": "3", "order_date": "2/5/2017", "segment": None, "customer_name": None, "sales": "5", "profit": None},
    {"row_id": "4", "order_date": "3/5/2018", "customer_name": "ann leee", "sales": "1"},
    {"row_id": "5", "order_date": "3/5/2018", "sales": "2"},
    {"row_id": "6", "order_date": None}, {"row_id": "7", "customer_id": None},
    {"row_id": "8", "customer_id": "C-2", "segment": None, "customer_name": None, "sales": None},
]


def day(text):
    return dt.datetime.strptime(text, "%m/%d/%Y").date()


def silver(spark, rows):
    return deduplicated_silver(raw_frame(spark, [line(**r) for r in rows]))


def test_returning_segment_starts_a_new_period(spark):
    want = [
        ("C-1", 1, "Ann Lee", "Consumer", day("1/5/2017"), day("2/4/2017"), False),
        ("C-1", 2, "Ann Lee", "Corporate", day("2/5/2017"), day("3/4/2018"), False),
        ("C-1", 3, "Ann Lee", "Consumer", day("3/5/2018"), None, True),
        ("C-2", 1, None, None, day("1/5/2017"), None, True),
    ]
    for seed in range(3):
        rows = LINES + LINES[:2]
        random.Random(seed).shuffle(rows)
        assert sorted(tuple(r) for r in customer_history(silver(spark, rows)).collect()) == want


def test_late_line_splits_a_period(spark):
    late = {"row_id": "9", "order_date": "1/20/2017", "segment": "home office"}
    periods = [(r["segment"], r["valid_from"], r["valid_to"]) for r in customer_history(silver(spark, LINES + [late])).orderBy("version").collect() if r["customer_id"] == "C-1"]
    assert periods[:3] == [("Consumer", day("1/5/2017"), day("1/19/2017")), ("Home Office", day("1/20/2017"), day("2/4/2017")), ("Corporate", day("2/5/2017"), day("3/4/2018"))]


def test_revenue_counts_every_line_once_under_both_segments(spark):
    lines = silver(spark, LINES)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in revenue_by_segment_then_and_now(lines, customer_history(lines)).collect()}
    assert got == {
        (2017, "Consumer", "Consumer"): (1, 1, 100.0, 25.0), (2017, "Corporate", "Consumer"): (1, 2, 15.0, 25.0),
        (2018, "Consumer", "Consumer"): (1, 2, 3.0, 50.0), (2017, None, None): (1, 1, None, 25.0),
    }
    assert revenue_by_segment_then_and_now(lines.limit(0), customer_history(lines.limit(0))).count() == 0
