"""Silence alerts and shop visits kept current by streams, over invented arrivals, against plain Python."""

import datetime as dt
import random
from collections import defaultdict

from ordermart.sources.tables import TableStore
from ordermart.streaming import jobs as streams

from .rows import line, raw_frame

DAY, START = dt.timedelta(days=1), dt.date(2017, 1, 1)
EVENTS = "event_id long, ts timestamp, user_id long, event_type string"


def silences_by_hand(orders):
    """(customer, last order, alert, return) for (customer, date) pairs, by counting days one by one."""
    today, found = max(d for _, d in orders), set()
    by_customer = defaultdict(set)
    for customer, day in orders:
        by_customer[customer].add(day)
    for customer, days in by_customer.items():
        days = sorted(days)
        for n in range(4, len(days) + 1):
            last, back = days[n - 1], days[n] if n < len(days) else None
            alert = last
            while (alert - last).days * (n - 1) <= 3 * (last - days[0]).days:
                alert += DAY
            if alert <= (back or today):
                found.add((customer, last, alert, back))
    return found


def test_alerts_follow_late_lines_and_restarts(spark, tmp_path):
    rng = random.Random(4)
    orders = [(f"C-{c}", START + DAY * day) for c in range(12) for day in rng.sample(range(60 + 20 * c), 8)]
    # Regular until day 30; the first batch sees a silence that a line in the second disproves.
    regular = [("C-99", START + DAY * day) for day in (0, 10, 20, 30)]
    orders = regular + orders
    late = [("C-99", START + DAY * 45), ("C-0", None), (None, START)]
    rng.shuffle(orders)
    store, feed, checkpoint = TableStore(spark, str(tmp_path / "wh")), str(tmp_path / "feed"), str(tmp_path / "ckpt")
    seen = []
    for batch in (orders + orders[:9], late):
        rows = [line(row_id=str(i), customer_id=c, order_date=d and f"{d.month}/{d.day}/{d.year}") for i, (c, d) in enumerate(batch)]
        raw_frame(spark, rows).repartition(2).write.mode("append").parquet(feed)
        streams.run_available(streams.silent_customer_alerts(streams.line_stream(spark, feed), store, checkpoint))
        seen += [o for o in batch if None not in o]
        got = [tuple(r) for r in store.read("silent_customer_alerts").collect()]
        assert len(got) == len(set(got)) and set(got) == silences_by_hand(seen)
        assert (("C-99", START + DAY * 30, START + DAY * 61, None) in got) == (batch is not late)


def visits_by_hand(events):
    by_user, found = defaultdict(list), set()
    for event_id, ts, user, kind in events:
        if ts and user is not None:
            by_user[user].append((ts, event_id, kind))
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r[0])
        runs = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - runs[-1][-1][0] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append(row)
        for run in runs:
            bought = [r for r in run if r[2] == "purchase"]
            found.add((user, run[0][0], run[-1][0], len({r[1] for r in run} - {None}), len({r[1] for r in bought} - {None}), min((r[0] for r in bought), default=None)))
    return found


def test_late_events_extend_and_join_visits(spark, tmp_path):
    rng, noon = random.Random(5), dt.datetime(2024, 5, 1, 12)
    minute = dt.timedelta(minutes=1)
    events = [(i, noon + minute * rng.randrange(1500), rng.randrange(4), rng.choice(["view", "purchase", "Purchase", None])) for i in range(150)]
    # User 9 pauses exactly half an hour, then a microsecond longer; user 8's two visits are joined by a late event.
    edge = noon + 30 * minute
    events += [(200, noon, 9, "view"), (201, edge, 9, "purchase"), (202, edge + 30 * minute + dt.timedelta(microseconds=1), 9, "view")]
    events += [(210, noon, 8, "view"), (211, noon + 50 * minute, 8, "purchase"), (None, noon, 7, "purchase"), (212, None, 8, "view"), (213, noon, None, "view")]
    rng.shuffle(events)
    late = [(214, noon + 25 * minute, 8, "view")] + events[:40]
    store, feed, checkpoint = TableStore(spark, str(tmp_path / "wh")), str(tmp_path / "feed"), str(tmp_path / "ckpt")
    seen = []
    for batch in (events, late):
        frame = spark.createDataFrame(batch, EVENTS)
        frame.repartition(2).write.mode("append").parquet(feed)
        streams.run_available(streams.shop_visits(streams.line_stream(spark, feed, schema=frame.schema), store, checkpoint))
        seen += batch
        got = [tuple(r) for r in store.read("shop_visits").collect()]
        assert len(got) == len(set(got)) and set(got) == visits_by_hand(seen)
    assert {tuple(r) for r in streams.visits(spark.createDataFrame(seen, EVENTS)).collect()} == set(got)
