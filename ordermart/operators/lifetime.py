"""What active customers are likely to spend in the next twelve months.

Customers buy at their own pace until they drop out for good.  The pace comes
from a customer's order dates and, for those with few, from the average of all
customers; a silence longer than the usual gap speaks for a dropout.  A
projection made a year earlier from the lines known then is compared with the
year that followed, and what it missed as a whole corrects the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numeric import scaled, unscale
from ordermart.operators.ranking import global_running_sum
from ordermart.session import cut_lineage

ACTIVE_DAYS = 180
YEAR = 365
SCHEMA = "as_of date, customer_id string, orders long, revenue double, recency_days long, projected_revenue double, rank long"
#: Order dates assumed at the average pace before the first one is seen.
PRIOR_DATES = 1.0
#: Odds of dropping out after one order date: so many of so many assumed customers.
PRIOR_DROPOUTS, PRIOR_STAYERS = 0.5, 4.0


def history_until(lines: DataFrame, dates: list) -> DataFrame:
    """For each date and customer active then: orders, order dates, spend in cents, first and last date, and later spend."""
    spend = lines.filter("customer_id is not null and order_date is not null").select("customer_id", "order_id", "order_date", scaled(F.col("sales"), 2).alias("cents"))
    # An order date is added up once and then serves every date it counts for.
    days = spend.groupBy("customer_id", "order_id", "order_date").agg(F.sum("cents").alias("cents"))
    as_of = F.explode(F.array(*[F.lit(d) for d in dates])).alias("as_of")
    days = days.select("*", as_of).filter(F.col("order_date") <= F.date_add("as_of", YEAR))
    known = F.col("order_date") <= F.col("as_of")
    rows = days.groupBy("as_of", "customer_id").agg(
        F.count_distinct(F.when(known, F.col("order_id"))).alias("orders"), F.count_distinct(F.when(known, F.col("order_date"))).alias("dates"),
        F.sum(F.when(known, F.col("cents"))).alias("cents"), F.sum(F.when(~known, F.col("cents"))).alias("later_cents"),
        F.min(F.when(known, F.col("order_date"))).alias("first"), F.max(F.when(known, F.col("order_date"))).alias("last"))
    return rows.filter(F.datediff("as_of", "last") <= ACTIVE_DAYS)


def expected_cents(pace_days: Column, date_cents: Column) -> Column:
    """Spend in a year at a customer's pace, times the chance that they still buy.

    ``pace_days`` is the mean gap between order dates over all customers and
    ``date_cents`` their mean spend on one.
    """
    repeats, seen = F.col("dates") - 1, F.datediff("as_of", "first")
    prior_days = PRIOR_DATES * pace_days
    pace = (PRIOR_DATES + repeats) / (prior_days + seen)
    silence = F.pow((prior_days + seen) / (prior_days + F.datediff("last", "first")), PRIOR_DATES + repeats)
    staying = 1 / (1 + PRIOR_DROPOUTS / (PRIOR_STAYERS + repeats) * silence)
    spend = (F.coalesce("cents", F.lit(0)) + PRIOR_DATES * date_cents) / (F.col("dates") + PRIOR_DATES)
    return F.greatest(pace * YEAR * spend * staying, F.lit(0.0))


def projected(rows: DataFrame) -> DataFrame:
    """Add ``expected`` (cents) from the averages of each date's customers."""
    means = rows.groupBy("as_of").agg(
        (F.sum(F.datediff("last", "first") + 1) / F.greatest(F.sum(F.col("dates") - 1), F.lit(1))).alias("pace_days"),
        F.greatest(F.coalesce(F.sum("cents") / F.sum("dates"), F.lit(0.0)), F.lit(0.0)).alias("date_cents"))
    return rows.join(F.broadcast(means), "as_of").withColumn("expected", expected_cents(F.col("pace_days"), F.col("date_cents")))


def customer_lifetime_value(lines: DataFrame) -> DataFrame:
    """Projected revenue of the next 365 days for customers active at the latest order date, and a year before it to test the projection.

    A row uses only lines up to its ``as_of``.  ``rank`` 1 has the largest projection of its date.
    """
    latest = lines.filter("customer_id is not null").agg(F.max("order_date").alias("d")).select("d", F.date_sub("d", YEAR), F.date_sub("d", 2 * YEAR)).first()
    if latest[0] is None:
        return lines.sparkSession.createDataFrame([], SCHEMA)
    rows = cut_lineage(projected(history_until(lines, list(latest))))
    # How far the projection of a year earlier was off; 1 where that year had no customers.
    missed = rows.groupBy(F.date_add("as_of", YEAR).alias("as_of")).agg((F.sum("later_cents") / F.sum("expected")).alias("missed"))
    rows = rows.filter(F.col("as_of") != F.lit(latest[2])).join(F.broadcast(missed), "as_of", "left")
    amount = F.round(F.col("expected") * F.greatest(F.coalesce("missed", F.lit(1.0)), F.lit(0.0))).cast("long")
    rows = rows.select("as_of", "customer_id", "orders", unscale(F.col("cents"), 2).alias("revenue"), F.datediff("as_of", "last").cast("long").alias("recency_days"), amount.alias("amount"))
    placed = global_running_sum(rows, [F.col("as_of"), F.col("amount").desc(), F.col("customer_id")], "amount")
    ahead = placed.groupBy("as_of", "amount").agg(F.min("position").alias("ahead"))
    first = placed.groupBy("as_of").agg(F.min("position").alias("first"))
    ranks = ahead.join(F.broadcast(first), "as_of").select("as_of", "amount", (F.col("ahead") - F.col("first") + 1).alias("rank"))
    return rows.join(ranks, ["as_of", "amount"]).select("as_of", "customer_id", "orders", "revenue", "recency_days", unscale(F.col("amount"), 2).alias("projected_revenue"), "rank")
