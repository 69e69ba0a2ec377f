"""Derived order-line measures shared by both cleaning profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shipping-speed buckets by whole days from order to shipment; first match wins.
SAME_DAY, FAST, STANDARD, SLOW = "Same Day", "Fast", "Standard", "Slow"


def shipping_speed(days: Column) -> Column:
    """``Same Day`` at 0, ``Fast`` up to 2 (negatives too), ``Standard`` up to 5, else ``Slow`` (null too)."""
    return F.when(days == 0, SAME_DAY).when(days <= 2, FAST).when(days <= 5, STANDARD).otherwise(SLOW)


def loss_flag(profit: Column) -> Column:
    """True when profit is negative; a null profit is not a loss."""
    return F.coalesce(profit < 0, F.lit(False))


def margin_ratio(profit: Column, sales: Column) -> Column:
    """Unrounded ``profit / sales``; null when sales is 0 or either side is null."""
    return F.when(sales != 0, profit / sales)


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end`` as a long."""
    return F.datediff(end, start).cast("long")
