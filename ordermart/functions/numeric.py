"""Rounding and exact fixed-point aggregation of monetary doubles.

Amounts arrive as text and are rounded as decimals, so that an exact half such
as 139.0450 is one.  Ratios of doubles have no exact halves to keep; they are
rounded as ``x * 100`` in binary, like in most SQL engines.  Sums and
means of values that already carry ``n`` decimal places are computed on
scaled longs, which makes them exact and independent of partitioning and
summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Types in which text amounts and shares are rounded and multiplied without loss.
AMOUNT, SHARE = "decimal(24,8)", "decimal(12,8)"


def round_half_away(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero; never returns -0.0."""
    scale = 10.0**places
    return F.round(col * scale) / scale + F.lit(0.0)


def scaled(col: Column, places: int) -> Column:
    """A value with ``places`` decimals as an exact long count of units."""
    return F.round(col * (10.0**places)).cast("long")


def sum_scaled(col: Column, places: int) -> Column:
    """Exact sum, in units of 10**-places, of values with ``places`` decimals."""
    return F.sum(scaled(col, places))


def unscale(units: Column, places: int) -> Column:
    """Turn a long count of 10**-places units back into a double."""
    return units.cast("double") / (10.0**places) + F.lit(0.0)


def exact_sum(col: Column, places: int = 2) -> Column:
    """Sum of values with ``places`` decimals, exact; null when all are null."""
    return unscale(sum_scaled(col, places), places)


def exact_mean(col: Column, places_in: int, places_out: int) -> Column:
    """Mean of non-null values with ``places_in`` decimals, rounded half away to ``places_out``.

    Null when every value is null.
    """
    units = sum_scaled(col, places_in).cast("double")
    count = F.count(col).cast("double")
    ratio = F.try_divide(units * (10.0**places_out), count * (10.0**places_in))
    return F.round(ratio) / (10.0**places_out) + F.lit(0.0)


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away; null when the denominator is 0 or null."""
    return round_half_away(F.try_divide(numerator.cast("double"), denominator.cast("double")), places)


def exact_sum_rounded(col: Column, places_in: int, places_out: int) -> Column:
    """Sum of values with ``places_in`` decimals, rounded half away to ``places_out`` (<= ``places_in``)."""
    units = sum_scaled(col, places_in).cast("double")
    return F.round(units / (10.0 ** (places_in - places_out))) / (10.0**places_out) + F.lit(0.0)
