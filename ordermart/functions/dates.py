"""Date parsing for the two cleaning profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year, month and day with or without a leading zero.
MDY_FORMAT = "M/d/yyyy"
ISO_FORMAT = "yyyy-MM-dd"
# A trailing clock time that the script profile drops before parsing.
TIME_SUFFIX = r"[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?$"


def parse_date_mdy(col: Column, column_name: str = "date") -> Column:
    """Parse month/day/year text; invalid text raises under ANSI mode."""
    return F.to_date(col, MDY_FORMAT)


def parse_date_inferred(col: Column, column_name: str = "date") -> Column:
    """Parse month/day/year or ``YYYY-MM-DD`` text, either optionally followed by a time.

    The time is dropped.  Non-null text matching no form fails the job.
    """
    stripped = F.regexp_replace(col, TIME_SUFFIX, "")
    parsed = F.coalesce(F.try_to_date(stripped, MDY_FORMAT), F.try_to_date(stripped, ISO_FORMAT))
    return F.when(col.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {column_name}: "), col))).otherwise(parsed)


def year_month(col: Column) -> Column:
    """Sortable ``YYYY-MM`` label of a date."""
    return F.date_format(col, "yyyy-MM")


def month_index(col: Column) -> Column:
    """Months since year 0 (year * 12 + month - 1), for calendar-month arithmetic."""
    return (F.year(col) * 12 + F.month(col) - 1).cast("long")
