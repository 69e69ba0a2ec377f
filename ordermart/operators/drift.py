"""Compare the mix of values in a new export with the lines loaded so far."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numeric import round_half_away
from ordermart.functions.text import WHITESPACE_CLASS, trim_text
from ordermart.sources.export import NULL_TOKENS

MIXED_COLUMNS = ["ship_mode", "segment", "country", "region", "category", "sub_category"]
MAX_DRIFT = 0.1


def _value_counts(lines: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) for every value, trimmed and in lower case; null is a value.

    Equal combinations of values are counted first, so that lines are not
    copied for each column.
    """
    combined = lines.groupBy(*[F.lower(trim_text(F.col(c))).alias(c) for c in columns]).agg(F.count("*").alias("n"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return combined.select(F.inline(values), "n").groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def export_drift(loaded: DataFrame, export: DataFrame, columns: list[str] = MIXED_COLUMNS, limit: float = MAX_DRIFT) -> DataFrame:
    """How far the shares of each column's values moved from ``loaded`` to ``export``: one row per column.

    ``drift`` is the part of the lines that would need another value for both
    mixes to agree.  A column passes with a drift of at most ``limit``; without
    lines on either side nothing can be compared, and every column fails.
    """
    none = F.lit(0).cast("long")
    before = _value_counts(loaded, columns).select("column_name", "value", F.col("n").alias("before"), none.alias("now"))
    now = _value_counts(export, columns).select("column_name", "value", none.alias("before"), F.col("n").alias("now"))
    # A row without lines keeps every column in the report when a table is empty.
    anchors = loaded.sparkSession.createDataFrame([(c, None, 0, 0) for c in columns], before.schema)
    values = reduce(DataFrame.union, [before, now, anchors]).groupBy("column_name", "value").agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    totals = values.groupBy("column_name").agg(F.sum("before").alias("all_before"), F.sum("now").alias("all_now"))
    # Shares are compared as whole numbers over a common denominator, so that a drift at the limit passes.
    whole = "decimal(19,0)"
    moved = F.abs(F.col("now").cast(whole) * F.col("all_before").cast(whole) - F.col("before").cast(whole) * F.col("all_now").cast(whole))
    known = F.col("value").isNotNull()
    compared = values.join(totals, "column_name").groupBy("column_name", "all_before", "all_now").agg(
        F.sum(moved).cast("double").alias("moved"),
        F.count_if(known & (F.col("before") == 0)).alias("new_values"),
        F.count_if(known & (F.col("now") == 0)).alias("missing_values"),
    )
    drift = F.try_divide("moved", 2 * F.col("all_before").cast("double") * F.col("all_now").cast("double"))
    return compared.withColumn("exact", drift).select(
        "column_name", round_half_away(F.col("exact"), 4).alias("drift"), "new_values", "missing_values", F.coalesce(F.col("exact") <= limit, F.lit(False)).alias("passed")
    )


def _sql_values(table: str, kept: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, lower(regexp_replace({kept.format(c)}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')) AS value FROM {table}" for c in MIXED_COLUMNS
    )


_TOKENS = ", ".join(f"'{t}'" for t in NULL_TOKENS)

# DuckDB statement over the two exports: each value's share on either side, side by side.
EXPORT_DRIFT_SQL = f"""
WITH before AS (SELECT column_name, value, count(*) AS n FROM ({_sql_values("order_lines_raw", "{}")}) GROUP BY ALL),
now AS (SELECT column_name, value, count(*) AS n FROM ({_sql_values("order_export", f"CASE WHEN {{0}} NOT IN ({_TOKENS}) THEN {{0}} END")}) GROUP BY ALL),
shares AS (
  SELECT coalesce(b.column_name, e.column_name) AS column_name, coalesce(b.value, e.value) AS value, b.n AS b, e.n AS e,
    abs(coalesce(b.n, 0) / (SELECT count(*) FROM order_lines_raw) - coalesce(e.n, 0) / (SELECT count(*) FROM order_export)) AS moved
  FROM before b FULL JOIN now e ON b.column_name = e.column_name AND b.value IS NOT DISTINCT FROM e.value
)
SELECT column_name, round(sum(moved) / 2, 4) AS drift, count_if(value IS NOT NULL AND b IS NULL) AS new_values,
  count_if(value IS NOT NULL AND e IS NULL) AS missing_values, sum(moved) / 2 <= {MAX_DRIFT} AS passed
FROM shares GROUP BY column_name
"""
