"""Deduplication and merging of re-exported lines by row_id.

The merge state is the raw text of each line together with the export time
of the version applied (null for the original export).  Merging keeps, per
row_id, the version with the latest export time, so it is idempotent and
independent of the order in which re-exports arrive; silver is the cleaning
of that state, which drops a line whose latest version fails the cleaning
rules.  Every step shuffles on row_id only, which has no hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numeric import exact_sum
from ordermart.operators.clean import clean_orders, silver_content
from ordermart.operators.ranking import global_max_before
from ordermart.schemas import RAW_COLUMNS

EXPORTED_AT = "exported_at"


def line_key():
    """row_id compared as an integer."""
    return F.col("row_id").cast("long")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One raw line per row_id (copies of a line are identical)."""
    return raw.withColumn("_key", line_key()).dropDuplicates(["_key"]).drop("_key")


def deduplicated_silver(raw: DataFrame) -> DataFrame:
    """Silver (without loaded_at) over the distinct raw lines: one row per row_id with an order_id."""
    return silver_content(clean_orders(distinct_lines(raw)))


def merge_state(raw: DataFrame) -> DataFrame:
    """The initial merge state of an export: its distinct lines with a null export time."""
    return distinct_lines(raw).select(*RAW_COLUMNS, F.lit(None).cast("timestamp").alias(EXPORTED_AT))


def latest_versions(lines: DataFrame) -> DataFrame:
    """Per row_id, the version with the latest export time (null export time counts as oldest)."""
    payload = F.struct(*[F.col(c) for c in RAW_COLUMNS], F.col(EXPORTED_AT))
    order = F.struct(F.coalesce(F.col(EXPORTED_AT), F.lit("0001-01-01").cast("timestamp")), F.col(EXPORTED_AT).isNotNull())
    chosen = lines.groupBy(line_key().alias("_key")).agg(F.max_by(payload, order).alias("_v"))
    return chosen.select("_v.*")


def merge_resend(state: DataFrame, resend: DataFrame) -> DataFrame:
    """Apply a re-export to the merge state: the latest export time wins per row_id."""
    incoming = resend.select(*RAW_COLUMNS, F.col(EXPORTED_AT).cast("timestamp").alias(EXPORTED_AT))
    return latest_versions(state.unionByName(incoming))


def silver_of_state(state: DataFrame) -> DataFrame:
    """Silver (without loaded_at) of a merge state."""
    return silver_content(clean_orders(state.select(*RAW_COLUMNS)))


def upsert_silver_by_row_id(raw: DataFrame, resend: DataFrame) -> DataFrame:
    """Silver after merging ``resend`` into the distinct lines of ``raw`` by row_id.

    The re-export is reduced to its latest versions first; the raw lines only
    lose the row_ids that it replaces, so unused columns are never read.
    """
    latest = latest_versions(resend.select(*RAW_COLUMNS, EXPORTED_AT)).select(*RAW_COLUMNS)
    return silver_of_state(distinct_lines(lines_named_in(raw, resend, "left_anti")).unionByName(latest))


def lines_named_in(raw: DataFrame, resend: DataFrame, how: str) -> DataFrame:
    """The raw lines whose row_id the re-export has (``left_semi``) or lacks (``left_anti``)."""
    named = resend.select(line_key().alias("_named")).distinct()
    return raw.join(named, raw["row_id"].cast("long") == named["_named"], how)


def resend_change_report(raw: DataFrame, resend: DataFrame) -> DataFrame:
    """For each re-exported row_id: its versions, and whether the chosen one is new, changed or unchanged.

    ``changed_columns`` lists the text columns that differ from the raw line
    (exact comparison, two nulls equal), in export order; null for new lines.
    """
    versions = resend.groupBy(line_key().alias("row_id")).agg(F.count_distinct(EXPORTED_AT).cast("long").alias("versions"))
    chosen = latest_versions(resend.select(*RAW_COLUMNS, EXPORTED_AT)).select(line_key().alias("row_id"), *[F.col(c).alias(f"n_{c}") for c in RAW_COLUMNS])
    original = distinct_lines(lines_named_in(raw, resend, "left_semi")).select(line_key().alias("row_id"), F.lit(True).alias("_seen"), *[F.col(c).alias(f"o_{c}") for c in RAW_COLUMNS])
    joined = chosen.join(versions, "row_id").join(original, "row_id", "left")
    diffs = F.filter(F.array(*[F.when(~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")), F.lit(c)) for c in RAW_COLUMNS]), lambda x: x.isNotNull())
    is_new = F.col("_seen").isNull()
    change = F.when(is_new, "new").when(F.size(diffs) > 0, "changed").otherwise("unchanged")
    return joined.select("row_id", "versions", change.alias("change"), F.when(~is_new, diffs).alias("changed_columns"))


def monthly_region_sales(silver: DataFrame) -> DataFrame:
    """Revenue per (region, order_year_month) over lines with an order date."""
    return (
        silver.filter(F.col("order_date").isNotNull())
        .groupBy("region", "order_year_month")
        .agg(exact_sum(F.col("sales")).alias("revenue"))
    )


def late_line_revenue_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months (per region) whose revenue the merge changes, with revenue before, after and the delta."""
    b = monthly_region_sales(before).withColumnRenamed("revenue", "revenue_before")
    a = monthly_region_sales(after).withColumnRenamed("revenue", "revenue_after")
    cond = [b["region"].eqNullSafe(a["region"]), b["order_year_month"].eqNullSafe(a["order_year_month"])]
    joined = b.join(a, cond, "full_outer").select(
        F.coalesce(b["region"], a["region"]).alias("region"),
        F.coalesce(b["order_year_month"], a["order_year_month"]).alias("order_year_month"),
        "revenue_before",
        "revenue_after",
    )
    delta = F.round((F.coalesce(F.col("revenue_after"), F.lit(0.0)) - F.coalesce(F.col("revenue_before"), F.lit(0.0))) * 100) / 100.0 + F.lit(0.0)
    return joined.filter(~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))).withColumn("delta", delta)


# DuckDB statements used to test the merges.  LATEST_RESEND_SQL reads
# ``order_lines_resend``; MERGED_LINES_SQL also reads ``order_lines_raw``.
_RAW_LIST = ", ".join(RAW_COLUMNS)

DISTINCT_RAW_SQL = f"SELECT DISTINCT {_RAW_LIST} FROM order_lines_raw"

LATEST_RESEND_SQL = f"""
SELECT {_RAW_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY CAST(row_id AS BIGINT) ORDER BY exported_at DESC) AS rn
  FROM order_lines_resend
) WHERE rn = 1
"""

MERGED_LINES_SQL = f"""
SELECT {_RAW_LIST} FROM ({DISTINCT_RAW_SQL})
WHERE CAST(row_id AS BIGINT) NOT IN (SELECT CAST(row_id AS BIGINT) FROM order_lines_resend)
UNION ALL
{LATEST_RESEND_SQL}
"""

RESEND_CHANGE_REPORT_SQL = f"""
SELECT CAST(n.row_id AS BIGINT) AS row_id, v.versions,
  CASE WHEN o.row_id IS NULL THEN 'new'
       WHEN len(list_filter([{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in RAW_COLUMNS)}], lambda x: x IS NOT NULL)) > 0 THEN 'changed'
       ELSE 'unchanged' END AS change,
  CASE WHEN o.row_id IS NOT NULL THEN list_filter([{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in RAW_COLUMNS)}], lambda x: x IS NOT NULL) END AS changed_columns
FROM ({LATEST_RESEND_SQL}) n
JOIN (SELECT CAST(row_id AS BIGINT) AS rid, count(DISTINCT exported_at) AS versions FROM order_lines_resend GROUP BY 1) v
  ON v.rid = CAST(n.row_id AS BIGINT)
LEFT JOIN ({DISTINCT_RAW_SQL}) o ON CAST(o.row_id AS BIGINT) = CAST(n.row_id AS BIGINT)
"""

LATE_LINE_REVENUE_IMPACT_SQL = """
SELECT coalesce(b.region, a.region) AS region, coalesce(b.order_year_month, a.order_year_month) AS order_year_month,
  b.revenue AS revenue_before, a.revenue AS revenue_after,
  round((coalesce(a.revenue, 0) - coalesce(b.revenue, 0)) * 100) / 100.0 + 0.0 AS delta
FROM (SELECT region, order_year_month, sum(CAST(round(sales * 100) AS BIGINT)) / 100.0 + 0.0 AS revenue
      FROM before_silver WHERE order_date IS NOT NULL GROUP BY ALL) b
FULL OUTER JOIN (SELECT region, order_year_month, sum(CAST(round(sales * 100) AS BIGINT)) / 100.0 + 0.0 AS revenue
      FROM after_silver WHERE order_date IS NOT NULL GROUP BY ALL) a
  ON b.region IS NOT DISTINCT FROM a.region AND b.order_year_month = a.order_year_month
WHERE b.revenue IS DISTINCT FROM a.revenue
"""


LATE_ARRIVAL_DAYS = 30


def late_arrival_lines(raw: DataFrame, min_days: int = LATE_ARRIVAL_DAYS) -> DataFrame:
    """Lines whose order date is at least ``min_days`` older than every earlier-exported line's latest.

    Export order is row_id order; ``latest_before`` is the latest order date
    among the distinct lines exported before this one, and ``delay_days`` how
    far this line's order date lags it.  Sizes the late-line problem that the
    re-export merges repair.
    """
    silver = deduplicated_silver(raw).select("row_id", "order_id", "order_date")
    epoch = F.lit("1970-01-01").cast("date")
    days = silver.withColumn("_day", F.datediff("order_date", epoch).cast("long"))
    ranked = global_max_before(days, [F.col("row_id").asc()], "_day")
    latest = F.date_add(epoch, F.col("max_before").cast("int"))
    delay = (F.col("max_before") - F.col("_day")).cast("long")
    return ranked.filter(delay >= min_days).select("row_id", "order_id", "order_date", latest.alias("latest_before"), delay.alias("delay_days"))


# DuckDB statement over ``orders_cleaned`` (the distinct lines): late arrivals.
LATE_ARRIVAL_LINES_SQL = f"""
SELECT row_id, order_id, order_date, latest_before, CAST(date_diff('day', order_date, latest_before) AS BIGINT) AS delay_days
FROM (SELECT row_id, order_id, order_date,
        max(order_date) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM orders_cleaned)
WHERE date_diff('day', order_date, latest_before) >= {LATE_ARRIVAL_DAYS}
"""
