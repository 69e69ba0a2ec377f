"""Reports over a few invented lines, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F
from ordermart.operators.merge import upsert_silver_by_row_id
from ordermart.operators.products import product_rank_change
from ordermart.operators.revenue import profitability_cube, sales_percentiles

from .rows import line, raw_frame


def test_upsert_takes_the_latest_version_and_keeps_other_lines_once(spark):
    raw = raw_frame(spark, [line(row_id="1"), line(row_id="1"), line(row_id="2")])
    versions = [(line(row_id="2", sales="7"), "2020-01-02"), (line(row_id="2", sales="6"), "2020-01-01"), (line(row_id="3", sales="8"), "2020-01-01")]
    frames = [raw_frame(spark, [row]).withColumn("exported_at", F.lit(at).cast("timestamp")) for row, at in versions]
    resend = frames[0].unionByName(frames[1]).unionByName(frames[2])
    assert sorted((r["row_id"], r["sales"]) for r in upsert_silver_by_row_id(raw, resend).collect()) == [(1, 100.0), (2, 7.0), (3, 8.0)]
