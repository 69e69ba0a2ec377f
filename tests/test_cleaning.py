import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.functions.text import initcap_delimited, title_case, trim_text
from ordermart.operators.quality import clean_checks, quarantine_lines

STAMP = dt.datetime(2024, 1, 1, 12, 0, 0)


def test_text_functions_on_nulls_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("  a  b ",), ("ÉCOLE-du monde",)], "s string")
    got = df.select(trim_text(F.col("s")).alias("t"), initcap_delimited(F.col("s")).alias("i"), title_case(F.col("s")).alias("c")).collect()
    assert [tuple(r) for r in got] == [(None, None, None), ("", "", ""), ("a  b", "  A  B ", "  A  B "), ("ÉCOLE-du monde", "École-Du Monde", "École-Du Monde")]
