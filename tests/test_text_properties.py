"""The casing and trimming expressions agree with a direct statement of their rules on random text."""

import string

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ordermart.functions.text import WHITESPACE, WORD_DELIMITERS, initcap_delimited, title_case, trim_text

ALPHABET = string.ascii_letters + string.digits + "'éÉøßİı" + WORD_DELIMITERS + WHITESPACE


def by_rule(text: str, starts_word) -> str:
    out, at_start = [], True
    for ch in text:
        out.append((ch.title() if at_start else ch.lower()) if ch.isalpha() else ch)
        at_start = starts_word(ch)
    return "".join(out)


def model_rule(text):
    return by_rule(text, lambda ch: ch in WHITESPACE or ch in WORD_DELIMITERS)


def script_rule(text):
    return by_rule(text, lambda ch: not (ch.isupper() or ch.islower() or ch.istitle()))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40))
def test_casing_and_trim_match_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(initcap_delimited(F.col("s")).alias("m"), title_case(F.col("s")).alias("t"), trim_text(F.col("s")).alias("w")).collect()
    for v, row in zip(values, got):
        assert row["m"] == model_rule(v), v
        assert row["t"] == script_rule(v), v
        assert row["w"] == v.strip(WHITESPACE), v
