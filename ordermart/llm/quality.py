"""Document quality by weak supervision.

Several rules look at a document.  Each votes for good or bad or abstains;
none decides alone.  How reliable a rule is follows from how it agrees with
the others over the whole corpus: expectation-maximisation alternates between
the probability that a document is good, given its votes, and the share of
each vote among good and among bad documents.  It needs only the number of
documents with each combination of votes, so it works on a small table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

WORD_ENDS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3
GOOD, BAD, ABSTAIN = 1, 0, 2
MOST_ROUNDS = 12
#: The rounds end once the share of good documents moves less than this.
SETTLED = 1e-3
#: Documents of prior belief behind each share, so that none becomes 0 or 1.
PRIOR = 1.0


def _neighbours(values: Column, size: Column, n: int) -> Column:
    """Structs (v0, v1, ...) of each ``n`` array elements that follow each other."""
    length = F.greatest(size - (n - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(values, k + 1, length).alias(f"v{k}") for k in range(n)])


def _covered(at: Column) -> Column:
    """How many words the windows starting at the ascending positions ``at`` cover together."""
    steps = F.transform(_neighbours(at, F.size(at), 2), lambda z: F.least(z["v1"] - z["v0"], F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)


def measured(docs: DataFrame) -> DataFrame:
    """Counts over each whole text; a null text counts as empty.

    n_repeat_words counts the words in windows of three that occur twice or
    more in the text, the first occurrence included; n_dup_lines the lines
    with a word that equal an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.filter(F.split(text, WORD_ENDS), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.aggregate("words", F.lit(0), lambda total, w: total + F.length(w)).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        F.transform(lines, lambda x: F.xxhash64(x, F.length(x))).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    starts = F.slice("words", 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)))
    windows = F.transform(starts, lambda w, at: F.xxhash64(w, *[F.get("words", at + k) for k in range(1, WINDOW)]))
    rows = rows.withColumn("windows", windows)
    rows = rows.withColumn("repeats", F.size("windows") > F.size(F.array_distinct("windows")))
    # Sorted by hash, equal windows are neighbours; their places come along.
    ordered = F.sort_array(F.transform("windows", lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
    rows = rows.withColumn("ordered", F.when(F.col("repeats"), ordered))
    twice = F.filter(_neighbours(F.col("ordered"), F.size("ordered"), 2), lambda z: z["v0"]["key"] == z["v1"]["key"])
    rows = rows.withColumn("twice", F.when(F.col("repeats"), twice))
    at = F.concat(F.transform("twice", lambda z: z["v0"]["at"]), F.transform("twice", lambda z: z["v1"]["at"]))
    rows = rows.withColumn("at", F.when(F.col("repeats"), F.sort_array(F.array_distinct(at))))
    return rows.select(
        "doc_id",
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols")],
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("repeats"), _covered(F.col("at"))).otherwise(0).cast("long").alias("n_repeat_words"),
    )


def votes() -> dict[str, Column]:
    """The rules: each votes BAD beyond one limit, GOOD beyond another, and abstains between them."""

    def rule(value: Column, bad: Column, good: Column) -> Column:
        return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    words = F.nullif("n_words", F.lit(0))
    symbols, repeats, lines, length = F.col("n_symbols") / words, F.col("n_repeat_words") / words, F.col("n_dup_lines") / F.nullif("n_lines", F.lit(0)), F.col("word_chars") / words
    return {
        "enough_words": rule(F.col("n_words"), F.col("n_words") < 50, F.col("n_words") >= 100),
        "few_symbols": rule(symbols, symbols > 0.1, symbols < 0.02),
        "few_repeats": rule(repeats, repeats > 0.3, repeats < 0.1),
        "few_equal_lines": rule(lines, lines > 0.3, lines < 0.05),
        "usual_words": rule(length, (length < 2.5) | (length > 12), length.between(3.5, 9)),
    }


def learn(patterns: DataFrame, rules: list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
    """From vote combinations and their ``n``: the share of good documents, and for each rule how
    often its vote is GOOD among good and among bad documents, abstentions left out.

    Only sums over the table of combinations come back from each round.
    """
    share, table = 0.8, {r: (0.9, 0.4) for r in rules}
    for _ in range(MOST_ROUNDS):
        good = posterior(share, table)
        sums = [F.sum(F.col("n") * good).alias("good"), F.sum("n").alias("all")]
        for r in rules:
            for v in (GOOD, BAD):
                hit = F.when(F.col(r) == v, F.col("n")).otherwise(0)
                sums += [F.sum(hit * good).alias(f"{r}{v}good"), F.sum(hit * (1 - good)).alias(f"{r}{v}bad")]
        found = patterns.agg(*sums).first()
        if not found["all"]:
            break
        before, share = share, (found["good"] + 0.8 * PRIOR) / (found["all"] + PRIOR)
        for r in rules:
            shares = [(found[f"{r}{GOOD}{c}"] + start * PRIOR) / (found[f"{r}{GOOD}{c}"] + found[f"{r}{BAD}{c}"] + PRIOR) for c, start in (("good", 0.9), ("bad", 0.4))]
            table[r] = (shares[0], shares[1])
        if abs(before - share) < SETTLED:
            break
    return share, table


def posterior(share: float, table: dict[str, tuple[float, float]]) -> Column:
    """Probability that a document is good, given the vote columns."""
    odds = F.lit(math.log(share / (1 - share)))
    for r, (good, bad) in table.items():
        odds = odds + F.when(F.col(r) == GOOD, math.log(good / bad)).when(F.col(r) == BAD, math.log((1 - good) / (1 - bad))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, votes and verdict for every document.

    Documents with fewer than 50 words, or with more than half of their words
    in repeated windows, fail outright; the others are kept if they are more
    likely good than bad.
    """
    rules = votes()
    rows = measured(spark.read.parquet(f"{data_dir}/documents.parquet"))
    rows = stored(rows.select("*", *[vote.alias(r) for r, vote in rules.items()]), "quality-votes")
    patterns = stored(rows.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    good = posterior(*learn(patterns, list(rules)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select("*", good.alias("quality"), failed.alias("base_failed"), (~failed & (good >= 0.5)).alias("kept"))
