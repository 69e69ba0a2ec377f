"""Block urls by rules, and by a tree of path templates where no rule fits.

Each host has a tree of paths.  Path segments that hold many different values,
such as page numbers, become wildcards, so that urls of one kind share a
template.  Sibling templates whose share of bad urls doesn't differ by more
than chance are judged together.  A template is rejected when most of its urls
are labelled bad; a few assumed good ones keep small templates from being
rejected on one or two urls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host and path prefix, and what happens to urls below them; the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words in a host or path that label a url as bad.
BAD_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam")
#: A segment stays as it is if so many urls of its host have it in that place, and this share of them.
LEAST_URLS = 5
LEAST_SHARE = 0.02
#: Urls assumed in every template beside its own, and how many of them are bad.
ASSUMED, ASSUMED_BAD = 4.0, 0.4
#: Shares of bad urls further apart than so many standard errors differ by more than chance.
ERRORS = 2.0
#: Tasks that the urls of one host are spread over when a table of hosts is joined.
SPREAD = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.coalesce(F.regexp_extract(url, pattern, 1), F.lit("")), UPPER, LOWER), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a parent of it and whose path starts the url's; null if none."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        found = F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}"), F.lit(rule)).otherwise(found)
    return found


def joined_evenly(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with a small row for each key, repeated so that a frequent key is spread over ``SPREAD`` tasks."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)))
    table = table.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return rows.join(table, [*keys, "part"], "left").drop("part")


def with_template(urls: DataFrame) -> DataFrame:
    """Add ``template``: the path with ``*`` for segments whose value is rare in its place on the host."""
    segments = urls.select("host", F.posexplode(F.split("path", "/")).alias("place", "segment"))
    values = segments.groupBy("host", "place", "segment").count()
    totals = values.groupBy("host", "place").agg(F.sum("count").alias("total"))
    # Only values frequent enough go into the join.
    frequent = values.filter(F.col("count") >= LEAST_URLS).join(totals, ["host", "place"]).filter(F.col("count") >= LEAST_SHARE * F.col("total"))
    fixed = frequent.groupBy("host").agg(F.collect_set(F.concat_ws("/", "place", "segment")).alias("fixed"))
    known = F.coalesce("fixed", F.array().cast("array<string>"))
    parts = F.transform(F.split("path", "/"), lambda s, at: F.when((s == "") | F.array_contains(known, F.concat_ws("/", at, s)), s).otherwise("*"))
    return joined_evenly(urls, fixed, ["host"]).withColumn("template", F.array_join(parts, "/")).drop("fixed")


def rejected_templates(urls: DataFrame) -> DataFrame:
    """(host, template) of the templates to reject, from urls with ``bad`` (1, 0, or null without a label)."""
    counts = urls.groupBy("host", "template").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad")).filter("n > 0")
    by_share = Window.partitionBy("host").orderBy(F.col("bad") / F.col("n"), "template")
    before_n, before_bad = F.lag("n").over(by_share), F.lag("bad").over(by_share)
    both = (F.col("bad") + before_bad) / (F.col("n") + before_n)
    error = F.sqrt(both * (1 - both) * (1 / F.col("n") + 1 / before_n))
    counts = counts.withColumn("apart", (F.col("bad") / F.col("n") - before_bad / before_n > ERRORS * error).cast("int"))
    counts = counts.withColumn("branch", F.sum(F.coalesce("apart", F.lit(0))).over(by_share))
    branch = Window.partitionBy("host", "branch")
    purity = (F.sum("bad").over(branch) + ASSUMED_BAD) / (F.sum("n").over(branch) + ASSUMED)
    return counts.withColumn("purity", purity).filter("purity > 0.5").select("host", "template")


def judged(pages: DataFrame, rules: dict[str, str] | None = None, bad_words: tuple[str, ...] = BAD_WORDS) -> DataFrame:
    """Return page_id, host, path, rule, template and verdict (allow or block) for each row of ``pages``.

    A rule's verdict stands; it also labels its urls for the templates.  Other
    urls are labelled by ``bad_words``.  A null url, or one without ``://``,
    has an empty host and path and belongs to the template of such urls.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    words = rf"(^|[^a-z])({'|'.join(bad_words)})([^a-z]|$)"
    bad = F.when(decided.isNotNull(), decided == "block").otherwise(F.concat("host", F.lower("path")).rlike(words))
    urls = stored(with_template(urls.withColumn("decided", decided).withColumn("bad", bad.cast("int"))), "url-templates")
    rejected = rejected_templates(urls).withColumn("rejected", F.lit(True))
    verdict = F.coalesce("decided", F.when(F.col("rejected"), "block").otherwise("allow"))
    return joined_evenly(urls, rejected, ["host", "template"]).select("page_id", "host", "path", "rule", "template", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule, template and verdict of every page's url."""
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet"))
