"""Find personal data by its form and by the words around it.

Fixed patterns find e-mail and IP addresses, payment cards and phone numbers.
These are the seeds of a bootstrapped extraction: the words before a seed make
a lexical pattern, and patterns and the values they surround form a graph.
Rounds over that graph score each pattern by the share of one kind among its
known values, and each value by its best pattern.  Patterns of high confidence
then mark identifiers that the fixed forms miss, such as a phone number
without its country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]
# A run that no address follows is taken whole (possessively), so long runs cost one pass.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Looks like an identifier but has none of the fixed forms: digits in groups, or a name at a host.
CANDIDATE = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}|[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++")
DIGIT_OR_AT = re.compile(r"[0-9@]")
WORDS_BEFORE = re.compile(r"([^\s]+)\s+([^\s]+)\s*$")
CONTEXT_CHARS = 60
ROUNDS = 3
#: A pattern needs so many different values of one kind, and this share of its known ones.
SUPPORT = 10
CONFIDENCE = 0.9
#: A value of no known kind speaks against a pattern this much; it may be just what the pattern is to find.
UNKNOWN = 0.1

MENTION = "struct<kind:string,start:int,end:int,value:string,context:string>"


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        x = int(d) * (1 + k % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every match, by kind and start; matches that fail their check are dropped."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    found += [("ip", *m.span()) for m in IP.finditer(text) if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def mentions(text: str) -> list[dict]:
    """Seeds and candidates of a text, with their values and the two words before them."""
    if not DIGIT_OR_AT.search(text):
        return []
    spans = fixed_forms(text)
    taken = sorted((a, b) for _, a, b in spans)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            spans.append((None, *m.span()))
    out = []
    for kind, a, b in spans:
        before = WORDS_BEFORE.search(text[max(0, a - CONTEXT_CHARS) : a])
        out.append({"kind": kind, "start": a, "end": b, "value": text[a:b] if "@" in text[a:b] else digits_of(text[a:b]), "context": " ".join(before.groups()).lower() if before else None})
    return out


def all_mentions(docs: DataFrame) -> DataFrame:
    """doc_id and the ``mentions`` of each whole text; null texts have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("context", pa.string())])
        for batch in batches:
            found = [mentions(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "mentions"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, mentions array<{MENTION}>")


def confident_patterns(found: DataFrame, support: int = SUPPORT, confidence: float = CONFIDENCE, rounds: int = ROUNDS) -> DataFrame:
    """(context, kind) of the patterns that single out one kind.

    ``found`` has kind (null for candidates), value and context.  Each round
    scores the patterns from the values known so far and the values from the
    patterns; only grouped sums are shuffled, so a frequent pattern is no
    hot spot.
    """
    graph = found.filter("context is not null").groupBy("context", "value").agg(F.max("kind").alias("kind"))
    graph = stored(graph, "pattern-graph")
    known = graph.filter("kind is not null").select("value", "kind").groupBy("value").agg(F.max("kind").alias("known"))
    for _ in range(rounds):
        values = graph.join(known, "value", "left")
        shares = values.groupBy("context").agg(F.sum(F.when(F.col("known").isNull(), UNKNOWN).otherwise(1.0)).alias("all"), *[F.sum(F.when(F.col("known") == k, 1).otherwise(0)).alias(k) for k in KINDS])
        best = F.greatest(*[F.struct(F.col(k).alias("n"), F.lit(k).alias("kind")) for k in KINDS])
        patterns = shares.select("context", "all", best.alias("best")).filter((F.col("best.n") >= support) & (F.col("best.n") >= confidence * F.col("all")))
        patterns = stored(patterns.select("context", F.col("best.kind").alias("found")), "patterns")
        reached = graph.join(patterns, "context").select("value", F.coalesce("kind", "found").alias("known"))
        known = known.union(reached).groupBy("value").agg(F.max("known").alias("known"))
    return patterns


def personal_data(docs: DataFrame) -> DataFrame:
    """Return doc_id, ``base`` (fixed forms) and ``spans`` (with those found by context) for each row of ``docs``.

    Both are arrays of (rank of the kind, start, end) in code points, sorted.
    """
    rows = stored(all_mentions(docs).withColumn("row", F.monotonically_increasing_id()), "mentions")
    each = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = confident_patterns(each)
    more = each.filter("kind is null").join(patterns, "context").groupBy("row").agg(F.collect_list(F.struct(F.col("found").alias("kind"), "start", "end")).alias("more"))

    def ranked(spans: F.Column) -> F.Column:
        rank = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair])
        return F.sort_array(F.transform(spans, lambda s: F.struct(rank[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))

    base = ranked(F.filter("mentions", lambda m: m["kind"].isNotNull()))
    both = F.sort_array(F.concat("base", F.coalesce(ranked(F.col("more")), F.array())))
    return rows.join(more, "row", "left").withColumn("base", base).select("doc_id", "base", both.alias("spans"))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
