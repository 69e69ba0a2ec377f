"""Put linked documents into the same shard while all shards stay equally full.

Balanced label propagation: documents start in shards dealt out by hash.  In
each round a document asks to move to the shard where most of its neighbours
are, and a shard admits as many as its capacity leaves room for.  At the end
every shard has its exact share of rows: documents without neighbours beside
them fill the gaps, those of one group next to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.ranking import numbered
from ordermart.llm.storage import stored

SHARDS = 24
#: Room for moves where nearly all documents have links; beyond its share a shard gives rows away at the end.
SLACK = 0.2


def text_links(nodes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Edges (a, b) from each node to the first one with the same ``text_key``; groups larger than a shard are cut into parts that fill one each."""
    most = max(nodes.count() // shards, 1)
    groups = nodes.groupBy("text_key").agg(F.min("node").alias("head"), F.count("*").alias("n")).filter("n > 1")
    rows = nodes.select("node", "text_key").join(groups, "text_key")
    parts = numbered(rows.filter(F.col("n") > most).select("node", "text_key"), "text_key", "node", "number")
    parts = parts.select("node", "text_key", F.floor(F.col("number") / most).alias("part"))
    parts = parts.join(parts.groupBy("text_key", "part").agg(F.min("node").alias("head")), ["text_key", "part"])
    both = rows.filter(F.col("n") <= most).select("node", "head").union(parts.select("node", "head"))
    return both.filter("node != head").select(F.col("node").alias("a"), F.col("head").alias("b"))


def propagate(nodes: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Return (node, shard, slot): row counts differ by one at most and slots count from 0 without gaps.

    ``links`` (a, b) may be any graph over ``nodes``.  A document moves to the
    shard with room that holds most of its neighbours, if those are more than
    it has beside it; the lowest shard wins a tie.  Of neighbours that want to
    move, the smallest goes first, so every move brings more links together
    and the rounds end when none is left that would.
    """
    total = nodes.count()
    sides = stored(links.union(links.select("b", "a")).distinct(), "shard-links")
    placed = sides.select(F.col("a").alias("node")).distinct().withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    placed = stored(placed, "shards")
    # Only documents beside a neighbour take room; the others fill the gaps at the end.
    room = max(total // shards, int(placed.count() / shards * (1 + SLACK)) + 1)

    def near(placed: DataFrame) -> DataFrame:
        """(node, shard, there, near): the neighbours of each node in each shard ``there``."""
        counts = sides.join(placed.select(F.col("node").alias("b"), F.col("shard").alias("there")), "b").groupBy(F.col("a").alias("node"), "there").agg(F.count("*").alias("near"))
        return placed.join(counts, "node")

    while True:
        counts = stored(near(placed), "shard-neighbours")
        sizes = {r["shard"]: r["count"] for r in counts.filter("there = shard").groupBy("shard").count().collect()}
        free = F.array(*[F.lit(max(room - sizes.get(s, 0), 0)) for s in range(shards)])
        beside = F.col("there") == F.col("shard")
        best = F.max(F.when(~beside & (free[F.col("there")] > 0), F.struct("near", (-F.col("there")).alias("there"))))
        wishes = counts.groupBy("node").agg(best.alias("best"), F.sum(F.when(beside, F.col("near")).otherwise(0)).alias("own"))
        wishes = stored(wishes.filter("best.near > own").select("node", (-F.col("best.there")).alias("wish")), "shard-wishes")
        if wishes.isEmpty():
            break
        waiting = sides.filter("b < a").join(wishes.select(F.col("node").alias("b")), "b", "left_semi").select(F.col("a").alias("node"))
        asked = numbered(wishes.join(waiting, "node", "left_anti"), "wish", "node", "place")
        moved = asked.filter(F.col("place") < free[F.col("wish")]).select("node", "wish")
        placed = stored(placed.join(moved, "node", "left").select("node", F.coalesce("wish", "shard").alias("shard")), "shards")

    beside = counts.filter("there = shard").select("node", "shard")
    ranked = stored(numbered(beside, "shard", "node", "slot"), "shard-slots")
    share = [total // shards + (s < total % shards) for s in range(shards)]
    limit = F.array(*map(F.lit, share))[F.col("shard")]
    sizes = {r["shard"]: r["count"] for r in ranked.groupBy("shard").count().collect()}
    gaps, start = F.lit(None).cast("struct<shard:int,slot:bigint>"), 0
    number = F.col("number")
    for s in range(shards):
        have = min(sizes.get(s, 0), share[s])
        gap = F.struct(F.lit(s).alias("shard"), (number - start + have).cast("long").alias("slot"))
        gaps = F.when((number >= start) & (number < start + share[s] - have), gap).otherwise(gaps)
        start += share[s] - have
    # Those that found no room beside a neighbour come first and group by group, so they fill gaps together.
    kept = ranked.filter(F.col("slot") < limit).select("node", "shard", "slot")
    first = sides.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("first"))
    spare = nodes.select("node").join(kept, "node", "left_anti").join(first, "node", "left")
    spare = spare.select("node", F.least("node", "first").alias("group"), F.col("first").isNull().cast("int").alias("alone"), F.lit(0).alias("all"))
    spare = numbered(spare, "all", "group", "number", first=F.col("alone"))
    return kept.union(spare.select("node", gaps.alias("to")).select("node", "to.*"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot for every document; equal texts share a shard as far as its room allows."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    nodes = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("text_key")
    ).withColumn("node", F.monotonically_increasing_id())
    nodes = stored(nodes, "shard-nodes")
    placed = propagate(nodes, text_links(nodes))
    return nodes.join(placed, "node").select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
