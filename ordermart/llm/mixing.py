"""Interleave sources so that every prefix of the corpus follows target weights.

Each source is cut into blocks of equal size.  As in proportionate-fair (Pfair)
scheduling, block j of a source with weight w may not start before slot
floor(j / w) and must be placed by slot ceil((j + 1) / w); the released block
with the earliest deadline takes the next slot.  The schedule repeats once every
source has had a whole number of blocks, so one such cycle is worked out and
every block finds its slot by arithmetic.  Weights without a short common cycle
are replaced by the nearest ones that have one.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.ranking import numbered
from ordermart.llm.storage import whole_row

BLOCK_ROWS = 16
#: Slots in a cycle at most.
CYCLE = 50_000
TEMPER = 0.5


def whole_shares(weights: dict[str, float], longest: int) -> dict[str, int]:
    """Blocks of each source in one cycle: the length up to ``longest`` at which whole blocks meet the weights best.

    A third is met exactly by cycles of three.  A source too small for one
    block in the longest cycle gets one all the same.
    """
    names = sorted(weights)
    exact = np.array([weights[s] for s in names], dtype=float)
    exact = exact / exact.sum()
    best, error = None, np.inf
    step = max(1, 1_000_000 // len(names))
    for start in range(len(names), longest + 1, step):
        lengths = np.arange(start, min(start + step, longest + 1))[:, None]
        blocks = np.rint(lengths * exact)
        off = np.abs(blocks / lengths - exact).max(axis=1)
        off[(blocks.sum(axis=1) != lengths[:, 0]) | (blocks.min(axis=1) < 1)] = np.inf
        # Rounding noise must not make a longer cycle win over an equally good shorter one.
        k = int(np.argmax(off <= off.min() + 1e-15))
        if off[k] < error - 1e-15:
            best, error = blocks[k], off[k]
    if best is None:
        best = np.maximum(np.rint(longest * exact), 1)
    return {s: int(n) for s, n in zip(names, best)}


def cycle_slots(shares: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, block within the cycle, slot) for one cycle, by earliest deadline among released blocks."""
    cycle = sum(shares.values())
    waiting = [(0, -(-cycle // a), s, 0) for s, a in shares.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    placed = []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, j))
        _, source, j = heapq.heappop(ready)
        placed.append((source, j, slot))
        a = shares[source]
        if j + 1 < a:
            heapq.heappush(waiting, ((j + 1) * cycle // a, -(-(j + 2) * cycle // a), source, j + 1))
    return placed


def tempered_weights(docs: DataFrame, power: float = TEMPER) -> dict[str, float]:
    """Target weights between equal (0) and in proportion to rows (1); the result has one entry for each source."""
    counts = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).count().collect()
    return {r["source"]: float(r["count"]) ** power for r in counts}


def mix(docs: DataFrame, weights: dict[str, float], block_rows: int = BLOCK_ROWS, cycle: int = CYCLE) -> DataFrame:
    """Return ``row`` (the columns of ``docs``), ``slot`` (place of the row's block) and ``place`` (unique, ascending).

    ``weights`` names the sources (a null source is ""); rows of sources that
    it doesn't name join the source with the smallest weight, so none is left
    out.  While all sources last, each is less than one block away from its
    share of every prefix, apart from a few millionths where the weights have no
    short common cycle.  A source that runs out leaves its slots empty and
    the others keep their proportions.  Within a source, documents are
    shuffled by hash.  The weights are configuration, one entry for each
    source, and pass through the driver; documents never do.
    """
    shares = whole_shares(weights or {"": 1.0}, max(cycle, len(weights)))
    length = sum(shares.values())
    slots = docs.sparkSession.createDataFrame([(s, j, slot) for s, j, slot in cycle_slots(shares)], "source string, turn long, slot_in_cycle long")
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    source = F.coalesce(docs["source"], F.lit(""))
    rare = min(shares, key=lambda s: (shares[s], s))
    rows = docs.select(whole_row(docs), "doc_id", F.when(F.map_contains_key(share, source), source).otherwise(F.lit(rare)).alias("source"))
    rows = (
        numbered(rows, "source", "doc_id", "number")
        .withColumn("share", F.element_at(share, F.col("source")).cast("long"))
        .withColumn("block", F.floor(F.col("number") / block_rows))
        .withColumn("turn", F.col("block") % F.col("share"))
    )
    # One row for each slot of a cycle: its length is a parameter, whatever the size of the corpus.
    placed = rows.join(F.broadcast(slots), ["source", "turn"])
    slot = F.floor(F.col("block") / F.col("share")) * length + F.col("slot_in_cycle")
    return placed.select("row", slot.alias("slot"), (slot * block_rows + F.col("number") % block_rows).alias("place"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a corpus that mixes the sources by the square roots of their sizes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return mix(docs, tempered_weights(docs)).select("row.*", "slot", "place")


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, written out file by file in mixed order."""
    mixed = mix(docs, tempered_weights(docs))
    return mixed.repartitionByRange("place").sortWithinPartitions("place").select("row.*")


def texts_with_place(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``place`` (0, 1, 2, ...) of a table read from files that were written in order.

    Readers pack and split files as they like, so the place comes from the
    file's name and the row's position in it.
    """
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("index"))
    # One row for each file; a longer name has a higher number.
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.count("*").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(files), "file").select("doc_id", "text", (F.col("start") + F.col("index")).alias("place"))
