"""What each text filter removes, given the filters before it.

For each part of the corpus and each range of document ids, the sorted ids of
the documents that fail a filter are kept as a posting list.  Unions and
differences of the lists then tell, for every filter and every set of filters
that may run before it, how many documents it removes.  Ranges don't overlap,
so their sizes add up, and all orders of the filters follow from the sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

WORD_ENDS = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
#: Ids of labelled documents are listed like those of failing ones.
LISTS = [*FILTERS, "good", "toxic"]
SUMS = ["documents", "failed", "removed", "left", "good_lost", "toxic_lost"]


def failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: short, repetitive, capitals, symbols."""
    words = F.filter(F.split(text, WORD_ENDS), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def tested(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, doc_id, whether each filter fails (E: an equal text has a smaller id) and the labels."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce("source", F.lit("")).alias("part"), "doc_id", text.alias("text"))
    rows = stored(rows.select("part", "doc_id", *[c.alias(n) for n, c in failures(F.col("text")).items()], F.unhex(F.sha2("text", 256)).alias("digest")), "tested")
    copies = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = rows.join(copies, "digest", "left").join(known, "doc_id", "left")
    later = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return rows.select("part", "doc_id", *FILTERS[:4], later.alias("E"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])


def posting_lists(rows: DataFrame) -> DataFrame:
    """One row for each range of ids of a part: its number of documents and a sorted list of ids for each of ``LISTS``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_numpy(zero_copy_only=False)
            ids = batch.column("doc_id").to_numpy()
            starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else np.zeros(0, int)
            found = {name: [] for name in LISTS}
            for a, b in zip(starts, np.append(starts[1:], len(parts))):
                for name in LISTS:
                    found[name].append(ids[a:b][batch.column(name).to_numpy(zero_copy_only=False)[a:b].astype(bool)])
            sizes = np.diff(np.append(starts, len(parts)))
            lists = [pa.array(found[name], pa.list_(pa.int64())) for name in LISTS]
            yield pa.RecordBatch.from_arrays([pa.array(parts[starts], pa.string()), pa.array(sizes, pa.int64()), *lists], ["part", "documents", *LISTS])

    # A part of any size is cut into ranges, so none has to fit into a task.
    ordered = rows.filter("doc_id is not null").repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return ordered.mapInArrow(collect, "part string, documents long, " + ", ".join(f"`{name}` array<long>" for name in LISTS))


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ``ids`` that aren't among the sorted ``others``; the longer list is searched, not read."""
    if not len(ids) or not len(others):
        return ids
    if len(ids) <= len(others):
        return ids[others[np.minimum(np.searchsorted(others, ids), len(others) - 1)] != ids]
    at = np.searchsorted(ids, others)
    at = at[at < len(ids)]
    return np.delete(ids, at[ids[at] == others[: len(at)]])


def union_of(lists: list[np.ndarray]) -> np.ndarray:
    """One sorted list of all ids, built by adding to the longest list what it lacks."""
    merged = np.zeros(0, np.int64)
    for ids in sorted(lists, key=len, reverse=True):
        new = without(ids, merged)
        merged = np.insert(merged, np.searchsorted(merged, new), new) if len(new) else merged
    return merged


def removals(lists: DataFrame) -> DataFrame:
    """For each part, filter and set of filters before it (a bit for each): the sums of ``SUMS``."""
    cases = [(f, before) for f in range(len(FILTERS)) for before in range(1 << len(FILTERS)) if not before >> f & 1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = {name: batch.column(name)[row].values.to_numpy() for name in LISTS}
                documents = batch.column("documents")[row].as_py()
                gone = [union_of([ids[f] for k, f in enumerate(FILTERS) if s >> k & 1]) for s in range(1 << len(FILTERS))]
                sums = []
                for f, before in cases:
                    removed = without(ids[FILTERS[f]], gone[before])
                    lost = [len(removed) - len(without(removed, ids[name])) for name in ("good", "toxic")]
                    sums.append([documents, len(ids[FILTERS[f]]), len(removed), documents - len(gone[before]) - len(removed), *lost])
                part = pa.array([batch.column("part")[row].as_py()] * len(cases), pa.string())
                columns = [part, *[pa.array(c, pa.int32()) for c in zip(*cases)], *[pa.array(c, pa.int64()) for c in zip(*sums)]]
                yield pa.RecordBatch.from_arrays(columns, ["part", "filter", "before", *SUMS])

    found = lists.mapInArrow(count, "part string, filter int, before int, " + ", ".join(f"{name} long" for name in SUMS))
    return found.groupBy("part", "filter", "before").agg(*[F.sum(name).alias(name) for name in SUMS])


def filter_orders(spark: SparkSession) -> DataFrame:
    """filter_order, step, filter and the filters before it, for every order of the filters."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[f] for f in order)
        rows += [(name, step + 1, f, sum(1 << k for k in order[:step])) for step, f in enumerate(order)]
    return spark.createDataFrame(rows, "filter_order string, step int, filter int, before int")


def audited(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step.

    A null text counts as empty and a null source as the part ''.  Rows with a
    null doc_id are left out, documents without labels are neither good nor
    toxic, and an empty table gives an empty result.
    """
    sums = stored(removals(stored(posting_lists(tested(docs, labels)), "posting-lists")), "removals")
    one = Window.partitionBy("part", "filter")
    others = len(FILTERS) - 1
    # How many orders have just these filters before this one.
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(others - k)) for k in range(others + 1)]), F.bit_count("before") + 1)
    sums = sums.withColumn("shapley", F.sum(F.col("removed") * orders).over(one))
    sums = sums.withColumn("unique_fails", F.max(F.when(F.bit_count("before") == others, F.col("removed"))).over(one))
    steps = sums.join(F.broadcast(filter_orders(docs.sparkSession)), ["filter", "before"])
    return steps.select("part", "filter_order", "step", F.col("left").alias("kept"), "removed", (F.col("failed") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")


def corpus_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters act on the documents of each source, in every order."""
    return audited(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
