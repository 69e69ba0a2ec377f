"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def numbered(df: DataFrame, group: str, key: str, name: str, buckets: int = BUCKETS, first: Column | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, in an order that hashing ``key`` shuffles.

    A group is cut into ``buckets`` hash buckets.  Each bucket is numbered by
    itself and starts where the counts of the earlier ones end, so no task
    sorts a whole group.  ``first`` (a small non-negative integer per row, 0
    by default) puts rows with lower values ahead.  Null groups number as one
    group; rows with equal keys take neighbouring numbers.
    """
    cell = F.struct((first if first is not None else F.lit(0)).cast("int").alias("first"), F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int").alias("bucket"))
    rows = df.withColumn("_group", F.struct(F.col(group))).withColumn("_cell", cell)
    counts = rows.groupBy("_group", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_group", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_group", "_cell").orderBy(F.xxhash64(F.col(key)), F.col(key))
    return (
        rows.join(starts, ["_group", "_cell"])
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_group", "_cell", "_start")
    )
