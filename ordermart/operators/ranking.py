"""Positions and running totals over a total order of a whole table, without a single-task window.

A window with no partition key sends every row to one task.  Instead the
rows are range-partitioned on the sort key (Spark samples the key to pick
split points), each partition numbers its own sorted rows and accumulates
its own running total, and a table with one row per partition (its size is
the partition count, not the data) supplies the offsets of all earlier
partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordermart.session import cut_lineage


def _local_running(value_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position, total = 0, 0
        for batch in batches:
            n = len(batch)
            values = batch[value_col].fillna(0).astype("int64")
            batch = batch.copy()
            batch["_local_pos"] = range(position + 1, position + n + 1)
            batch["_local_cum"] = values.cumsum() + total
            position += n
            total += int(values.sum())
            yield batch
    return run


def global_running_sum(df: DataFrame, order: list[Column], value_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based), ``running_total`` and ``grand_total`` of the long column ``value_col``.

    ``order`` must be a total order (break ties explicitly) so positions are
    deterministic.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    schema = StructType(ordered.schema.fields + [StructField("_local_pos", LongType()), StructField("_local_cum", LongType())])
    local = ordered.mapInPandas(_local_running(value_col), schema)
    local = cut_lineage(local)
    per_part = local.groupBy("_pid").agg(F.max("_local_pos").alias("_n"), F.max_by("_local_cum", "_local_pos").alias("_t"))
    # One row per partition: a window over it is bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_cum_off"),
        F.sum("_t").over(everything).alias("_grand"),
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(
        *[c for c in df.columns],
        (F.col("_local_pos") + F.col("_pos_off")).cast("long").alias("position"),
        (F.col("_local_cum") + F.col("_cum_off")).cast("long").alias("running_total"),
        F.col("_grand").cast("long").alias("grand_total"),
    )


def _local_max_before(value_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            values = batch[value_col].astype("float64")
            # cummax leaves a missing value where the input is missing; carry the maximum over it.
            running = values.cummax().ffill()
            if carry is not None:
                running = running.where(running >= carry, carry).fillna(carry)
            before = running.shift(1)
            if carry is not None and len(before):
                before.iloc[0] = carry
            batch = batch.copy()
            batch["_local_max_before"] = before.astype("Int64")
            if len(running) and not pd.isna(running.iloc[-1]):
                carry = running.iloc[-1] if carry is None else max(carry, running.iloc[-1])
            yield batch
    return run


def global_max_before(df: DataFrame, order: list[Column], value_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``max_before``: the largest non-null long ``value_col`` over all rows strictly earlier in ``order``.

    Same layout as :func:`global_running_sum`: range partitions compute their
    own running maxima and a one-row-per-partition table supplies the maximum
    of all earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    schema = StructType(ordered.schema.fields + [StructField("_local_max_before", LongType())])
    local = cut_lineage(ordered.mapInPandas(_local_max_before(value_col), schema))
    per_part = local.groupBy("_pid").agg(F.max(value_col).alias("_m"))
    # One row per partition: a window over it is bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.max("_m").over(before).alias("_prev"))
    joined = local.join(F.broadcast(offsets), "_pid", "left")
    best = F.greatest(F.col("_local_max_before"), F.col("_prev"))
    return joined.select(*df.columns, best.cast("long").alias("max_before"))
