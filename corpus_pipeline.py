"""Prepare a document corpus for language-model training.

Toxic documents go, then exact copies, then near copies; the sources are mixed
to target weights and the texts encoded; ``place`` keeps the mixed order.  Each stage is written as Parquet and
read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import exact_dedup, mixing, near_dedup, pieces, toxicity
from ordermart.llm.storage import stored


def toxicity_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs, exact_dedup.new_index(spark))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.one_of_each_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.in_mixed_order(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pieces.encoded(mixing.texts_with_place(docs), pieces.read_model(), "place")


STAGES = [
    ("toxicity", toxicity_filter),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir`` and return the encoded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
