"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced
to one row for each digest, anti-joined with the index bucket by bucket and
appended; nothing already in the index is rewritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import new_folder, stored, whole_row

SPACES = r"[\x20\x09-\x0D]+"


def text_digest(text: str = "text"):
    """SHA-256 of the text with each run of white space as one space; a null text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " "), 256))


class DigestIndex:
    """The texts seen so far: ``digest`` and ``keep_id``, the document that stands for the text.

    ``buckets`` is fixed when the index is created; choose it so that one
    bucket of digests (about 50 bytes a text) suits one task.  Opening an
    existing folder continues it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (``digest``, ``first_id``; each digest once) that the index lacks."""
        new = groups.join(self.entries(), "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"))
        new.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)


def resolve(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the texts of ``docs`` to the index and tell for each row which document stands for its text.

    Returns doc_id, digest, keep_id, group_size (rows of ``docs`` with this
    text) and kept.  Of equal texts the smallest doc_id stays, or the document
    already in the index.  A null doc_id counts as larger than any other; a
    row that repeats both doc_id and text gets the same answer as its twin.
    An empty table gives an empty result.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("digest")), "digests")
    groups = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
    index.add(groups)
    known = groups.join(index.entries(), "digest").select("digest", "keep_id", "group_size")
    return digests.join(known, "digest").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def new_index(spark: SparkSession) -> DigestIndex:
    return DigestIndex(spark, new_folder(spark, "digest-index"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the document that stays for its text, the number of equal texts, and the text's digest."""
    found = resolve(spark.read.parquet(f"{data_dir}/documents.parquet"), new_index(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns; of rows equal in doc_id and text one stays."""
    keepers = resolve(docs, index).filter("kept").select("digest", "keep_id").distinct()
    rows = docs.select(whole_row(docs), "doc_id", text_digest().alias("text_digest"))
    same = (rows["text_digest"] == keepers["digest"]) & rows["doc_id"].eqNullSafe(keepers["keep_id"])
    twins = Window.partitionBy("text_digest", "doc_id").orderBy(F.lit(0))
    return rows.join(keepers, same, "left_semi").withColumn("twin", F.row_number().over(twins)).filter("twin = 1").select("row.*")
