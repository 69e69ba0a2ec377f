"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single terms.  The factorization machine also learns a
short vector for each term, and the product of two vectors weighs the pair:
an insult beside a mention of people counts for more than either alone.

Training uses a bounded sample of labelled documents; scoring is a plain
DataFrame projection over every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import stored, whole_row

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 20_000
HASHED_TERMS = 1 << 18
#: A term counts if chance alone would tie it to the label this strongly less than once in a million terms.
LEAST_CHI2 = 24.0
FACTORS = 4
ITERATIONS = 60
#: The sample is bounded, so a few partitions hold it and keep each step of the descent short.
PARTITIONS = 4


def terms(text: str = "text") -> Column:
    """Hashes of the distinct lower-case runs of letters in a text; a null text has none but the empty one."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+")
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(HASHED_TERMS)).cast("int")))


def telling_terms(rows: DataFrame, total: int, toxic: int) -> list[int]:
    """Terms whose chi-squared statistic against the label exceeds ``LEAST_CHI2``; the sample bounds their number."""
    counts = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    gap = F.col("t") * total - F.col("n") * toxic
    chi2 = gap * gap * total / (F.col("n") * (total - F.col("n")) * F.lit(float(toxic)) * (total - toxic))
    return sorted(r["term"] for r in counts.filter(F.col("n") < total).filter(chi2 > LEAST_CHI2).select("term").collect())


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``labels`` (doc_id, toxic) and the texts of those documents.

    At most ``sample`` labels are used, chosen by hash, so the broadcast of
    their ids is bounded.  Null labels are skipped; a document labelled twice
    counts as toxic if either label says so.  Where the labels are all alike
    or no term goes with them, the model knows only the share of toxic ones.
    """
    chosen = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", terms().alias("terms"))
    rows = stored(rows, "labelled-terms")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    kept = telling_terms(rows, total, toxic) if 0 < toxic < total else []
    if not kept:
        return Model(toxic / total if total else 0.0, kept, None)
    vectors = Model(0.0, kept, None).vectors(rows).select("label", "vector").coalesce(PARTITIONS)
    machine = FMClassifier(featuresCol="vector", labelCol="label", factorSize=FACTORS, maxIter=ITERATIONS, stepSize=0.1, regParam=1e-3, seed=11)
    return Model(toxic / total, kept, machine.fit(vectors))


@dataclass
class Model:
    """The share of toxic documents, the terms that matter, and the machine over them (none if no term does)."""

    rate: float
    kept: list[int]
    machine: FMClassificationModel | None

    def vectors(self, rows: DataFrame) -> DataFrame:
        """Add ``vector``, which marks the kept terms among ``terms``."""
        known = F.array_intersect("terms", F.array(*map(F.lit, self.kept))).cast("array<string>")
        index = CountVectorizerModel.from_vocabulary([str(k) for k in self.kept], "known", "vector", binary=True)
        return index.transform(rows.withColumn("known", known))

    def score(self, rows: DataFrame) -> DataFrame:
        """Turn ``terms`` into ``score``, the probability of being toxic; an empty text gets about the base rate."""
        others = [c for c in rows.columns if c != "terms"]
        if self.machine is None:
            return rows.select(*others, F.lit(self.rate).alias("score"))
        return self.machine.transform(self.vectors(rows)).select(*others, vector_to_array("probability")[1].alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of their id, that training never sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())
    rows = docs.select("doc_id", terms().alias("terms"))
    scored = fit(docs, labels).score(rows)
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that score below one half."""
    rows = docs.select(whole_row(docs), terms().alias("terms"))
    return fit(docs, labels).score(rows).filter("score < 0.5").select("row.*")
