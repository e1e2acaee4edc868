"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the folder of
tables, and returns a DataFrame. ``run`` writes every stage's result to the shared
checkpoint folder and hands the written table to the next one. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontamination, near_duplicates, packing, secrets, toxicity
from mercato.llm.common import read, settle
from mercato.llm.encoding import read_ranks


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less those that are more likely toxic than not."""
    model = toxicity.learn_toxicity(docs, read(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return model.score(rows).filter("score < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, similarity=0.8, size=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less those that benchmark passages make up a twentieth of."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece with its place in the training sequences."""
    return packing.pack(docs, read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_passages),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
