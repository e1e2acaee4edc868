"""Corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (decontamination, kd_shards, languages, length_histogram, near_duplicates, outliers, packing,
                         secrets, toxicity, warc)
from mercato.llm.common import read
from mercato.llm.encoding import read_ranks

SHARDS = 24
FOLDS = 5


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = kd_shards.assign_shards(read(spark, data_dir, "documents"), n_shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all documents and whether they pass the quality rules."""
    return outliers.judge_quality(read(spark, data_dir, "documents"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labels is held out from learning."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, read(spark, data_dir, "labels").filter(~_held_out()))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their word shingles, directly or in a chain."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives, read back, and indexed in global order."""
    index = warc.archive_pages(read(spark, data_dir, "pages"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
                        "archive", "position")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items."""
    found = decontamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), read_ranks()).drop("ids")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that fit, or are cut, at every context limit."""
    return length_histogram.token_totals(read(spark, data_dir, "documents"), read_ranks())


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents: counts of the main kinds and every match's place."""
    rules = secrets.RULES
    names = F.array(*[F.lit(r.kind) for r in rules])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    found = secrets.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


LANGUAGE_FOLDS = 3


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents; a third of them is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == 1
    model = languages.learn_languages(docs.filter(~held_out))
    found = model.identify(docs.select("doc_id", "text"))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("language.name").alias("lang_pred"),
                        F.col("language.score").alias("score"))
