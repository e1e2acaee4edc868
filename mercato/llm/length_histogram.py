"""Token counts of a corpus for every context limit, from one exact length histogram.

Each text is encoded once and only its length is kept. Documents are then counted by
length, and suffix sums over that histogram answer, for any context limit, how many
documents are longer, how many tokens remain when every document is cut at the limit,
and what share of the documents fits: no further pass over the texts is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.common import settle
from mercato.llm.encoding import Encoder

# Lengths per block of the two-level running sums.
BLOCK = 1024


def encoded_lengths(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``n_tokens`` of every text; a null or empty text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            sizes = [len(encoder.encode(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "n_tokens long")


def histogram(lengths: DataFrame) -> DataFrame:
    """Documents per encoded length."""
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_totals(hist: DataFrame) -> DataFrame:
    """One row per length L that occurs, as a context limit: documents of that length, up
    to it and beyond it, tokens in documents of at most L tokens, tokens of the corpus cut
    at L, and the share of documents that fit. An empty corpus gives no row.

    Sums run inside blocks of ``BLOCK`` lengths and over the blocks' totals, so no task
    has to hold all lengths."""
    h = hist.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn(
        "tokens", F.col("n_tokens") * F.col("n_docs"))
    blocks = h.groupBy("block").agg(F.sum("n_docs").alias("b_docs"), F.sum("tokens").alias("b_tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    zero = F.lit(0).cast("long")
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("b_docs").over(before), zero).alias("docs_before"),
        F.coalesce(F.sum("b_tokens").over(before), zero).alias("tokens_before"),
        F.sum("b_docs").over(everything).alias("all_docs"),
        F.sum("b_tokens").over(everything).alias("all_tokens"))
    up_to = Window.partitionBy("block").orderBy("n_tokens")
    fits = F.col("docs_before") + F.sum("n_docs").over(up_to)
    tokens = F.col("tokens_before") + F.sum("tokens").over(up_to)
    out = h.join(blocks, "block").withColumn("docs_fitting", fits).withColumn("tokens_fitting", tokens)
    longer = F.col("all_docs") - F.col("docs_fitting")
    return out.select(
        F.col("n_tokens").alias("context_limit"), "n_docs", "docs_fitting", longer.alias("docs_longer"),
        "tokens_fitting", (F.col("tokens_fitting") + longer * F.col("n_tokens")).alias("tokens_truncated"),
        F.col("all_tokens").alias("tokens_total"), (F.col("docs_fitting") / F.col("all_docs")).alias("share_fitting"))


def quantile(totals: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    return totals.filter(F.col("share_fitting") >= share).agg(F.min("context_limit")).first()[0]


def token_totals(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``context_totals`` of the whole corpus."""
    return context_totals(settle(histogram(encoded_lengths(docs, ranks)), "length-histogram"))
