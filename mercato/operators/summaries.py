"""Quantiles of many values from small mergeable summaries.

A summary is a KLL sketch: its size stays bounded however many values it has seen, and
merging the sketches of any days gives the sketch of all their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With this sketch size, a quantile's rank is off by less than half a hundredth of all
# values, with a chance of over 99 %. Up to as many values are kept exactly.
SKETCH_SIZE = 800


def summarise(rows: DataFrame, keys: list, value: str) -> DataFrame:
    """One ``summary`` per group of ``keys``; nulls don't count."""
    return rows.groupBy(*keys).agg(F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("summary"))


def quantiles(summaries: DataFrame, keys: list, shares: dict[str, float]) -> DataFrame:
    """``n_values`` (exact) and the named quantiles of each group of summaries."""
    merged = summaries.groupBy(*keys).agg(F.kll_merge_agg_double("summary", F.lit(SKETCH_SIZE)).alias("merged"))
    names = [c for c in merged.columns if c != "merged"]
    found = [F.kll_sketch_get_quantile_double("merged", F.lit(q)).alias(name) for name, q in shares.items()]
    return merged.select(*names, F.kll_sketch_get_n_double("merged").alias("n_values"), *found).filter("n_values > 0")
