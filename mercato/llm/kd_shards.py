"""Shards of near-equal size that keep similar documents together: a k-d tree.

A document is a point: language, source and length. The tree starts with all documents and
cuts the widest dimension at the weighted median of the bytes, again and again, until
every leaf has about the target size. A cut is found by counting bytes in bins and looking
closer at the bin that holds it; documents with equal values are ordered by text and then
by id, so that even one huge value can be divided.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import settle
from mercato.operators.sampling import seeded_rank

DIMENSIONS = ["by_lang", "by_source", "by_length"]
# Counters that one pass over the points may return, for all nodes of a level together.
COUNTERS = 65_536
# A cut may miss its share by this part of a leaf.
TOLERANCE = 0.002
SPREAD_BITS = 8


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text plus eight for its id; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def points(docs: DataFrame) -> DataFrame:
    """``size`` and one ordered 62-bit key per dimension beside the document's columns: 30
    bits for the value, 32 to order documents that share it. Nulls count as empty."""
    def text(name):
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    copy = F.crc32(text("text").cast("binary")).bitwiseAND(F.lit(0xFFFF))
    tie = F.shiftleft(copy, 16) + F.pmod(F.xxhash64("doc_id"), F.lit(65536))

    def key(value: Column) -> Column:
        return F.shiftleft(value.cast("long"), 32) + tie

    size = text_bytes(F.col("text").cast("string"))
    return docs.select(
        F.col("doc_id").cast("long"), size.alias("size"),
        F.crc32(text("text").cast("binary")).alias("text_crc32"),
        key(F.shiftright(F.crc32(text("lang").cast("binary")), 2)).alias("by_lang"),
        key(F.shiftright(F.crc32(text("source").cast("binary")), 2)).alias("by_source"),
        key(F.log2(size) * F.lit(1 << 24)).alias("by_length"))


@dataclass
class Tree:
    """Node 0 is the root. An inner node has a dimension and the last key of its low side."""

    shards: list[int]
    dimension: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    low: list[int] = field(default_factory=lambda: [0])

    def split(self, node: int, dimension: int, cut: int) -> None:
        half = self.shards[node] // 2
        self.dimension[node], self.cut[node], self.low[node] = dimension, cut, len(self.shards)
        self.shards += [half, self.shards[node] - half]
        for column in (self.dimension, self.cut, self.low):
            column += [-1 if column is self.dimension else 0] * 2

    def node(self) -> Column:
        """The leaf that a point falls into."""
        dimension, cut, low = np.array(self.dimension), np.array(self.cut, np.int64), np.array(self.low)

        @F.pandas_udf("int")
        def descend(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
            keys, at = np.stack([a, b, c]), np.zeros(len(a), np.int64)
            while True:
                inner = np.flatnonzero(dimension[at] >= 0)
                if not len(inner):
                    return pd.Series(at.astype(np.int32))
                here = at[inner]
                at[inner] = low[here] + (keys[dimension[here], inner] > cut[here])

        return descend(*DIMENSIONS)

    def leaves(self) -> list[int]:
        """Leaves from low to high keys; their place in the list is their shard."""
        found, todo = [], [0]
        while todo:
            node = todo.pop()
            if self.dimension[node] < 0:
                found.append(node)
            else:
                todo += [self.low[node] + 1, self.low[node]]
        return found


def _lookup(values: dict[int, int]) -> Column:
    pairs = [F.lit(x) for k, v in values.items() for x in (int(k), int(v))]
    return F.create_map(*pairs)[F.col("node")]


def _cuts(at: DataFrame, widest: dict, goal: dict, slack: float) -> dict[int, int]:
    """Per node, the key below which lies its share ``goal`` of the bytes. ``widest`` has
    each node's dimension and range of keys."""
    span = {n: (lo, hi) for n, (_, lo, hi) in widest.items()}
    before = dict.fromkeys(span, 0)
    key = F.element_at(F.array(*DIMENSIONS), _lookup({n: d + 1 for n, (d, _, _) in widest.items()}).cast("int"))
    keyed = at.withColumn("key", key)
    bins = max(16, COUNTERS // len(span))
    done: dict[int, int] = {}
    while span:
        width = {n: (hi - lo) // bins + 1 for n, (lo, hi) in span.items()}
        low, high = (_lookup({n: s[i] for n, s in span.items()}) for i in (0, 1))
        counts = keyed.filter(F.col("node").isin(list(span)) & F.col("key").between(low, high)).groupBy(
            "node", F.expr("1").alias("one"), ((F.col("key") - low) / _lookup(width)).cast("long").alias("bin")).agg(
            F.sum("size").alias("bytes")).toPandas()
        for node, part in counts.sort_values("bin").groupby("node"):
            total = before[node] + part["bytes"].cumsum().to_numpy()
            i = min(int(np.searchsorted(total, goal[node])), len(total) - 1)
            lo = span[node][0] + int(part["bin"].iloc[i]) * width[node]
            hi = min(lo + width[node] - 1, span[node][1])
            under = int(total[i - 1]) if i else before[node]
            if total[i] - goal[node] <= slack or lo == hi:
                done[node] = hi if lo != hi or total[i] - goal[node] <= goal[node] - under else lo - 1
            elif goal[node] - under <= slack:
                done[node] = lo - 1
            else:
                span[node], before[node] = (lo, hi), under
        span = {n: s for n, s in span.items() if n not in done}
    return done


def build_tree(located: DataFrame, n_shards: int) -> Tree:
    """Cut settled points into ``n_shards`` leaves of near-equal bytes."""
    tree = Tree([n_shards])
    full = None
    while open_nodes := [n for n, k in enumerate(tree.shards) if k > 1 and tree.dimension[n] < 0]:
        at = located.withColumn("node", tree.node())
        ends = [f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max)]
        stats = {r["node"]: r for r in at.groupBy("node").agg(F.sum("size").alias("bytes"), *ends).collect()}
        full = full or stats.get(0)
        widest, goal = {}, {}
        for n in open_nodes:
            if n not in stats:  # no document came here
                tree.split(n, 0, 0)
                continue
            r = stats[n]
            spread = [(r[f"max_{d}"] - r[f"min_{d}"]) / max(1, full[f"max_{d}"] - full[f"min_{d}"]) for d in DIMENSIONS]
            d = int(np.argmax(spread))
            widest[n] = (d, r[f"min_{DIMENSIONS[d]}"], r[f"max_{DIMENSIONS[d]}"])
            goal[n] = r["bytes"] * (tree.shards[n] // 2) / tree.shards[n]
        if widest:
            slack = TOLERANCE * full["bytes"] / n_shards
            for n, cut in _cuts(at, widest, goal, slack).items():
                tree.split(n, widest[n][0], cut)
    return tree


def assign_shards(docs: DataFrame, n_shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    Give the number of shards, or the bytes that a shard should have. ``slot`` numbers a
    shard's rows from 0 without gaps. An empty table gives no row."""
    located = settle(points(docs), "points")
    if n_shards is None:
        total = located.agg(F.sum("size")).first()[0] or 0
        n_shards = max(1, -(-total // target_bytes))
    tree = build_tree(located, n_shards)
    shard_of = np.zeros(len(tree.shards), np.int32)
    shard_of[tree.leaves()] = np.arange(n_shards)

    @F.pandas_udf("int")
    def number(node: pd.Series) -> pd.Series:
        return pd.Series(shard_of[node.to_numpy()])

    placed = located.withColumn("shard", number(tree.node())).drop(*DIMENSIONS)
    ranked = seeded_rank(settle(placed, "shards"), "doc_id", within=["shard"], bits=SPREAD_BITS)
    return ranked.withColumnRenamed("rank", "slot")


def write_shards(docs: DataFrame, path: str, **how) -> None:
    """Write the documents themselves, one folder per shard."""
    shards = assign_shards(docs, **how).select("doc_id", "text_crc32", "shard").distinct()
    crc = F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    keyed = docs.withColumn("text_crc32", crc)
    same = keyed["doc_id"].eqNullSafe(shards["doc_id"]) & (keyed["text_crc32"] == shards["text_crc32"])
    keyed.join(shards, same).select(*[docs[c] for c in docs.columns], "shard").write.partitionBy("shard").parquet(path)
