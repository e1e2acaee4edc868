"""Near-duplicate documents: MinHash signatures, banding, exact confirmation, components.

1. A document's set holds its distinct word shingles. Documents with equal sets form a
   class and go on as one, so exact copies cost nothing further.
2. The minima of many universal hash functions over the set form its signature. Classes
   that agree in a whole band of the signature share a bucket.
3. In every bucket one class leads and is compared with the others, which makes as many
   comparisons as the bucket has classes. That ties groups of near copies together.
4. Where a bucket still holds several components, its members meet in blocks of bounded
   size, by signature first. Those that resemble a member of another component are compared
   there on full sets, and each two components that belong together yield one link.
5. Links are confirmed on the full sets; alternating stars give the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import settle
from mercato.llm.components import connected_components
from mercato.llm.shingles import SIZE, Shingler

SIMILARITY = 0.85
# Chance that a pair at the similarity bound misses all bands, and most hash functions used.
MISS, MOST_HASHES = 1e-5, 256
# Deviations below the bound at which a signature still counts as promising.
SLACK = 6
# Members of a bucket that meet at once, and the shingles they may hold together.
BLOCK, BLOCK_SHINGLES = 512, 2**20


def banding(similarity: float) -> tuple[int, int]:
    """Number of bands and hash functions in each: the longest bands that keep to ``MISS``
    and ``MOST_HASHES``."""
    best = None
    for rows in range(1, MOST_HASHES + 1):
        bands = math.ceil(math.log(MISS) / math.log1p(-min(similarity, 0.99) ** rows))
        if best and bands * rows > MOST_HASHES:
            break
        best = bands, rows
    return best


def hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of ``n`` universal hash functions."""
    rng = np.random.default_rng(11)
    factors = (rng.integers(0, 2**31, n, np.uint32) << np.uint32(1)) | np.uint32(1)
    return factors, rng.integers(0, 2**32, n, np.uint32)


def signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for i in range(0, len(x), 1024):
        np.minimum(least, (x[i:i + 1024] * factors + shifts).min(axis=0), out=least)
    return least


def _promising(share: np.ndarray, similarity: float) -> np.ndarray:
    spread = (similarity * (1 - similarity) / math.prod(banding(similarity))) ** 0.5
    return share >= similarity - SLACK * spread


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Per row: set size and a digest of the set."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for batch in batches:
            n, a, b = [], [], []
            for text in batch.column(1):
                s = shingler.shingles(text.as_py())
                n.append(len(s))
                a.append(int(s.sum(dtype=np.uint64)) - 2**63)
                b.append(int((s * (s >> np.uint64(7))).sum(dtype=np.uint64)) - 2**63)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, pa.int64()) for x in (n, a, b)]], ["doc_id", "n_shingles", "a", "b"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, n_shingles long, a long, b long")


def _sign(docs: DataFrame, similarity: float, size: int) -> DataFrame:
    """Per row: set size, band keys and the signature's low bytes."""
    n_bands, n_rows = banding(similarity)
    functions = hash_functions(n_bands * n_rows)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        weights = np.random.default_rng(13).integers(1, 2**63, (n_bands, n_rows), np.uint64)
        salt = np.arange(n_bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            sizes, keys, lows = [], [], []
            for text in batch.column(1):
                shingles = shingler.shingles(text.as_py())
                mins = signature(shingles, *functions)
                sizes.append(len(shingles))
                bands = (mins.reshape(n_bands, n_rows) * weights).sum(axis=1, dtype=np.uint64) + salt
                keys.append(bands.view(np.int64))
                lows.append(mins.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(lows, pa.binary())], ["node", "size", "buckets", "low"])

    return docs.select("doc_id", "text").mapInArrow(work, "node long, size long, buckets array<long>, low binary")


def _sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The full sets (``items``) of the documents in ``nodes``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for batch in batches:
            found = [shingler.shingles(t.as_py()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["node", "items"])

    named = settle(nodes.select(F.col("node").alias("doc_id")).distinct(), "set-members")
    return settle(docs.join(named, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        work, "node long, items binary"), "sets")


def _confirm(pairs: DataFrame, docs: DataFrame, similarity: float, size: int) -> DataFrame:
    """Those of ``pairs`` (u, v) whose full sets are similar enough. Only sets of documents
    in some pair are built, and every pair carries its first set to the second."""
    hundredths = round(100 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                if 100 * min(len(x), len(y)) < hundredths * max(len(x), len(y)):
                    keep.append(False)
                    continue
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= hundredths * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    items = _sets(docs, pairs.select(F.explode(F.array("u", "v")).alias("node")), size)
    first = pairs.join(items.select(F.col("node").alias("u"), F.col("items").alias("x")), "u")
    both = settle(first, "pairs-half").join(items.select(F.col("node").alias("v"), F.col("items").alias("y")), "v")
    return both.select("u", "v", "x", "y").mapInArrow(compare, "u long, v long")


def _contenders(buckets: DataFrame, signed: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """Members of buckets with several components that look similar to a member of another
    component. A bucket's members are dealt into blocks, and every two blocks meet
    (``bucket``, ``p``, ``q``)."""
    named = components.select("node", "component")
    members = settle(buckets.join(named, "node", "left").withColumn(
        "component", F.coalesce("component", "node")), "bucket-members")
    mixed = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"),
        F.min("component").alias("low"), F.max("component").alias("high"))
    n_blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    mixed = settle(mixed.filter("low != high").select("bucket", n_blocks.alias("blocks")), "mixed-buckets")
    dealt = members.drop("size").join(mixed, "bucket").withColumn("mine", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.join(signed.select("node", "low"), "node")
    meetings = dealt.groupBy("bucket", F.least("mine", "other").alias("p"), F.greatest("mine", "other").alias("q")).agg(
        F.collect_list("node").alias("nodes"), F.collect_list("component").alias("owners"),
        F.collect_list("low").alias("lows"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, owned = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for row, (nodes, owners, lows) in enumerate(zip(*batch.columns[3:])):
                node, owner = (np.array(x.values) for x in (nodes, owners))
                low = np.frombuffer(b"".join(lows.as_py()), np.uint8).reshape(len(node), -1)
                similar = np.zeros(len(node), bool)
                for i in range(len(node) - 1):
                    share = (low[i + 1:] == low[i]).mean(axis=1)
                    mates = _promising(share, similarity) & (owner[i + 1:] != owner[i])
                    similar[i] |= mates.any()
                    similar[i + 1:] |= mates
                chosen, first = np.unique(node[similar], return_index=True)
                rows += [row] * len(chosen)
                found.append(chosen)
                owned.append(owner[similar][first])
            yield pa.RecordBatch.from_arrays(
                [*[c.take(pa.array(rows, pa.int64())) for c in batch.columns[:3]],
                 *[pa.array(np.concatenate(x)) for x in (found, owned)]], ["bucket", "p", "q", "node", "owner"])

    return meetings.mapInArrow(look, "bucket long, p int, q int, node long, owner long")


def tie_components(node: np.ndarray, owner: np.ndarray, sets: list[np.ndarray], hundredths: int) -> list[tuple[int, int]]:
    """Links that join all components (``owner``) with similar enough members. Components
    that a link has joined count as one from then on."""
    owner, links = owner.copy(), []
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    marked = np.zeros(len(codes), bool)
    for i in range(len(node) - 1):
        if (owner[i + 1:] == owner[i]).all():
            continue
        mine = codes[ends[i] - sizes[i]:ends[i]]
        marked[mine] = True
        common = np.add.reduceat(marked[codes[ends[i]:]], ends[i:-1] - ends[i], dtype=np.int64)
        marked[mine] = False
        similar = np.flatnonzero(100 * common >= hundredths * (sizes[i] + sizes[i + 1:] - common)) + i + 1
        for j in similar:
            if owner[j] != owner[i]:
                links.append((int(node[i]), int(node[j])))
                owner[owner == owner[j]] = owner[i]
    return links


def _tie(contenders: DataFrame, docs: DataFrame, similarity: float, size: int) -> DataFrame:
    """Links (u, v) between components, from the full sets of those that meet."""
    hundredths = round(100 * similarity)

    def compare(meeting: pa.Table) -> pa.Table:
        node, owner = (meeting.column(c).to_numpy() for c in ("node", "owner"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in meeting.column("items")]
        links = np.array(tie_components(node, owner, sets, hundredths), np.int64).reshape(-1, 2)
        return pa.table({"u": links[:, 0], "v": links[:, 1]})

    return contenders.join(_sets(docs, contenders, size), "node").groupBy("bucket", "p", "q").applyInArrow(
        compare, "u long, v long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, size: int = SIZE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``similarity`` (whole hundredths) or more. ``component_id`` is the smallest reachable ``doc_id``.
    Texts without words are linked with nothing. Repeated rows get equal results. A row
    with a null ``doc_id`` is kept; its component is that of its exact copies, if any."""
    rows = settle(_describe(docs, size), "set-digests")
    classes = settle(rows.filter("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "a", "b").agg(
        F.min("doc_id").alias("node")), "set-classes")
    heads = classes.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = settle(_sign(texts.join(heads, "doc_id", "left_semi"), similarity, size), "signatures")
    buckets = signed.select("node", "size", F.explode("buckets").alias("bucket"))
    lead = F.min(F.struct(F.xxhash64("node", "bucket").alias("draw"), "node"))
    leaders = buckets.groupBy("bucket").agg(lead.alias("lead"), F.count(F.lit(1)).alias("n"))
    leaders = settle(leaders.filter("n > 1").select("bucket", F.col("lead.node").alias("leader")), "leaders")
    shared = settle(buckets.join(leaders, "bucket"), "shared-buckets")
    pairs = shared.filter("node != leader").select(
        F.least("node", "leader").alias("u"), F.greatest("node", "leader").alias("v")).distinct()
    links = settle(_confirm(settle(pairs, "leader-pairs"), texts, similarity, size), "leader-links")
    components = settle(connected_components(links), "components")
    rest = settle(_contenders(shared.select("node", "size", "bucket"), signed, components, similarity), "contenders")
    if not rest.isEmpty():
        more = settle(_tie(rest, texts, similarity, size), "other-links")
        stars = components.select(F.col("node").alias("u"), F.col("component").alias("v"))
        components = settle(connected_components(stars.unionByName(more)), "components")

    # Copies follow the class they belong to.
    members = rows.join(classes, ["n_shingles", "a", "b"], "left").join(components, "node", "left")
    found = F.coalesce("component", "node", "doc_id")
    return members.select("doc_id", "n_shingles", found.alias("component_id"),
                          F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, size: int = SIZE) -> DataFrame:
    """One row of each group of similar documents, with all columns of ``docs``: that with the
    smallest ``doc_id``, if any has one. Rows that share a ``doc_id`` but not their text count as
    different documents. Texts without words stay, but equal rows among them do so once."""
    key = F.xxhash64("doc_id", F.col("text").cast("string")).alias("key")
    rows = docs.select(F.struct("*").alias("row"), key)
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), similarity, size)
    groups = settle(found.select(F.col("doc_id").alias("key"), "component_id"), "row-groups")
    crowded = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    members = settle(groups.join(crowded, "component_id"), "crowded-groups")
    named = members.distinct().join(docs.select(key, F.col("doc_id").alias("id")), "key")
    first = F.min_by("key", F.struct(F.col("id").isNull(), F.col("id"), F.col("key")))
    keepers = named.groupBy("component_id").agg(first.alias("key"))
    dropped = settle(members.select("key").distinct().join(keepers.select("key"), "key", "left_anti"), "dropped-rows")
    repeated = settle(members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"), "repeated-rows")
    kept = rows.join(dropped, "key", "left_anti")
    once = kept.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return kept.join(repeated, "key", "left_anti").select("row.*").unionByName(once.select("row.*"))
