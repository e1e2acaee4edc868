"""Packing encoded documents into as few fixed-length training sequences as possible.

The method is linear grouping. Long pieces are sorted by length and cut into groups of
equal cardinality, and each group counts as its longest member. With so few sizes left, it
is easy to choose sequence layouts ("configurations") that fill up well; each is used as
often as the groups allow. Actual pieces then take the places of their group, which frees
a little more room, and short pieces go, longest first, where the least room is left.

All of this needs only the number of pieces per length, at most ``capacity`` numbers, so
the plan is made from a histogram whatever the size of the corpus. Spark encodes the
texts, numbers the pieces of each length and looks up every piece's place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import settle
from mercato.llm.encoding import Encoder
from mercato.operators.sampling import seeded_rank

CAPACITY = 2048
SEPARATOR = 0
# Pieces above a share of the capacity are grouped; the rest fill gaps. Large shares suit
# corpora with many short texts, many groups those without. All are tried.
LARGE_SHARES = (0.125, 0.25, 0.4, 0.5)
GROUPS = (32, 128)
# Pieces that one task numbers, if all have the same length.
BUCKET_PIECES = 2_000

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def encode_pieces(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and a separator, cut into pieces of ``capacity`` tokens. Only
    the first piece may be shorter. ``ids`` holds little-endian unsigned 32-bit integers.
    A null or empty text is the separator alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), SEPARATOR).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for k, end in enumerate(ends):
                    start = max(0, end - capacity)
                    part = ids[start:end].tobytes()
                    rows.append((doc_id, k, start, len(part) // 4, zlib.crc32(part), part))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(cut, PIECES_SCHEMA)


def _groups(counts: dict[int, int], n_groups: int) -> list[list[list[int]]]:
    """Lengths from long to short with their counts, cut into runs of equal cardinality."""
    total = sum(counts.values())
    size = -(-total // n_groups) if total else 1
    groups, room = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                groups.append([])
                room = size
            take = min(left, room)
            groups[-1].append([length, take])
            left -= take
            room -= take
    return groups


def _configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """The group numbers that fill a sequence best, with the longest group that has
    pieces left among them: a subset sum over the few rounded sizes."""
    first = next(g for g, n in enumerate(left) if n)
    best: dict[int, tuple[int, ...]] = {sizes[first]: (first,)}
    for g in range(first, len(sizes)):
        spare = left[g] - (g == first)
        for total in sorted(best):
            chosen = best[total]
            for _ in range(min(spare, (capacity - total) // sizes[g])):
                total += sizes[g]
                chosen = (*chosen, g)
                if total not in best:
                    best[total] = chosen
    return list(best[max(best)])


def plan(counts: dict[int, int], capacity: int = CAPACITY, n_groups: int = GROUPS[0],
         large_share: float = LARGE_SHARES[0]) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many have each length. A row (length, first, n,
    sequence, offset) puts the pieces of that length numbered ``first`` to ``first + n - 1``
    at ``offset`` of ``n`` consecutive sequences."""
    counts = {k: v for k, v in counts.items() if v}
    placed: list[tuple[int, int, int, int, int]] = []
    used: Counter = Counter()
    next_sequence = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        placed.append((length, used[length], n, sequence, offset))
        used[length] += n

    if counts.get(capacity):
        put(capacity, counts[capacity], 0, 0)
        next_sequence = counts[capacity]
    rest = {k: v for k, v in counts.items() if k < capacity}
    groups = _groups({k: v for k, v in rest.items() if k > capacity * large_share}, n_groups)
    sizes = [g[0][0] for g in groups]
    left = [sum(n for _, n in g) for g in groups]
    gaps: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), sorted
    while any(left):
        chosen = Counter(_configuration(sizes, left, capacity))
        times = min(left[g] // k for g, k in chosen.items())
        runs = [(next_sequence, times, 0)]
        next_sequence += times
        for g, k in chosen.items():
            left[g] -= k * times
            for _ in range(k):
                filled = []
                for sequence, n, offset in runs:
                    while n:
                        length, available = groups[g][0]
                        take = min(n, available)
                        put(length, take, sequence, offset)
                        filled.append((sequence, take, offset + length))
                        sequence, n = sequence + take, n - take
                        groups[g][0][1] -= take
                        if available == take:
                            groups[g].pop(0)
                runs = filled
        for sequence, n, offset in runs:
            if offset < capacity:
                insort(gaps, (capacity - offset, sequence, n))
    for length in sorted((k for k in rest if k <= capacity * large_share), reverse=True):
        remaining = rest[length]
        while remaining:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                n = -(-remaining // (capacity // length))
                insort(gaps, (capacity, next_sequence, n))
                next_sequence += n
                continue
            room, sequence, n = gaps.pop(at)
            take = min(n, remaining)
            if take < n:
                insort(gaps, (room, sequence + take, n - take))
            put(length, take, sequence, capacity - room)
            remaining -= take
            if room > length:
                insort(gaps, (room - length, sequence, take))
    return placed


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to settled pieces. Full pieces are sequences of their
    own, with negative numbers, and stay where they are. The others of one length are numbered
    in hash order, in buckets of bounded size, so a very common length is no task's burden."""
    counts = {r["length"]: r["count"] for r in pieces.filter(F.col("length") < capacity).groupBy("length").count().collect()}
    plans = [plan(counts, capacity, n, share) for share in LARGE_SHARES for n in GROUPS]
    shortest = min(plans, key=lambda p: max((first + n for _, _, n, first, _ in p), default=0))
    rows = np.array(sorted(shortest) or np.empty((0, 5)), np.int64)
    shift = 1 << 44
    keys = rows[:, 0] * shift + rows[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * shift + rank.to_numpy(), "right") - 1
        found = rows[at]
        return pd.DataFrame({"sequence_id": found[:, 3] + rank.to_numpy() - found[:, 1], "offset": found[:, 4]})

    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    keyed = pieces.filter(F.col("length") < capacity).withColumn("piece_key", F.struct("doc_id", "piece"))
    bits = max(0, (sum(counts.values()) // BUCKET_PIECES).bit_length())
    ranked = seeded_rank(keyed, "piece_key", within=["length"], bits=bits)
    return full.unionByName(ranked.withColumn("at", look_up("length", "rank")).select(
        *pieces.columns, "at.sequence_id", "at.offset"))


def pack(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their ids and their place in a sequence. Repeated
    rows are packed once each; an empty table gives no piece."""
    return place(settle(encode_pieces(docs, ranks, capacity), "encoded-pieces"), capacity)


def sequences(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY) -> DataFrame:
    """The packed training sequences: ``sequence_id`` and its ``ids`` in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, p: F.concat(whole, p["ids"]))
    return pack(docs, ranks, capacity).groupBy("sequence_id").agg(joined.alias("ids"))
