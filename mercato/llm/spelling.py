"""Spelling variants: words that differ by one letter, grouped around the most common form.

Two words are near if one inserted, deleted or replaced character turns one into the other.
That holds exactly if their common prefix and common suffix together reach the longer
word's length less one. Words are compared densely, tile by tile, on matrices of code points
padded at the end (for prefixes) and at the start (for suffixes).

Near words share their first half or their second half, so only words with an equal half
are dealt into common tiles. Large groups are cut into blocks, and every two blocks meet.
A tile returns sums per word, not pairs, so words with many near words cost no more rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import settle

LETTERS = re.compile("[A-Za-z\\u00C0-\\u00FF]+")
LEAST_LENGTH, LEAST_COUNT = 5, 3
# A form is at least so many times as common as its variant.
RATIO = 2
# Words of a tile's side, and distinct words counted before they are passed on.
BLOCK = 512
COUNTED_AT_ONCE = 300_000


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for every run of Latin letters. Only
    A-Z are lower-cased. A null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            done = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return done

        for batch in batches:
            for t in batch.column(0):
                if t.is_valid:
                    found.update(LETTERS.findall(t.as_py().encode().lower().decode()))
                if len(found) > COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    parts = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: list[str], at_end: bool) -> np.ndarray:
    """One row per word, padded with zeros at its end or its start."""
    width = max(map(len, words))
    padded = "".join(w.ljust(width, "\0") if at_end else w.rjust(width, "\0") for w in words)
    return np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(len(words), width)


def common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading characters each row of ``a`` shares with each row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    shared = np.zeros((len(a), len(b)), np.int16)
    for x, y in zip(a.T, b.T):
        same &= (x[:, None] == y) & (x[:, None] != 0)
        if not same.any():
            break
        shared += same
    return shared


def near(a: list[str], b: list[str], longer: int, half: str) -> np.ndarray:
    """Which words of ``a`` and ``b`` are near, of those whose longer word has ``longer``
    characters. Pairs with an equal first half belong to the tiles of first halves only."""
    sizes = [np.array([len(w) for w in words]) for words in (a, b)]
    prefix = common_start(code_points(a, True), code_points(b, True))
    suffix = common_start(code_points(a, False)[:, ::-1], code_points(b, False)[:, ::-1])
    found = (prefix + suffix >= longer - 1) & (np.maximum(sizes[0][:, None], sizes[1]) == longer)
    found &= (prefix >= longer // 2) == (half == "first")
    # A word isn't near itself.
    return found & ~((prefix == sizes[0][:, None]) & (prefix == sizes[1]))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best``, the most common near word (``n``, ``word``; of equally
    common ones the first in code-point order), for every word that has near ones. ``words``
    holds distinct words of two characters or more with their ``n``."""
    size = F.length("word")
    longer = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
    split = F.floor(F.col("longer") / 2).cast("int")
    halves = F.array(
        F.struct(F.lit("first").alias("half"), F.substring("word", F.lit(1), split).alias("part")),
        F.struct(F.lit("second").alias("half"), F.right("word", F.col("longer") - split).alias("part")))
    halves = longer.select("word", "n", "longer", F.explode(halves).alias("h")).select("word", "n", "longer", "h.*")
    group = ["longer", "half", "part"]
    groups = halves.groupBy(*group).agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    groups = settle(groups.select(*group, F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")), "word-groups")
    dealt = halves.join(groups, group).withColumn("mine", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")
    tiles = dealt.groupBy(*group, low, high).agg(F.collect_list(F.struct("mine", "word", "n")).alias("words"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for longer, half, low, high, members in zip(*(c.to_pylist() for c in batch.columns)):
                # In this order, a word's first near word is the best.
                members.sort(key=lambda m: (-m["n"], m["word"]))
                sides = [[m for m in members if m["mine"] == block] for block in (low, high)]
                if not all(sides):
                    continue
                found = near(*[[m["word"] for m in side] for side in sides], longer, half)
                for this, that, match in ((*sides, found), (*sides[::-1], found.T))[:1 if low == high else 2]:
                    for i in np.flatnonzero(match.any(axis=1)):
                        best = that[match[i].argmax()]
                        rows.append((this[i]["word"], int(match[i].sum()), best["n"], best["word"]))
            types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)], ["word", "near", "best_n", "best"])

    found = tiles.select("longer", "half", "low", "high", "words").mapInArrow(compare, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("best"))


def find_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its ``form`` leads to. Each round doubles the
    steps that a word has taken."""
    links = settle(forms.select("word", F.coalesce("form", "word").alias("root")), "word-forms")
    while True:
        ahead = links.filter("word != root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(ahead, "root", "left")
        if moved.filter("next is not null").isEmpty():
            return links
        links = settle(moved.select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def group_spellings(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per common enough word: its occurrences ``n``, its number of near words, the
    ``form`` that it is a variant of (with that word's count ``form_n``) or null, and the
    ``root`` at the end of the forms, itself if it has none."""
    words = count_words(docs, text).filter((F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT))
    words = settle(words, "words")
    is_form = F.col("best.n") >= RATIO * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n"))
    found = settle(found, "near-words")
    return found.join(find_roots(found), "word").select("word", "form", "root", "n", "n_near", "form_n")
