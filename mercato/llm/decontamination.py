"""Benchmark passages in training documents, found by winnowing.

A text's fingerprints are the smallest hash in every window of consecutive k-grams. Two
texts that share a span of k + w - 1 words share a whole window of w k-grams, so they also
share its fingerprint, wherever the span lies. Documents that share a fingerprint with a
benchmark item are then compared window by window, which extends the hits to all words
that the texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import settle

# Everything in ASCII but digits and letters ends a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
GRAM = 7
CONTAMINATED_SHARE = 20


def word_hashes(text: Column) -> Column:
    """One hash per word, with A-Z lower-cased."""
    low = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.transform(F.array_remove(F.split(F.coalesce(low, F.lit("")), SEPARATORS), ""), lambda word: F.xxhash64(word))


def _runs(values: str, size: int, f) -> Column:
    """``f`` of every ``size`` consecutive entries of the array column ``values``."""
    n = F.size(values) - (size - 1)
    places = F.when(n > 0, F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: f(F.slice(values, i, size)))


def _windows(size: int) -> Column:
    return _runs("words", size, lambda run: F.xxhash64(F.lit(size), run))


def _fingerprints(df: DataFrame, short: list[int]) -> DataFrame:
    """Add ``prints``: winnowed k-grams and, for benchmark items with fewer words than a
    window, every run of that many words."""
    grams = df.withColumn("grams", _windows(GRAM))
    chosen = F.array_distinct(_runs("grams", WINDOW - GRAM + 1, F.array_min))
    return grams.withColumn("prints", F.concat(chosen, *[_windows(n) for n in short])).drop("grams")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` (sorted ids as strings, of the items
    with a window in the document) for every row of ``docs``.

    A window is ``WINDOW`` consecutive words of an item; a shorter item is one window, and
    an item without words has none. ``n_hit`` counts document words inside any occurrence.
    A null text has no words."""
    items = benchmark.select(F.col("item_id").cast("string"), word_hashes(F.col("text").cast("string")).alias("words"))
    items = settle(items.filter(F.size("words") > 0), "items")
    n = F.size("words")
    short = sorted(r[0] for r in items.filter(n < WINDOW).select(n).distinct().collect())
    own = F.array().cast("array<long>")
    for k in short:
        own = F.when(n == k, _windows(k)).otherwise(own)
    windows = items.withColumn("size", F.least(n, F.lit(WINDOW))).withColumn(
        "window", F.explode(F.when(n < WINDOW, own).otherwise(_windows(WINDOW))))
    windows = settle(windows.select("window", "size", "item_id").distinct(), "item-windows")
    long_items = _fingerprints(items.filter(n >= WINDOW), []).select(F.explode("prints").alias("print"))
    item_prints = settle(long_items.union(windows.filter(F.col("size") < WINDOW).select("window")).distinct(), "item-prints")

    text = F.col("text").cast("string")
    read = docs.select(F.col("doc_id"), F.md5(F.coalesce(text, F.lit("")).cast("binary")).alias("text_key"),
                       word_hashes(text).alias("words"))
    read = _fingerprints(read, short).select("doc_id", "text_key", F.size("words").alias("n_words"), "prints")
    prints = settle(read, "fingerprints")
    suspects = prints.select("text_key", F.explode("prints").alias("print")).join(item_prints, "print", "left_semi")
    suspects = settle(suspects.select("text_key").distinct(), "suspects")

    # Copies are compared once: what a text shares with the benchmark depends on it alone.
    keyed = docs.select(text.alias("text"), F.md5(F.coalesce(text, F.lit("")).cast("binary")).alias("text_key"))
    chosen = keyed.join(suspects, "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
    chosen = settle(chosen.select("text_key", word_hashes(F.col("text")).alias("words")), "suspect-words")
    found = [chosen.select("text_key", F.posexplode(_windows(k)).alias("place", "window")) for k in [*short, WINDOW]]
    places = found[0]
    for more in found[1:]:
        places = places.unionByName(more)
    hits = places.join(windows, "window").groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("place", (F.col("place") + F.col("size")).alias("end")))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    nothing = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    covered = F.aggregate("spans", nothing, lambda done, s: F.struct(
        (done["covered"] + F.greatest(s["end"] - F.greatest(s["place"], done["end"]), F.lit(0))).alias("covered"),
        F.greatest(done["end"], s["end"]).alias("end")), lambda done: done["covered"])
    hits = settle(hits.select("text_key", covered.alias("n_hit"), "items"), "hits")
    return prints.drop("prints").join(hits, "text_key", "left").select(
        "doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """At least one word in ``CONTAMINATED_SHARE`` lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` less those with a contaminated text, whatever their
    ``doc_id``."""
    key = F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), benchmark)
    bad = settle(found.filter(is_contaminated()).select(F.col("doc_id").alias("key")).distinct(), "contaminated")
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(bad, "key", "left_anti").select("row.*")
