"""Toxic texts, told apart by how well two dictionaries compress them.

From labelled texts, one zstandard dictionary is made of word beginnings typical of toxic texts
and one of the common ones of ordinary texts. Each word's beginning in a text is a window. It is
compressed with both, and a window that gets shorter with the toxic dictionary by a threshold
counts as a hit. A logistic curve turns a text's hits into a score; curve and threshold are
those that fit the labelled texts best.

Beginnings catch the forms of a word together. They are written in UTF-16, as a match of a few
single bytes would save less than the frame around it costs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import settle

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# About so many labelled texts are learnt from, whatever the size of the corpus.
SAMPLE = 20_000
# Characters of a window. A shorter word ends in a space.
WINDOW = 5
# A typical beginning is so many times more often in toxic texts than in ordinary ones, with a
# log-likelihood ratio that chance rarely reaches.
LEAST_LIFT, LEAST_EVIDENCE = 5, 12
# Beginnings in each dictionary, the most frequent ones if there are more.
DICTIONARY_WORDS = 4096
# Thresholds tried, in bytes saved by the toxic dictionary.
GAINS = range(1, 12)
MEMO = 500_000


def windows_of(text: str | None) -> list[str]:
    """The beginning of every word of the text."""
    return [(w.decode() + " ")[:WINDOW] for w in WORD.findall(text.encode().lower())] if text else []


class Windows:
    """Compares both dictionaries on the windows of a text."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        import zstandard as zstd

        def compressor(content: bytes):
            bare = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            return zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(
                content, dict_type=zstd.DICT_TYPE_RAWCONTENT), **bare) if content else zstd.ZstdCompressor(level=3, **bare)

        self._toxic, self._ordinary, self._memo = compressor(toxic), compressor(ordinary), {}

    def _gain(self, start: str) -> int:
        known = self._memo.get(start)
        if known is None:
            if len(self._memo) > MEMO:
                self._memo.clear()
            window = f" {start}".encode("utf-16-le")
            known = self._memo[start] = len(self._ordinary.compress(window)) - len(self._toxic.compress(window))
        return known

    def gains(self, text: str | None) -> np.ndarray:
        """Bytes that the toxic dictionary saves, for every window of the whole text."""
        return np.array([self._gain(w) for w in windows_of(text)], np.int64)


def _features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(hits)), hits > 0, np.log1p(hits), np.log1p(100 * hits / np.maximum(words, 1))])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic curve, by Newton's method; the penalty keeps them finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) + ridge * w
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), slope)
    return w


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    gain: int
    weights: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """All columns and ``score``, from 0 to 1. A text without words scores low."""
        toxic, ordinary, gain, weights = self.toxic, self.ordinary, self.gain, self.weights

        @F.arrow_udf("double")
        def score_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            windows = Windows(toxic, ordinary)
            for texts in batches:
                gains = [windows.gains(t.as_py()) for t in texts]
                found = np.array([((g >= gain).sum(), len(g)) for g in gains], float).reshape(-1, 2)
                yield pa.array(1 / (1 + np.exp(-_features(found[:, 0], found[:, 1]) @ weights)))

        return docs.withColumn("score", score_of(F.col(text).cast("string")))


def _window_sets(docs: DataFrame) -> DataFrame:
    """Distinct windows of each text and a key that near copies share: the smallest hash of
    three in a row."""
    import zlib

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, keys = [], []
            for text in batch.column(1):
                w = windows_of(text.as_py())
                sets.append(list(set(w)))
                keys.append(min((zlib.crc32(" ".join(w[i:i + 3]).encode()) for i in range(max(1, len(w) - 2))), default=0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()), pa.array(sets, pa.list_(pa.string()))],
                ["toxic", "copy_key", "windows"])

    return docs.select(F.col("toxic").cast("int"), F.col("text").cast("string")).mapInArrow(
        work, "toxic int, copy_key long, windows array<string>")


def _joined(starts: list[str]) -> bytes:
    """Dictionary content; the most common beginnings stand last, where matches are cheapest."""
    return f" {' '.join(s.strip() for s in reversed(starts))} ".encode("utf-16-le") if starts else b""


def _evidence(n_toxic: int, n_ordinary: int) -> Column:
    """Log-likelihood ratio of the counts ``toxic`` and ``ordinary`` against equal shares."""
    share = n_toxic / max(1, n_toxic + n_ordinary)
    used = F.col("toxic") + F.col("ordinary")
    cells = [(F.col("toxic"), used * share), (F.col("ordinary"), used * (1 - share)),
             (n_toxic - F.col("toxic"), n_toxic - used * share),
             (n_ordinary - F.col("ordinary"), n_ordinary - used * (1 - share))]
    return 2 * sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Dictionaries and curve from about ``sample`` labelled texts, chosen by a hash of
    their id. Near copies count once, else a copied text's rare words would look typical.
    Without labelled texts of both kinds, every score is one half or the only label's."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = settle(docs.select("doc_id", "text").join(settle(chosen, "labelled-ids"), "doc_id").select("toxic", "text"), "labelled-texts")
    sets = settle(_window_sets(texts).dropDuplicates(["toxic", "copy_key"]), "window-sets")
    count = {r["toxic"]: r["count"] for r in sets.groupBy("toxic").count().collect()}
    n_toxic, n_ordinary = count.get(1, 0), count.get(0, 0)
    used = sets.select("toxic", F.explode("windows").alias("start")).groupBy("start").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    used = settle(used.filter("toxic + ordinary > 1"), "window-counts")
    lift = (F.col("toxic") * max(n_ordinary, 1)) / ((F.col("ordinary") + 1) * max(n_toxic, 1))
    typical = (lift >= LEAST_LIFT) & (_evidence(n_toxic, n_ordinary) >= LEAST_EVIDENCE)
    toxic, ordinary = (
        _joined([r["start"] for r in part.orderBy(F.desc(by), "start").limit(DICTIONARY_WORDS).collect()])
        for part, by in ((used.filter(typical), "toxic"), (used.filter(~typical & (F.col("ordinary") > 0)), "ordinary")))

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(toxic, ordinary)
        for batch in batches:
            gains = [windows.gains(t.as_py()) for t in batch.column(1)]
            hits = [[int((g >= least).sum()) for least in GAINS] for g in gains]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hits, pa.list_(pa.int64())), pa.array([len(g) for g in gains], pa.int64())],
                ["toxic", "hits", "words"])

    seen = texts.select("toxic", "text").mapInArrow(count_hits, "toxic int, hits array<long>, words long").collect()
    y, words = np.array([r["toxic"] for r in seen], float), np.array([r["words"] for r in seen], float)
    hits = np.array([r["hits"] for r in seen], float).reshape(-1, len(GAINS))
    fits = []
    for i, gain in enumerate(GAINS):
        x = _features(hits[:, i], words)
        weights = fit_logistic(x, y)
        signed = (2 * y - 1) * (x @ weights)
        fits.append((np.logaddexp(0, -signed).sum(), gain, weights))
    _, gain, weights = min(fits, key=lambda fit: fit[:2])
    return ToxicityModel(toxic, ordinary, gain, weights)
