"""Language identification, word first.

A known word counts by its log frequency in each language. An unseen word counts by its
known character runs of five characters, if it has any, else by those of four, and so on
down to single characters. A text is in the language in which its words add up to most.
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

WORD = re.compile(r"[^\W\d_]+")
LONGEST_RUN = 5
# Texts that each language is learned from, at most about; words and character runs kept.
SAMPLE, WORDS, RUNS = 10_000, 100_000, 50_000
# Added to every count, so that a word unknown to one language doesn't exclude it.
PRIOR = 0.5
# Unseen words whose scores a task remembers.
REMEMBERED = 200_000
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def runs_of(word: str, size: int) -> list[str]:
    """Character runs of a word whose ends are marked."""
    marked = f"_{word}_"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


class Scorer(dict):
    """Words to rows of ``table``, which holds a log frequency per language. Rows of unseen
    words are made when first asked for."""

    def __init__(self, words: list[str], word_logs: np.ndarray, runs: list[str], run_logs: np.ndarray):
        super().__init__(zip(words, range(len(words))))
        self.runs, self.run_logs = dict(zip(runs, range(len(runs)))), run_logs
        self.table = np.concatenate([word_logs, np.zeros((REMEMBERED, word_logs.shape[1]))])
        self.known, self.used = len(words), len(words)

    def __missing__(self, word: str) -> int:
        row, self.used = self.used, self.used + 1
        for size in range(LONGEST_RUN, 0, -1):
            found = [self.runs[r] for r in runs_of(word, size) if r in self.runs]
            if found:
                self.table[row] = self.run_logs[found].mean(axis=0)
                break
        else:
            self.table[row] = 0.0
        self[word] = row
        return row

    def score(self, text: str | None) -> np.ndarray | None:
        """Sum of log frequencies per language; None for a text without letters."""
        words = words_of(text)
        if not any(w[0].isalpha() or any(map(str.isalpha, w)) for w in words):
            return None
        total = np.zeros(self.table.shape[1])
        for i in range(0, len(words), REMEMBERED // 2):
            part = words[i:i + REMEMBERED // 2]
            if self.used + len(part) > len(self.table):
                for word in [w for w, row in self.items() if row >= self.known]:
                    del self[word]
                self.used = self.known
            total += self.table[[self[w] for w in part]].sum(axis=0)
        return total


class LanguageModel:
    """Log frequencies of common words and character runs in each language."""

    def __init__(self, languages: list[str], *features: tuple[list[str], np.ndarray]):
        self.languages, self.features = languages, features

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """All columns and ``language``, a struct: ``name``, and ``score`` from 0 to 1, its share
        of the texts' likelihood under all languages. Texts that are null or without a letter
        are ``und`` with score 0; so is every text if no language was learned."""
        languages = self.languages
        (words, word_logs), (runs, run_logs) = self.features
        kind = pa.struct([("name", pa.string()), ("score", pa.float64())])

        @F.arrow_udf("name string, score double")
        def name(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = Scorer(words, word_logs, runs, run_logs)
            for texts in batches:
                found = []
                for t in texts:
                    total = scorer.score(t.as_py()) if languages else None
                    if total is None:
                        found.append({"name": UNKNOWN, "score": 0.0})
                    else:
                        best = int(total.argmax())
                        found.append({"name": languages[best], "score": float(1 / np.exp(total - total[best]).sum())})
                yield pa.array(found, kind)

        return docs.withColumn("language", name(F.col(text).cast("string")))


def _count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of each word in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter((lang, w) for lang, t in zip(*(c.to_pylist() for c in batch.columns)) for w in words_of(t))
            lang, word = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(word, pa.string()), pa.array(found.values(), pa.int64())], ["lang", "word", "n"])

    parts = texts.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(count, "lang string, word string, n long")
    return parts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _common(counts: DataFrame, languages: list[str], most: int) -> tuple[list[str], np.ndarray]:
    """The ``most`` common features, with their log frequency in each language."""
    one_each = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    table = counts.groupBy("feature").agg(F.sum("n").alias("n"), *one_each)
    rows = table.orderBy(F.desc("n"), "feature").limit(most).collect()
    n = np.array([r[2:] for r in rows], float).reshape(len(rows), len(languages)) + PRIOR
    return [r["feature"] for r in rows], np.log(n / n.sum(axis=0)) if rows else n


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model of every ``lang`` in ``docs``, from about ``sample`` texts of each, chosen by a
    hash of the text. Rows with a null ``lang`` or ``text`` teach nothing."""
    known = docs.select("lang", "text").filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], ([], np.empty((0, 0))), ([], np.empty((0, 0))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, sample / n) * (1 << 30)))])
    counts = settle(_count_words(known.filter(draw < limits[F.col("lang")])), "language-words")
    marked = F.concat(F.lit("_"), "word", F.lit("_"))
    size = F.explode(F.sequence(F.lit(1), F.lit(LONGEST_RUN))).alias("size")
    runs = counts.select("lang", "n", marked.alias("marked"), size).filter(F.length("marked") >= F.col("size"))
    place = F.explode(F.sequence(F.lit(1), F.length("marked") - F.col("size") + 1)).alias("place")
    runs = runs.select("lang", "n", "marked", "size", place).groupBy(
        "lang", F.substring("marked", F.col("place"), F.col("size")).alias("feature")).agg(F.sum("n").alias("n"))
    return LanguageModel(languages, _common(counts.withColumnRenamed("word", "feature"), languages, WORDS),
                         _common(settle(runs, "language-runs"), languages, RUNS))
