"""Quality rules: plain text statistics and robust multivariate outliers.

Each text is described by a few statistics. For every language and source, the minimum
covariance determinant picks the most compact part of the documents: starting from robust
centres, it keeps the share ``CORE`` with the smallest Mahalanobis distances, estimates
mean and covariance anew from those, and repeats. Junk can therefore not hide itself by
widening the spread. The covariance is scaled up to that of all clean documents, and
documents that lie further out than nearly all clean ones would are rejected.

All work is SQL expressions and aggregates: a group of any size sends one row of sums per
task, and a 4 x 4 covariance is inverted by its Cholesky factor, written out as columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import bounded, settle

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
FEATURES = ["word_length", "symbol_rate", "line_repeats", "word_repeats"]
# Standard deviations added to each feature, as several are 0 in nearly all clean texts: 3 %
# of word length, 3 symbols in 100 words, and a tenth of the lines or words, since one line
# that comes twice is already a large share of a short text.
LEAST_SPREAD = [0.03, 0.03, 0.1, 0.1]
CORE = 0.75
STEPS = 4
# Groups with fewer documents use the estimate of their language, then that of all.
LEAST_GROUP = 200
# Share of documents that a normal distribution would put beyond the limit.
TAIL = 0.001
LEAST_WORDS = 50


def _windows() -> Column:
    """A hash for every three consecutive entries of the column ``words``."""
    words = F.col("words")
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                       lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` columns ``doc_id``, ``lang``, ``source`` with the statistics of each text:
    words, their characters, symbols, lines equal to an earlier one, and words in repeated
    3-word windows. A null text has none of them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"),
                       F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"),
                       (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"))
    # Windows sorted by hash have their repeats side by side; the repeats' places are merged.
    read = read.withColumn("windows", _windows())
    sorted_windows = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    read = read.withColumn("by_hash", F.when(repeats, sorted_windows))
    twice = F.filter("by_hash", lambda x, i: (x["h"] == F.get("by_hash", i - 1)["h"]) | (x["h"] == F.get("by_hash", i + 1)["h"]))
    places = F.array_sort(F.transform(twice, lambda x: x["i"]))
    merged = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, i: F.struct(
        (done["n"] + i + 3 - F.greatest(i, done["end"])).alias("n"), (i + 3).alias("end")), lambda done: done["n"])
    return read.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.when(repeats, merged), F.lit(0)).cast("long").alias("n_repeat_words"))


def _features(stats: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return stats.select(
        "*", F.log(F.greatest("word_chars", F.lit(1)) / words).alias("word_length"),
        F.log1p(F.col("n_symbols") / words).alias("symbol_rate"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("line_repeats"),
        (F.col("n_repeat_words") / words).alias("word_repeats"))


def _group_keys() -> list[Column]:
    """Keys of a row's groups: language and source, language, all. A null is a value too."""
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in ("lang", "source"))
    return [F.xxhash64(F.lit(0), lang, source), F.xxhash64(F.lit(1), lang), F.xxhash64(F.lit(2))]


def _estimate(members: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance per ``group_key``, scaled from the core to
    the whole group; a feature's variance never falls below its least spread."""
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = members.groupBy("group_key").agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)],
        *[(core_scale() * F.covar_pop(FEATURES[i], FEATURES[j])).alias(f"c{i}{j}") for i, j in pairs])
    for i, j in pairs:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        if i == j:
            sums = sums.withColumn(f"l{i}{i}", F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[i] ** 2))
        else:
            sums = sums.withColumn(f"l{i}{j}", rest / F.col(f"l{j}{j}"))
    return sums.drop(*[f"c{i}{j}" for i, j in pairs])


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor."""
    z = []
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * z[k]
        z.append(rest / F.col(f"l{i}{i}"))
    return sum((x * x for x in z[1:]), z[0] * z[0])


def distance_limit(tail: float = TAIL) -> float:
    """Squared distance that a normal vector of four features exceeds with chance ``tail``:
    exp(-x / 2) * (1 + x / 2) = tail, solved by halving."""
    low, high = 0.0, 2000.0
    for _ in range(80):
        x = (low + high) / 2
        low, high = (x, high) if math.exp(-x / 2) * (1 + x / 2) > tail else (low, x)
    return high


def core_scale(core: float = CORE) -> float:
    """How much larger the covariance of a normal vector of four features is than that of
    its share ``core`` with the smallest distances."""
    x = distance_limit(1 - core)
    return core / (1 - math.exp(-x / 2) * (1 + x / 2 + x * x / 8))


def robust_estimates(features: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of every group with its row count."""
    rows = features.select(*FEATURES, F.explode(F.array(*_group_keys())).alias("group_key"))
    medians = settle(rows.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(f, 0.5).alias(f"m{i}") for i, f in enumerate(FEATURES)]), "centres")
    start = medians.drop("n")
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            start = start.withColumn(f"l{i}{j}", F.lit(LEAST_SPREAD[i] if i == j else 0.0))
    for _ in range(STEPS):
        far = rows.join(bounded(start), "group_key").select("group_key", *FEATURES, _distance().alias("distance"))
        cut = settle(far.groupBy("group_key").agg(F.percentile_approx("distance", CORE).alias("cut")), "core-limits")
        core = far.join(bounded(cut), "group_key").filter("distance <= cut")
        start = settle(_estimate(core), "estimates")
    return settle(start.join(medians.select("group_key", "n"), "group_key"), "robust-estimates")


def judge_quality(docs: DataFrame) -> DataFrame:
    """``text_statistics`` of every row with ``base_failed`` (too few words or too many
    repeated ones), ``distance`` (squared, to its group's robust centre) and ``kept``."""
    features = settle(_features(text_statistics(docs)), "text-statistics")
    estimates = robust_estimates(features)
    usable = (F.col("level") == 2) | (F.col("n") >= LEAST_GROUP)
    groups = settle(features.select("lang", "source").distinct().select(
        "*", F.posexplode(F.array(*_group_keys())).alias("level", "group_key")).join(estimates, "group_key").filter(
        usable).groupBy("lang", "source").agg(F.min_by("group_key", "level").alias("group_key")), "group-choice")
    choice = groups.select(_group_keys()[0].alias("own_key"), "group_key").join(estimates, "group_key").drop("group_key", "n")
    choice = settle(choice, "chosen-estimates")
    far = features.withColumn("own_key", _group_keys()[0]).join(bounded(choice), "own_key").withColumn("distance", _distance())
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return far.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("distance") <= distance_limit())).alias("kept"), "distance")
