"""Training-set jobs over the cleaned, labelled news (``news_clean``): class balance
reports, label codes, weights, seeded splits, shuffles, batches and augmentation.

Only rows whose ``sentiment`` is exactly ``negative``, ``neutral`` or ``positive``
take part in training; other spellings, ``mixed`` and nulls are dropped there.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import text as TX
from mercato.operators import labelling as LB
from mercato.operators import sampling as SM
from mercato.plans.common import load, materialize
from mercato.session import output_dir
from mercato.sources import tables

log = logging.getLogger("mercato")

SEED = 42
LABEL_CODES = {"negative": 0, "neutral": 1, "positive": 2}
BATCH_SIZE = 32
MAX_WORDS = 150
MIN_CHARS = 10


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "news_clean")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.valid_sentiment(_clean(spark, data_dir))


def label_code(col: str = "sentiment"):
    expr = F.lit(None).cast("int")
    for k, v in LABEL_CODES.items():
        expr = F.when(F.col(col) == k, F.lit(v)).otherwise(expr)
    return expr


def clean_text_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned title, description and content joined into one model input text."""
    return _clean(spark, data_dir).select("article_id", TX.join_clean_text().alias("text"), "sentiment")


def class_distribution(df: DataFrame, label: str = "sentiment") -> DataFrame:
    """Count and percentage per distinct non-null label, largest first."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per label value: the total is a window over this small table.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(label, "n_rows", (100.0 * F.col("n_rows") / total).alias("pct"))


def sentiment_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance report of the labelled articles before balancing."""
    return class_distribution(_clean(spark, data_dir))


def imbalance(df: DataFrame, label: str = "sentiment", limit: float = 5.0) -> DataFrame:
    """Largest over smallest class count, flagged above ``limit``; ties go to the
    alphabetically first class. No rows gives one row of nulls with zero classes."""
    counts = SM.class_counts(df, label)
    agg = counts.agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.min_by(label, F.struct((-F.col("n_c")).alias("a"), F.col(label).alias("b"))).alias("largest_class"),
        F.min_by(label, F.struct(F.col("n_c").alias("a"), F.col(label).alias("b"))).alias("smallest_class"),
        F.max("n_c").alias("_mx"),
        F.min("n_c").alias("_mn"),
    )
    ratio = F.try_divide(F.col("_mx").cast("double"), F.col("_mn").cast("double"))
    return agg.select("n_classes", "largest_class", "smallest_class", ratio.alias("ratio"), (ratio > limit).alias("flagged"))


def class_imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest-to-smallest class ratio of the three sentiments, flagged above 5."""
    return imbalance(_valid(spark, data_dir))


def class_weights(df: DataFrame, label: str = "sentiment") -> DataFrame:
    """Balanced weights ``n / (k * n_c)`` with 0-based codes in label order."""
    counts = SM.class_counts(df, label)
    # One row per class: codes and totals are windows over this small table.
    everything = Window.partitionBy()
    return counts.select(
        label,
        (F.row_number().over(Window.orderBy(label)) - 1).cast("int").alias("label"),
        F.col("n_c").alias("n_rows"),
        (F.sum("n_c").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n_c"))).alias("weight"),
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights for class-weighted training over the three sentiments."""
    return class_weights(_valid(spark, data_dir)).select("sentiment", "label", "n_rows", "weight")


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes 0..k-1 for every distinct non-null label in code-point order."""
    counts = _clean(spark, data_dir).filter(F.col("sentiment").isNotNull()).groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # One row per distinct label: numbering this small table on one partition is intended.
    code = (F.row_number().over(Window.orderBy("sentiment")) - 1).cast("int")
    return counts.select("sentiment", code.alias("code"), "n_rows")


def balanced_rows(spark: SparkSession, data_dir: str, seed: int = SEED, neutral_cap: int = 80) -> DataFrame:
    """All negative and positive rows and at most ``neutral_cap`` neutral ones (seeded,
    without replacement), with ``label`` codes and a seeded ``position``."""
    kept = SM.downsample(_clean(spark, data_dir), "article_id", "sentiment", {"neutral": neutral_cap},
                         keep=["negative", "positive"], seed=seed)
    kept = kept.withColumn("label", label_code())
    return SM.shuffle_positions(kept, "article_id", seed).withColumn("position", F.col("position").cast("int"))


def balance_clean_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole balancing job: down-sample neutral rows to 80, shuffle, encode labels,
    write the balanced set as CSV and report the label mapping and class weights."""
    out = output_dir(spark, "balance_news")
    rows = balanced_rows(spark, data_dir).select(
        "article_id", "title_clean", "description_clean", "content_clean", "sentiment", "label", "position"
    )
    rows.write.mode("overwrite").parquet(f"{out}/balanced.parquet")
    stored = spark.read.parquet(f"{out}/balanced.parquet")
    tables.write_table(stored.orderBy("position"), f"{out}/balanced.csv", fmt="csv")
    log.info("label mapping: %s", LABEL_CODES)
    for r in class_weights(stored).collect():
        log.info("class %s weight %.4f (%d rows)", r["sentiment"], r["weight"], r["n_rows"])
    return stored


def stratified_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable stratified 80/20 train/test split (seed 42)."""
    s = SM.stratified_split(_valid(spark, data_dir), "article_id", "sentiment", 0.2, SEED)
    return s.select("article_id", "sentiment", "split")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable stratified 75 / 17.5 / 7.5 train, validation and test split."""
    s = SM.three_way_split(_valid(spark, data_dir), "article_id", "sentiment", 0.25, 0.3, SEED)
    return s.select("article_id", "sentiment", "split")


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A permutation of all labelled articles fixed by seed 42."""
    s = SM.shuffle_positions(_clean(spark, data_dir).select("article_id"), "article_id", SEED)
    return s.select("article_id", F.col("position").cast("int").alias("position"))


def assign_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded shuffle of the valid rows cut into batches of 32, last one partial."""
    s = SM.assign_batches(_valid(spark, data_dir).select("article_id"), "article_id", BATCH_SIZE, SEED)
    return s.select("article_id", "batch")


def length_grouped_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 32 texts of similar length. Rows in random order are cut into groups of up
    to 50 batches, and each group is ordered from long to short; a text counts at most 128
    words."""
    length = F.least(F.size(TX.words(TX.join_clean_text())), F.lit(128))
    rows = _valid(spark, data_dir).select("article_id", length.cast("int").alias("length"))
    n = rows.count()
    m = max(1, min(50, n // 128))
    mixed = SM.seeded_rank(rows, "article_id", SEED, n_rows=n)
    mixed = mixed.withColumn("group", F.floor(F.col("rank") / (BATCH_SIZE * m)))
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("length"), "rank")) - 1
    return mixed.select("article_id", "length", (F.col("group") * m + F.floor(place / BATCH_SIZE)).cast("int").alias("batch"))


def swap_words_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A word-swapped copy of each article's cleaned content."""
    df = _clean(spark, data_dir).select("article_id", "content_clean")
    h1 = SM.seeded_hash(SEED, "article_id", F.lit(1))
    h2 = SM.seeded_hash(SEED, "article_id", F.lit(2))
    out = SM.swap_words(df, "content_clean", "augmented", h1, h2)
    return out.select("article_id", F.size(TX.words("content_clean")).cast("int").alias("n_words"), "augmented")


def insert_term_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of each article's cleaned content with one finance term inserted."""
    df = _clean(spark, data_dir).select("article_id", "content_clean")
    h1 = SM.seeded_hash(SEED, "article_id", F.lit(3))
    h2 = SM.seeded_hash(SEED, "article_id", F.lit(4))
    out = SM.insert_term(df, "content_clean", h1, h2)
    return out.select("article_id", F.size(TX.words("content_clean")).cast("int").alias("n_words"),
                      "augmented", "inserted")


def oversample_minority_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and positive classes grown towards half the largest class with
    word-swapped copies of their own rows."""
    rows = _valid(spark, data_dir).select("article_id", "sentiment", TX.join_clean_text().alias("text"))
    return SM.oversample(rows, "article_id", "sentiment", "text", seed=SEED).select(
        "article_id", "sentiment", "text", "augmented"
    )


def _long_enough_text(max_words: int, min_chars: int) -> Column:
    """An array of the article's training text, or of nothing if it is too short to learn from.
    A condition on the text itself would make every text a second time."""
    return F.filter(F.array(TX.training_text(max_words=max_words)), lambda t: F.char_length(t) > min_chars)


def training_example(max_words: int = MAX_WORDS, min_chars: int = MIN_CHARS) -> Column:
    """An article's training text; null if it is too short."""
    return F.get(_long_enough_text(max_words, min_chars), F.lit(0))


def training_examples(news: DataFrame, max_words: int = MAX_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    return news.select("article_id", F.explode(_long_enough_text(max_words, min_chars)).alias("training_text"))


def training_text_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier training text per article; texts of 10 characters or fewer dropped."""
    return training_examples(load(spark, data_dir, "news_articles"))


def mine_sentiment_terms(spark: SparkSession, data_dir: str, least: float = 3.0) -> DataFrame:
    """Words and word pairs that mark good or bad news but that the default lexicon misses.

    ``score`` is the log ratio of a term's shares of positive and of negative rows, in
    standard errors. Terms are counted once per row, before any shuffle."""
    rows = _valid(spark, data_dir).select("sentiment", F.lower(TX.join_clean_text()).alias("text"))
    totals = {r["sentiment"]: r["n_c"] for r in SM.class_counts(rows, "sentiment").collect()}
    words = rows.select("sentiment", TX.words("text").alias("words"))
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.size("words")),
                       lambda a, b: F.concat_ws(" ", a, b))
    terms = words.select("sentiment", F.explode(F.array_distinct(F.concat("words", pairs))).alias("term"))
    counts = terms.groupBy("term").agg(*[F.count_if(F.col("sentiment") == c).alias(f"n_{c}") for c in ("negative", "neutral", "positive")])
    good, bad = F.col("n_positive") + 1, F.col("n_negative") + 1
    ratio = F.log(good / (totals.get("positive", 0) + 2)) - F.log(bad / (totals.get("negative", 0) + 2))
    found = counts.withColumn("score", ratio / F.sqrt(1 / good + 1 / bad)).filter(F.abs("score") >= least)
    # Written first: else Spark would test every word of every row, not each term once.
    found = materialize(spark, found, "mine_sentiment_terms", "scored_terms")
    hits = LB.lexicon_hits(F.col("term"))
    return found.filter((hits["pos_hits"] + hits["neg_hits"] + hits["neu_hits"]) == 0).withColumn(
        "leaning", F.when(F.col("score") > 0, "positive").otherwise("negative"))
