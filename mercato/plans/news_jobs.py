"""News ingestion and lexicon-labelling jobs over a folder of tables.

Each function takes a session and the folder holding ``news_articles`` (and
``polarity_lexicon`` where scores are needed) and returns its result.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import text as TX
from mercato.operators import labelling as LB
from mercato.plans.common import load, materialize, spread
from mercato.session import output_dir
from mercato.sources import tables

log = logging.getLogger("mercato")

HIGH_CONFIDENCE = 0.7
CONTENT_WORDS = 200


def ingest_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw articles with the expected text columns (absent ones added as null and
    named in a warning), stored as a table with values unchanged."""
    raw = tables.read_table(spark, data_dir, "news_articles")
    news = tables.conform_news(raw)
    out = output_dir(spark, "ingest_news")
    news.write.mode("overwrite").parquet(f"{out}/news_articles")
    return spark.read.parquet(f"{out}/news_articles")


def combined_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, description and content joined into the text the labelling reads."""
    news = load(spark, data_dir, "news_articles")
    return news.select("article_id", TX.combine_text().alias("combined_text"))


def lexicon_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct positive, negative, neutral and strong market terms per article."""
    news = load(spark, data_dir, "news_articles").select("article_id", F.lower(TX.combine_text()).alias("_lt"))
    hits = LB.lexicon_hits(F.col("_lt"))
    return news.select("article_id", *[c.alias(n) for n, c in hits.items()])


def lexicon_from(spark: SparkSession, data_dir: str) -> LB.PolarityLexicon:
    return LB.PolarityLexicon(tables.read_table(spark, data_dir, "polarity_lexicon"))


def article_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinion-word polarity in [-1, 1] per article, with the number of scored words."""
    news = load(spark, data_dir, "news_articles").select("article_id", F.lower(TX.combine_text()).alias("_lt"))
    scored = LB.polarity_columns(news, "_lt", lexicon_from(spark, data_dir))
    return scored.select("article_id", "polarity", "n_scored")


def labelled_articles(spark: SparkSession, data_dir: str, *columns: str | Column) -> DataFrame:
    """The id of every article with its lexicon label, confidence and polarity, and with those
    of its own ``columns``, or texts made of them, that the job needs.

    The labels are written once under the job's output folder and read back, so
    reports that filter or aggregate them reuse the stored rows instead of
    re-running the text scoring inside their own plans. Texts that no one reads are not
    stored, and jobs take other columns from here too, as the articles' file is slow to read."""
    labelled = LB.label_articles(load(spark, data_dir, "news_articles"), lexicon_from(spark, data_dir))
    labelled = labelled.select("article_id", *columns, "stock_sentiment", "confidence_score", "polarity_score")
    out = output_dir(spark, "labelled_articles")
    labelled.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def label_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole labelling job: label every article, write the labelled table as CSV
    with a header (multi-line text quoted so it reads back equal), and report the
    class distribution and summary."""
    raw = tables.read_table(spark, data_dir, "news_articles")
    missing = tables.missing_columns(raw)
    if missing:
        log.warning("news input lacks expected columns %s", missing)
    labelled = LB.label_articles(spread(tables.conform_news(raw)), lexicon_from(spark, data_dir))
    out = output_dir(spark, "label_news")
    labelled.write.mode("overwrite").parquet(f"{out}/labelled.parquet")
    stored = spark.read.parquet(f"{out}/labelled.parquet")
    tables.write_table(stored, f"{out}/labelled.csv", fmt="csv")
    for r in stored.groupBy("stock_sentiment").count().collect():
        log.info("label %s: %d articles", r["stock_sentiment"], r["count"])
    s = summarise(stored).first()
    log.info("labelled %d articles, mean confidence %.3f, mean polarity %.3f", s["n_articles"],
             s["mean_confidence"] or 0.0, s["mean_polarity"] or 0.0)
    return stored


def summarise(labelled: DataFrame) -> DataFrame:
    return labelled.agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("confidence_score").alias("mean_confidence"),
        F.avg("polarity_score").alias("mean_polarity"),
        F.count_if(F.col("confidence_score") >= HIGH_CONFIDENCE).alias("high_confidence"),
        F.count_if(F.col("stock_sentiment") == "Positive").alias("n_positive"),
        F.count_if(F.col("stock_sentiment") == "Negative").alias("n_negative"),
        F.count_if(F.col("stock_sentiment") == "Neutral").alias("n_neutral"),
    )


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article count, mean confidence and polarity, high-confidence count and count
    per label."""
    return summarise(labelled_articles(spark, data_dir))


def histogram(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from the minimum to the maximum (lower bound included, the
    last bin also holding the maximum), all bins present. The bounds are one
    aggregate row; the counts are a ``groupBy`` on the bin number."""
    spark = values.sparkSession
    lo, hi = values.agg(F.min(column), F.max(column)).first()
    if lo is None:
        lo, hi = 0.0, 0.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    v = F.col(column)
    # The bin is the number of inner lower bounds at or below the value, which keeps
    # values that sit exactly on a bound in the bin that bound starts. The value is
    # referenced once, so an upstream expression is never copied per bound.
    inner = F.array(*[F.lit(lo + i * w) for i in range(1, bins)])
    b = F.size(F.filter(inner, lambda x: v >= x))
    counts = values.filter(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the labelled articles' confidence scores.

    The labels are stored once, so the bounds and the counts read the same rows."""
    return histogram(labelled_articles(spark, data_dir).select("confidence_score"), "confidence_score", 10)


def title_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 characters of each title, with '...' when cut."""
    news = load(spark, data_dir, "news_articles")
    return news.select("article_id", TX.ellipsize("title", 50).alias("title_preview"))


def high_confidence_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles labelled with confidence of at least 0.7, with a title preview and
    their number on every row."""
    labelled = labelled_articles(spark, data_dir, "title")
    high = labelled.filter(F.col("confidence_score") >= HIGH_CONFIDENCE).select(
        "article_id", "stock_sentiment", "confidence_score", TX.ellipsize("title", 50).alias("title_preview")
    )
    out = output_dir(spark, "high_confidence")
    high.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    n = stored.count()
    log.info("%d high-confidence articles", n)
    return stored.withColumn("n_high", F.lit(n).cast("bigint"))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the lexicon labels of articles agree with their cleaned sentiment: rows
    per pair of labels, with the share of equal labels and Cohen's kappa on each."""
    words = ["negative", "neutral", "positive"]
    lexicon = labelled_articles(spark, data_dir).select("article_id", "stock_sentiment")
    clean = load(spark, data_dir, "news_clean").filter(F.col("sentiment").isin(words)).select("article_id", "sentiment")
    found = clean.join(lexicon, "article_id").groupBy("sentiment", "stock_sentiment").agg(F.count(F.lit(1)).alias("n"))
    pairs = spark.createDataFrame([(a, b.capitalize()) for a in words for b in words], "sentiment string, stock_sentiment string")
    # Nine rows from here on.
    table = pairs.join(found, ["sentiment", "stock_sentiment"], "left").withColumn("n_rows", F.coalesce("n", F.lit(0)).cast("long"))
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("n_rows").over(everything)
    same = F.col("sentiment") == F.lower("stock_sentiment")
    row, column = (F.sum("n_rows").over(Window.partitionBy(c)) for c in ("sentiment", "stock_sentiment"))
    table = table.withColumn("total", total).withColumn("chance", F.when(same, row.cast("double") * column))
    share = F.sum(F.when(same, F.col("n_rows"))).over(everything) / F.nullif("total", F.lit(0))
    table = table.withColumn("agreement", share).withColumn(
        "e", F.sum("chance").over(everything) / F.nullif(F.col("total").cast("double") * F.col("total"), F.lit(0.0)))
    kappa = F.when(F.col("e") < 1, (F.col("agreement") - F.col("e")) / (1 - F.col("e")))
    return table.select("sentiment", "stock_sentiment", "n_rows", "agreement", kappa.alias("kappa"))


def written_day(published: str = "publishedAt") -> Column:
    """The date that a text starts with, as YYYY-MM-DD or DD/MM/YYYY; null if there is none
    or no such date exists."""
    days = [F.try_to_timestamp(F.regexp_extract(published, pattern, 0), F.lit(fmt)).cast("date")
            for pattern, fmt in ((r"^\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"), (r"^\d{2}/\d{2}/\d{4}", "dd/MM/yyyy"))]
    return F.coalesce(*days)


def daily_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, labels and mean polarity per day of publication. An article that was
    fetched again counts once, as first fetched; those without a day are counted in a report."""
    facts = F.struct("publishedAt", "stock_sentiment", "polarity_score")
    labelled = labelled_articles(spark, data_dir, "url", "publishedAt")
    fetched = labelled.select("article_id", "url", "publishedAt")
    labels = labelled.select("article_id", "stock_sentiment", "polarity_score")
    articles = fetched.join(labels, "article_id").groupBy("url").agg(F.min_by(facts, "article_id").alias("a")).select("a.*")
    counts = [F.count_if(F.col("stock_sentiment") == label).alias(f"n_{label.lower()}")
              for label in ("Positive", "Neutral", "Negative")]
    days = articles.groupBy(written_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_articles"), *counts, F.avg("polarity_score").alias("mean_polarity"))
    stored = materialize(spark, days, "daily_news_sentiment", "days")
    undated = stored.filter("day is null").select(F.col("n_articles").alias("articles_without_day"))
    tables.write_report(undated, f"{output_dir(spark, 'daily_news_sentiment')}/undated.json")
    return stored.filter("day is not null")


def daily_news_digest(spark: SparkSession, data_dir: str, most: int = 3) -> DataFrame:
    """For each day, the positive and the negative articles with the strongest wording, as
    short title previews. An article that was fetched again counts once, as first fetched."""
    labelled = labelled_articles(spark, data_dir, "url", "title", "publishedAt")
    fetched = labelled.groupBy("url").agg(
        F.min_by(F.struct("article_id", "title", "publishedAt"), "article_id").alias("a")).select("a.*")
    labels = labelled.filter("stock_sentiment != 'Neutral'")
    labels = labels.select("article_id", "stock_sentiment", "confidence_score", "polarity_score")
    rows = fetched.join(labels, "article_id").withColumn("day", written_day()).filter("day is not null")
    # Equal means can differ in their last digits.
    strength = F.round(F.when(F.col("stock_sentiment") == "Positive", -F.col("polarity_score")).otherwise(F.col("polarity_score")), 9)
    place = F.row_number().over(Window.partitionBy("day", "stock_sentiment").orderBy(strength, "article_id"))
    return rows.withColumn("rank", place).filter(F.col("rank") <= most).select(
        "day", "stock_sentiment", "rank", "article_id", TX.ellipsize("title", 50).alias("title_preview"),
        "confidence_score", "polarity_score")


def fetched_articles(raw: DataFrame) -> DataFrame:
    """One cleaned row per url of fetched news, from its latest version. ``news_id`` is a hash
    of the url, so it stays the same in later runs."""
    texts = ["title", "description", "content"]
    rows = raw.select("url", TX.published_at("publishedAt").alias("published"), *texts)
    latest = rows.groupBy("url").agg(F.max(F.struct("published", *texts)).alias("a"), F.count(F.lit(1)).alias("n_fetched"))
    return latest.select(
        F.xxhash64("url").alias("news_id"), "url", "a.published", TX.clean_words("a.title").alias("title_clean"),
        TX.clean_words("a.description").alias("description_clean"), TX.clean_words("a.content", CONTENT_WORDS).alias("content_clean"),
        "n_fetched")


def prepare_fetched_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ingestion job for news files as fetched, without ids: one cleaned row per
    article, ready for a classifier trained on the cleaned news."""
    raw = spread(tables.conform_news(tables.read_table(spark, data_dir, "news_articles").drop("article_id")))
    unreadable = raw.filter(F.col("publishedAt").isNotNull() & TX.published_at("publishedAt").isNull()).count()
    if unreadable:
        log.warning("%d publication times are unreadable", unreadable)
    return materialize(spark, fetched_articles(raw), "prepare_fetched_news", "articles")
