"""Work that must not grow faster than its tables: uneven files, repeated passes, extra shuffles."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators import classify as CL
from mercato.operators import labelling as LB
from mercato.operators import sampling as SM
from mercato.plans import classifier_jobs as CJ
from mercato.plans import common, stock_jobs, training_jobs
from mercato.streaming import news_stream


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def articles(spark, n=400):
    return spark.range(n).select(
        F.col("id").alias("article_id"), F.lit("Shares gain").alias("title"), F.lit("A good day").alias("description"),
        F.concat(F.lit("Profit of firm "), "id").alias("content"), F.lit("2023-01-01").alias("publishedAt"),
        F.concat(F.lit("https://news.example/"), "id").alias("url"))


@pytest.fixture
def one_row_group(spark, tmp_path):
    """A folder whose news is one row group, read in many splits of which one has rows."""
    articles(spark).coalesce(1).write.parquet(f"{tmp_path}/news_articles.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def rows_by_split(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_rows_of_one_row_group_are_spread(spark, one_row_group):
    raw = spark.read.parquet(f"{one_row_group}/news_articles.parquet")
    assert raw.rdd.getNumPartitions() > 4 and rows_by_split(raw) == [400]
    assert max(rows_by_split(common.spread(raw))) <= 200


def test_arriving_articles_are_spread(spark, one_row_group):
    stream = news_stream.article_stream(spark, one_row_group).withColumn("task", F.spark_partition_id())
    news_stream._run(stream, f"{one_row_group}/rows", f"{one_row_group}/progress")
    assert spark.read.parquet(f"{one_row_group}/rows").select("task").distinct().count() > 1


def test_training_text_is_made_once(spark):
    assert plan(training_jobs.training_examples(articles(spark))).count("regexp_extract_all(") == 1


def test_every_market_term_is_searched_once(spark):
    lexicon = LB.PolarityLexicon(spark.createDataFrame([("good", 0.7, None, "word")], "word string, polarity double, intensity double, kind string"))
    found = LB.label_articles(articles(spark), lexicon)
    assert plan(found).count("uptrend") == 1
    assert found.select("stock_sentiment").distinct().collect() == [("Positive",)]


def test_terms_are_searched_in_the_different_words_of_a_text(spark):
    """Also inside words, over several words, and next to signs and letters of other alphabets."""
    texts = ["again and again", "target price up", "target price, up", "target up price up", "éuptrendé buy2sell", "strong  buy", "",
             "beat expectations beat expectations", "record-earnings rise"]
    rows = spark.createDataFrame([(t, t) for t in texts], "title string, content string")
    tokens = F.regexp_extract_all("title", F.lit(r"\p{L}+"), 0)
    rows = rows.withColumn("words", LB.distinct_words(tokens))
    kinds = {"hits": [*LB.MARKET_TERMS["pos_hits"], *LB.MARKET_TERMS["strong_hits"], "y2s", "2", "é"]}
    found = rows.select("title", LB.lexicon_hits(F.col("title"), kinds, F.col("words"))["hits"].alias("n")).collect()
    assert {r["title"]: r["n"] for r in found} == {t: sum(term in t for term in set(kinds["hits"])) for t in texts}
    lexicon = LB.PolarityLexicon(spark.createDataFrame([("good", 0.7, None, "word")], "word string, polarity double, intensity double, kind string"))
    assert "array_distinct" in plan(LB.label_articles(articles(spark), lexicon))


def test_training_rows_are_made_without_storing_whole_articles(spark, tmp_path):
    articles(spark).write.parquet(f"{tmp_path}/news_articles.parquet")
    spark.createDataFrame([("good", 0.7, None, "word")], "word string, polarity double, intensity double, kind string").write.parquet(
        f"{tmp_path}/polarity_lexicon.parquet")
    rows = CJ.labelled_training_rows(spark, str(tmp_path))
    stored = {c for file in rows.inputFiles() for c in spark.read.parquet(file).columns}
    assert "training_text" in stored and "content" not in stored
    assert rows.count() == 400 and rows.filter("label = 2 and training_text like 'Shares gain A good day Profit of firm %'").count() == 400


@pytest.mark.parametrize("job", [CJ.train_sentiment_classifier, CJ.train_accuracy_stopped_classifier])
def test_training_rows_are_written_before_they_are_split(spark, tmp_path, monkeypatch, job):
    class Seen(Exception):
        pass

    def split(rows, *_):
        raise Seen(plan(rows))

    articles(spark).write.parquet(f"{tmp_path}/news_articles.parquet")
    spark.createDataFrame([("good", 0.7, None, "word")], "word string, polarity double, intensity double, kind string").write.parquet(
        f"{tmp_path}/polarity_lexicon.parquet")
    monkeypatch.setattr(SM, "three_way_split", split)
    with pytest.raises(Seen) as seen:
        job(spark, str(tmp_path))
    assert "regexp" not in str(seen.value) and "Join" not in str(seen.value)


def test_weights_are_updated_in_blocks_of_bounded_size():
    draw = np.random.default_rng(3)
    start, gradients = draw.normal(size=(20_000, 3)), draw.normal(size=(2, 20_000, 3))
    weights, plain = start.copy(), start.copy()
    adam = CL.Adam([weights], 0.1)
    mean, square = np.zeros_like(start), np.zeros_like(start)
    for t, g in enumerate(gradients, 1):
        adam.step([g])
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        plain -= 0.1 * mean / (1 - 0.9 ** t) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    assert np.allclose(weights, plain, rtol=1e-9, atol=1e-12)
    assert np.size(adam.spare) < weights.size and np.size(adam.scale) < weights.size


def test_gradient_by_weight_adds_up_the_rows():
    r, c, v = np.array([0, 0, 1]), np.array([2, 0, 2]), np.array([1.0, 2.0, 3.0])
    g, w = np.array([[1.0, -1.0], [0.5, 2.0]]), np.ones((4, 2))
    dense = np.zeros((2, 4))
    dense[r, c] = v
    assert np.allclose(CL.weight_gradient(r, c, v, g, w, 0.1), dense.T @ g / 2 + 0.1)


def test_ranking_sorts_few_texts_at_a_time():
    assert 2 ** SM.bucket_bits(400_000) >= 8


def test_terms_are_tested_after_counting(spark, tmp_path):
    rows = articles(spark).select("article_id", F.when(F.col("article_id") % 2 == 0, "positive").otherwise("negative").alias("sentiment"),
                                  F.lit("firm").alias("title_clean"), F.lit("news").alias("description_clean"),
                                  F.when(F.col("article_id") % 2 == 0, "splendid growth").otherwise("dreadful").alias("content_clean"))
    rows.write.parquet(f"{tmp_path}/news_clean.parquet")
    found = training_jobs.mine_sentiment_terms(spark, str(tmp_path))
    assert "Generate" not in plan(found)
    assert {"splendid", "dreadful"} <= {r["term"] for r in found.collect()}


def sales(spark, rows):
    return spark.createDataFrame(rows, "id long, date date, store_nbr int, family string, sales double, onpromotion long")


def test_copies_and_corrections_take_one_shuffle(spark):
    day = datetime.date(2023, 1, 1)
    days = stock_jobs.versions_by_day(sales(spark, [
        (1, day, 1, "EGGS", 5.0, 0), (1, day, 1, "EGGS", 5.0, 0), (2, day, 1, "EGGS", 6.0, 1), (3, day, 1, "EGGS", None, 0)]))
    assert "Expand" not in plan(days) and plan(days).count("Exchange") == 1
    r = days.first()
    assert (tuple(r["best"]), r["n_rows"], r["n_versions"], r["n_sold"]) == ((2, 6.0, 1), 4, 3, 2)


def test_stock_outs_shuffle_whole_series_once(spark, tmp_path):
    start = datetime.date(2023, 1, 1)
    rows = [(100 * f + d, start + datetime.timedelta(d), 1, family, 0.0 if f == 0 and d in (10, 11, 14) else 9.0, 0)
            for f, family in enumerate(("EGGS", "MILK")) for d in range(20)]
    sales(spark, rows).write.parquet(f"{tmp_path}/sales_history.parquet")
    spells = stock_jobs.suspected_stock_outs(spark, str(tmp_path))
    before_windows = plan(spells).split("Window")[-1]
    assert plan(spells).count("Exchange hashpartitioning(store_nbr") + plan(spells).count("Exchange hashpartitioning(family") <= 4
    assert before_windows.count("Exchange") >= 1
    assert sorted((r["first_date"].day, r["n_days"], r["lost_sales"]) for r in spells.collect()) == [(11, 2, 18.0), (15, 1, 9.0)]
