"""Streaming labelling equals the batch job; classifiers beat the majority class;
saved models are found again."""

import tempfile
from collections import Counter

from folders import data_dir
from oracle import assert_same_rows

from mercato.plans import classifier_jobs as C
from mercato.plans import news_jobs as N
from mercato.streaming import news_stream as ST


def _fresh_output(spark):
    spark.conf.set("mercato.output.dir", tempfile.mkdtemp(prefix="run-"))


def test_stream_labels_equal_batch_and_restart_adds_nothing(spark):
    _fresh_output(spark)
    d = data_dir("sf0.01")
    sink = tempfile.mkdtemp(prefix="run-") + "/labels"
    ckpt = tempfile.mkdtemp(prefix="run-") + "/ckpt"
    streamed = ST.label_news_stream(spark, d, sink, ckpt)
    batch = N.label_news_articles(spark, d)
    assert_same_rows(streamed.select(*batch.columns), batch.toPandas(), key=["article_id"])
    again = ST.label_news_stream(spark, d, sink, ckpt)
    assert again.count() == batch.count()


def _majority_share(labels):
    c = Counter(labels)
    return max(c.values()) / sum(c.values())


def _accuracy(rows):
    return sum(r["label"] == r["predicted"] for r in rows) / len(rows)


def test_weighted_classifier_beats_majority(spark):
    _fresh_output(spark)
    rows = C.train_weighted_classifier(spark, data_dir("sf0.01")).collect()
    assert _accuracy(rows) > _majority_share([r["label"] for r in rows])


def test_embedding_classifier_laws(spark):
    _fresh_output(spark)
    d = data_dir("sf0.01")
    rows = C.train_classifier_on_embeddings(spark, d).collect()
    labels = {r["label"] for r in spark.read.parquet(f"{d}/embeddings.parquet").collect() if r["label"] is not None}
    assert len({r["vec_id"] for r in rows}) == len(rows)
    assert {r["predicted"] for r in rows} <= labels
    again = {r["vec_id"] for r in C.train_classifier_on_embeddings(spark, d).collect()}
    assert again == {r["vec_id"] for r in rows}


def test_embedding_classifier_learns_separable_classes(spark):
    import numpy as np
    import pandas as pd

    # Made-up embeddings for the test: four clusters in 64 dimensions, plus odd rows.
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(4, 64))
    labels = rng.integers(0, 4, 400)
    vecs = centres[labels] + 0.3 * rng.normal(size=(400, 64))
    rows = [(i, [float(v) for v in vecs[i]], int(labels[i])) for i in range(400)]
    rows += [(1000, None, 1), (1001, [0.0] * 63, 2), (1002, [float("nan")] + [0.0] * 63, 3), (1003, [0.0] * 64, None)]
    folder = tempfile.mkdtemp(prefix="run-")
    pdf = pd.DataFrame(rows, columns=["vec_id", "embedding", "label"])
    spark.createDataFrame(pdf, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    _fresh_output(spark)
    out = C.train_classifier_on_embeddings(spark, folder).collect()
    assert len(out) == 80 and all(r["vec_id"] < 1000 for r in out)
    assert _accuracy(out) > _majority_share([r["label"] for r in out]) + 0.3


def test_sentiment_classifier_beats_majority(spark):
    _fresh_output(spark)
    rows = C.train_sentiment_classifier(spark, data_dir("sf0.01")).collect()
    assert _accuracy(rows) > _majority_share([r["label"] for r in rows])


def test_stream_over_a_folder_resumes_and_counts_every_article_once(spark):
    _fresh_output(spark)
    source = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="run-")
    articles = spark.read.parquet(f"{source}/news_articles.parquet")
    spark.read.parquet(f"{source}/polarity_lexicon.parquet").write.parquet(f"{folder}/polarity_lexicon.parquet")
    table = f"{folder}/news_articles.parquet"
    articles.filter("article_id % 2 = 0").write.parquet(table)
    assert ST.label_news_stream(spark, folder).count() == articles.filter("article_id % 2 = 0").count()
    articles.filter("article_id % 2 = 1").write.mode("append").parquet(table)
    streamed = ST.label_news_stream(spark, folder)
    batch = N.label_news_articles(spark, folder)
    assert_same_rows(streamed.select(*batch.columns), batch.toPandas(), key=["article_id"])


def test_models_are_saved_and_used_without_arrow(spark):
    _fresh_output(spark)
    d = data_dir("sf0.01")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    try:
        history = C.train_focal_classifier(spark, d).collect()
        assert 1 <= len(history) <= 8 and sum(h["is_best"] for h in history) == 1
        assert max(history, key=lambda h: (h["val_macro_f1"], -h["epoch"]))["is_best"]
        scored = C.score_articles(spark, d).collect()
        assert len({r["article_id"] for r in scored}) == len(scored) > 0
        assert all(r["predicted"] == r["logits"].index(max(r["logits"])) for r in scored)
        assert ST.score_news_stream(spark, d).count() == len(scored)
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")


def test_saved_classifier_reports_its_whole_test_split(spark):
    _fresh_output(spark)
    d = data_dir("sf0.01")
    test_rows = C.train_weighted_classifier(spark, d).count()
    assert sum(r["n_rows"] for r in C.evaluate_saved_classifier(spark, d).collect()) == test_rows
