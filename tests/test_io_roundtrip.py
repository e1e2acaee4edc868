"""Write-and-read round trips: CSV with multi-line and padded text, sales CSV with
the fixed schema, and saved classifiers."""

import tempfile

from pyspark.sql import functions as F

from folders import data_dir

from mercato.operators import classify as CL
from mercato.sources import tables


def test_news_csv_round_trip_keeps_text(spark):
    # Made-up article text for the test: line breaks, quotes, padding, empty and null fields.
    rows = [(1, '  Title "quoted"  ', "line one\nline two", " x ", "2023-03-14T09:21:07Z", "https://x.example/1"),
            (2, None, "tab\tand nbsp", None, "unknown", "https://x.example/2")]
    df = spark.createDataFrame(rows, tables.NEWS_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-") + "/news.csv"
    tables.write_table(df, path, fmt="csv")
    back = tables.read_csv_back(spark, path, tables.NEWS_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_preview_is_short_and_in_order(spark):
    df = spark.createDataFrame([(i, "x" * i) for i in range(40, 70)], "id long, text string").repartition(4)
    assert tables.preview(df, [F.desc("id")], 2, 60).collect() == [(69, "x" * 60 + "..."), (68, "x" * 60 + "...")]
    assert tables.preview(df, ["id"], 1).collect() == [(40, "x" * 40)]


def test_sales_csv_round_trip(spark):
    d = data_dir("odd")
    hist = tables.read_sales(spark, f"{d}/sales_history.parquet")
    path = tempfile.mkdtemp(prefix="run-") + "/sales.csv"
    tables.write_table(hist, path, fmt="csv")
    back = tables.read_sales(spark, path, fmt="csv")
    assert back.count() == hist.count()
    assert back.exceptAll(hist).count() == 0 and hist.exceptAll(back).count() == 0


def test_focal_model_save_load_same_logits(spark):
    df = spark.createDataFrame([(0, "strong gains ahead"), (1, "steady as before"), (2, "losses and fears")] * 5,
                               "label int, text string")
    m = CL.FocalSoftmax(n_features=1024, batch_rows=4)
    feats = m.features(df, "text")
    m.epoch(feats, "label")
    path = tempfile.mkdtemp(prefix="run-") + "/model"
    m.save(spark, path)
    m2 = CL.FocalSoftmax.load(spark, path)
    a = [r["logits"] for r in m.score(feats).orderBy("text").collect()]
    b = [r["logits"] for r in m2.score(m2.features(df, "text")).orderBy("text").collect()]
    assert a == b
    assert m.score(feats).select(F.size("logits")).first()[0] == 3
