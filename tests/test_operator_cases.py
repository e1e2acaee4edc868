"""Hand-worked cases for single operators, on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators import evaluation as EV
from mercato.operators import labelling as LB
from mercato.operators import metrics as M
from mercato.operators import series as S
from mercato.operators import stationarity as SA


def test_regression_metrics(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 36.0)], "actual double, predicted double")
    r = df.agg(M.rmse().alias("rmse"), M.mae().alias("mae"), M.r2().alias("r2"), M.mape().alias("mape")).first()
    assert r["rmse"] == pytest.approx(2.8723, abs=1e-4)
    assert r["mae"] == pytest.approx(2.75)
    assert r["r2"] == pytest.approx(0.934, abs=1e-3)
    assert r["mape"] == pytest.approx(12.5)


def test_r2_constant_actuals(spark):
    exact = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "actual double, predicted double")
    off = spark.createDataFrame([(5.0, 5.0), (5.0, 6.0)], "actual double, predicted double")
    assert exact.agg(M.r2()).first()[0] == 1.0
    assert off.agg(M.r2()).first()[0] == 0.0


def test_scaler_population_deviation(spark):
    import numpy as np

    rows = [("A", float(np.expm1(v)), 7.0) for v in (1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "family string, sales double, onpromo double")
    r = S.fit_scaler(df).first()
    assert r["y_mean"] == pytest.approx(2.0)
    assert r["y_scale"] == pytest.approx(0.8165, abs=1e-4)
    assert r["x_scale"] == 1.0


def test_holdout_split_lengths(spark):
    import datetime as dt

    rows = [("short", dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, 0.0) for i in range(14)]
    rows += [("ok", dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, 0.0) for i in range(15)]
    df = spark.createDataFrame(rows, "family string, date date, sales double, onpromo double")
    split = S.holdout_split(df, ["family"]).groupBy("family", "role").count().collect()
    got = {(r["family"], r["role"]): r["count"] for r in split}
    assert got == {("ok", "train"): 1, ("ok", "holdout"): 14}


# Made-up headlines for the test, not real news.
LABEL_CASES = [
    (None, 0.0, "Neutral", 0.0),
    ("   ", 0.0, "Neutral", 0.0),
    ("buy buy buy", 0.0, "Neutral", 0.0),
    ("bullish", 0.0, "Positive", 1.0),
    ("surprise again", 0.0, "Positive", 0.0),
    ("surge crash", 0.0, "Neutral", 1.0),
]


@pytest.mark.parametrize("text,pol,label,conf", LABEL_CASES)
def test_lexicon_votes(spark, text, pol, label, conf):
    df = spark.createDataFrame([(text,)], "t string")
    hits = LB.lexicon_hits(F.lower(F.col("t")))
    blank = F.coalesce(F.trim(F.col("t")), F.lit("")) == ""
    vote = F.when(blank, F.lit("Neutral")).otherwise(
        LB.sentiment_vote(hits["pos_hits"], hits["neg_hits"], hits["neu_hits"], F.lit(pol)))
    c = F.when(blank, F.lit(0.0)).otherwise(LB.confidence(hits["strong_hits"], F.lit(pol)))
    r = df.select(vote.alias("v"), c.alias("c")).first()
    assert (r["v"], r["c"]) == (label, conf)


@pytest.mark.parametrize("pol,label,conf", [(0.2, "Neutral", 0.2), (0.21, "Positive", 0.21)])
def test_polarity_band_edges(spark, pol, label, conf):
    df = spark.createDataFrame([("buy",)], "t string")
    hits = LB.lexicon_hits(F.lower(F.col("t")))
    r = df.select(LB.sentiment_vote(hits["pos_hits"], hits["neg_hits"], hits["neu_hits"], F.lit(pol)).alias("v"),
                  LB.confidence(hits["strong_hits"], F.lit(pol)).alias("c")).first()
    assert (r["v"], r["c"]) == (label, conf)


def test_polarity_intensifier_and_negation(spark):
    lex = spark.createDataFrame(
        [("good", 0.5, None, "word"), ("very", None, 1.5, "intensifier"), ("not", None, -0.5, "negation")],
        "word string, polarity double, intensity double, kind string")
    lexicon = LB.PolarityLexicon(lex)
    # Made-up sentences for the test.
    df = spark.createDataFrame([(1, "good"), (2, "very good"), (3, "not very good"), (4, "not good"), (5, "")],
                               "id long, t string")
    out = LB.polarity_columns(df.withColumn("lt", F.lower("t")), "lt", lexicon).orderBy("id").collect()
    assert [round(r["polarity"], 6) for r in out] == [0.5, 0.75, -0.375, -0.25, 0.0]
    assert [r["n_scored"] for r in out] == [1, 1, 1, 1, 0]


def test_focal_loss_uniform_logits(spark):
    df = spark.createDataFrame([(1, "test", 0, [0.0, 0.0, 0.0])], "run_id int, split string, label int, logits array<double>")
    r = EV.focal_loss_table(df).first()
    assert r["focal_loss"] == pytest.approx(0.4883, abs=1e-4)
    assert r["cross_entropy"] == pytest.approx(1.0986, abs=1e-4)


def test_classification_metrics_case(spark):
    rows = [(1, "t", a, b) for a, b in zip([0, 0, 1, 1, 1, 2], [0, 1, 1, 1, 1, 1])]
    df = spark.createDataFrame(rows, "run_id int, split string, label int, predicted int")
    r = EV.summary_metrics(df).first()
    assert r["accuracy"] == pytest.approx(0.6667, abs=1e-4)
    assert r["macro_f1"] == pytest.approx(0.4722, abs=1e-4)
    assert r["weighted_f1"] == pytest.approx(0.5972, abs=1e-4)
    cells = EV.confusion(df).collect()
    assert len(cells) == 9 and sum(c["n_rows"] for c in cells) == 6


def test_early_stopping_case(spark):
    import datetime as dt

    vals = [0.5, 0.7, 0.7, 0.6, 0.65, 0.9]
    rows = [(1, "focal_tf", i + 1, 0.1, 0.1, v, 0.1, dt.datetime(2023, 1, 1, 0, i)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "run_id long, config string, epoch int, train_loss double, val_loss double, "
                                     "val_accuracy double, val_macro_f1 double, logged_at timestamp")
    r = EV.early_stopping(df).first()
    assert (r["stopped_epoch"], r["best_epoch"], r["best_value"], r["early_stopped"]) == (5, 2, 0.7, True)


def test_argmax_first_on_ties(spark):
    df = spark.createDataFrame([([1.0, 2.0, 2.0],), ([0.0, 0.0, 0.0],), (None,), ([1.0, float("nan"), 0.0],)],
                               "logits array<double>")
    assert [r[0] for r in df.select(EV.predicted()).collect()] == [1, 0, None, None]


def test_adf_separates_noise_from_walk():
    # At the 5 % level a random walk may be taken for noise about once in twenty series.
    noise_ok, walk_ok = 0, 0
    for seed in range(10):
        rng = np.random.default_rng(seed)
        noise = rng.normal(size=2000)
        walk = np.cumsum(rng.normal(size=2000))
        noise_ok += SA.adf(noise)[1] < 0.05
        walk_ok += SA.adf(walk)[1] > 0.05
    assert noise_ok == 10 and walk_ok >= 8


def test_adf_pvalue_at_critical_values():
    for level, c in (("1%", 0.01), ("5%", 0.05), ("10%", 0.10)):
        assert SA.adf_pvalue(SA.ADF_CRIT[level][0]) == pytest.approx(c, abs=2e-3)


def test_scaling_round_trips_and_centres_training_rows(spark):
    import os

    from mercato.plans import series_jobs as J

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scaled = J.scaled_training_series(spark, d)
    scalers = J.series_scalers(spark, d)
    split = J.holdout_split_rows(spark, d)
    j = scaled.join(scalers, "family").join(split.select("family", "date", "sales"), ["family", "date"])
    back = j.select((F.expm1(F.col("y_scaled") * F.col("y_scale") + F.col("y_mean")) - F.col("sales")).alias("err"))
    assert back.agg(F.max(F.abs("err"))).first()[0] < 1e-6
    means = scaled.filter(F.col("role") == "train").groupBy("family").agg(F.avg("y_scaled").alias("m"))
    assert means.agg(F.max(F.abs("m"))).first()[0] < 1e-9


def test_fixed_order_scores_the_forecasts_that_a_short_series_has(spark):
    import datetime as dt

    from mercato.operators import seasonal_diff as SD

    # Made-up store rows for the test: 16 selling days (2 training rows), 21 days
    # (7 training rows), a day with repeated rows, and a family with a return below -1.
    rows = []
    for fam, days in (("SHORT", 16), ("OK", 21), ("NEG", 30)):
        for i in range(days):
            rows.append((i, dt.date(2023, 1, 1) + dt.timedelta(days=i), 1, fam, float(10 + i % 5), i % 3))
    rows.append((999, dt.date(2023, 1, 3), 2, "OK", 5.0, None))
    rows.append((1000, dt.date(2023, 1, 5), 1, "NEG", -30.0, 0))
    hist = spark.createDataFrame(rows, "id long, date date, store_nbr int, family string, sales double, onpromotion long")
    split = SD.split_series(S.aggregate_series(hist)).cache()
    got = {r["family"]: r for r in SD.accuracy(split).collect()}
    assert {f: r["train_rows"] for f, r in got.items()} == {"OK": 7, "SHORT": 2}
    # Hold-out rows 6, 7, 13 and 14 have a row one or two seasons earlier; beta is 0.
    errors = [(10 + i % 5) - (10 + j % 5) for i, j in ((7, 0), (8, 1), (14, 0), (15, 1))]
    assert got["SHORT"]["mae"] == pytest.approx(sum(map(abs, errors)) / 4)
