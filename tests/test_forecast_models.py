"""Stored models, models of every cut-off date and models with several regressors give what
separate fits give."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from folders import data_dir

from mercato.operators import backtest as BT
from mercato.operators import model_store as MS
from mercato.operators import regression as RG
from mercato.operators import seasonal_diff as SD
from mercato.operators import series as S
from mercato.plans import series_jobs as J


@pytest.fixture(scope="module")
def daily(spark):
    """Made-up daily series for the tests: a long one, a short one, one with a day without
    sales, and one with a return below -1 in the middle."""
    rng = np.random.default_rng(3)
    rows = []
    for family, days in (("LONG", 73), ("SHORT", 17), ("TINY", 14), ("GAPS", 40), ("RETURN", 60)):
        for i in range(days):
            sales = float(rng.integers(5, 50))
            if family == "GAPS" and i % 9 == 4:
                sales = 0.0
            if family == "RETURN" and i == 33:
                sales = -4.0
            rows.append((family, dt.date(2023, 1, 1) + dt.timedelta(days=i), sales, float(rng.integers(0, 6)), 1))
    return spark.createDataFrame(rows, "family string, date date, sales double, onpromo double, n_rows long").cache()


def test_every_fold_equals_a_separate_fit(spark, daily):
    got = {(r["family"], r["fold"]): r for r in BT.rolling_accuracy(daily).collect()}
    kept = S.number_rows(S.drop_zero_periods(daily))
    want = {}
    for fold in range(6):
        earlier = kept.filter(F.col("idx") <= F.col("n") - 14 * fold).drop("idx", "n")
        for r in SD.accuracy(SD.split_series(earlier)).collect():
            want[r["family"], fold] = r
    assert set(got) == set(want) and len(want) > 8
    # The return spoils the folds that hold or follow it, not those before.
    assert {fold for family, fold in got if family == "RETURN"} == {2, 3}
    for key, r in want.items():
        for c in ("train_rows", "beta", "rmse", "mae", "r2", "mape"):
            assert got[key][c] == pytest.approx(r[c], rel=1e-9), (key, c)


def test_fold_0_is_the_last_holdout(spark):
    d = data_dir("sf0.01")
    folds = {r["family"]: r for r in J.rolling_holdout_accuracy(spark, d).filter("fold = 0").collect()}
    last = J.holdout_accuracy_fixed_order(spark, d).collect()
    assert len(last) == len(folds)
    assert all(folds[r["family"]]["rmse"] == pytest.approx(r["rmse"]) for r in last)


def _changes(y, *xs):
    return [np.array(c[7:]) - np.array(c[:-7]) for c in (y, *xs)]


def test_regressors_match_a_least_squares_solver(spark, daily):
    split = SD.split_series(daily).withColumns({
        "news": F.when(F.col("family") != "SHORT", F.sin(F.col("idx") * 1.7)).otherwise(0.0), "twice": 2 * F.col("onpromo")})
    rows = {}
    for r in split.orderBy("idx").collect():
        rows.setdefault(r["family"], []).append(r)
    got = {r["family"]: r for r in RG.accuracy(split, ["onpromo", "news"]).collect()}
    assert set(got) == set(rows)
    for family in ("LONG", "GAPS"):
        train = [r for r in rows[family] if r["role"] == "train"]
        dy, dx, ds = _changes([math.log1p(r["sales"]) for r in train], [r["onpromo"] for r in train], [r["news"] for r in train])
        want = np.linalg.lstsq(np.stack([dx, ds], 1), dy, rcond=None)[0]
        assert got[family]["coefficients"] == pytest.approx(list(want), rel=1e-6)
        errors = []
        for r in rows[family][-14:]:
            start = rows[family][r["idx"] - 1 - 7 * (1 if r["step"] <= 7 else 2)]
            change = want @ [r["onpromo"] - start["onpromo"], r["news"] - start["news"]]
            errors.append(r["sales"] - math.expm1(math.log1p(start["sales"]) + change))
        assert got[family]["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-6)
    # A redundant regressor, constant or a multiple of an earlier one, gets no weight.
    base = {r["family"]: r for r in SD.accuracy(split).collect()}
    again = {r["family"]: r for r in RG.accuracy(split, ["onpromo", "twice", "news"]).collect()}
    for family, r in again.items():
        assert r["coefficients"][1:] == [0.0, 0.0]
        assert r["coefficients"][0] == pytest.approx(base[family]["beta"]) and r["rmse"] == pytest.approx(base[family]["rmse"])


def test_news_comparison_starts_from_the_plain_forecast(spark):
    d = data_dir("sf0.01")
    base = {r["family"]: r["rmse"] for r in J.holdout_accuracy_fixed_order(spark, d).collect()}
    found = J.forecast_with_news_sentiment(spark, d).collect()
    assert {r["family"]: r["rmse_base"] for r in found} == pytest.approx(base)
    assert all(r["gain_pct"] == pytest.approx(100 * (r["rmse_base"] - r["rmse_news"]) / r["rmse_base"]) for r in found)


def test_stored_models_are_reused(spark, daily, tmp_path):
    store = str(tmp_path / "models")
    early = daily.filter("date < '2023-02-08'")  # LONG and RETURN go on after that day
    first = MS.refresh_models(SD.all_training(SD.split_series(early)), store, run=1)
    assert {r["family"]: r["fitted_run"] for r in first.collect()} == {"LONG": 1, "SHORT": 1, "GAPS": 1}
    series = SD.all_training(SD.split_series(daily))
    second = {r["family"]: r for r in MS.refresh_models(series, store, run=2).collect()}
    assert {f: r["fitted_run"] for f, r in second.items()} == {"LONG": 2, "SHORT": 1, "GAPS": 2}
    fresh = MS.refresh_models(series, str(tmp_path / "fresh"), run=2)
    assert {r["family"]: r["beta"] for r in fresh.collect()} == {f: r["beta"] for f, r in second.items()}
    # Other settings lead to new fits beside the stored ones.
    other = MS.refresh_models(series, store, run=3, m=5)
    assert {r["fitted_run"] for r in other.collect()} == {3}
    assert {r["fitted_run"] for r in MS.refresh_models(series, store, run=4).collect()} == {1, 2}


def test_a_stopped_run_keeps_its_models(spark, daily, tmp_path, monkeypatch):
    many = daily.filter("family = 'LONG'").withColumn("family", F.explode(F.array(*[F.lit(f"LONG {i}") for i in range(12)])))
    store, series = str(tmp_path / "models"), SD.all_training(SD.split_series(many))
    real, calls = SD.fit, []

    def stop_later(*args):
        calls.append(args)
        if len(calls) > 5:  # the first call only reads the model's columns
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(SD, "fit", stop_later)
    with pytest.raises(RuntimeError):
        MS.refresh_models(series, store, run=1)
    monkeypatch.undo()
    kept = {r["family"] for r in spark.read.parquet(store).collect()}
    runs = {r["family"]: r["fitted_run"] for r in MS.refresh_models(series, store, run=2).collect()}
    assert 0 < len(kept) < len(runs)
    assert {f for f, run in runs.items() if run == 1} == kept
