"""The stationarity job's lag and statistic against partial correlations."""

import math

import numpy as np
import pytest

from folders import data_dir

from mercato.plans import forecast_jobs, series_jobs


def _residual(target, others):
    return target - others @ np.linalg.solve(others.T @ others, others.T @ target)


def _rows(y, lags, first):
    """Changes, levels before them, and a constant with earlier changes, from row ``first``."""
    change = np.diff(y)
    at = np.arange(first, len(change))
    return change[at], y[at], np.column_stack([np.ones(len(at)), *[change[at - j] for j in range(1, lags + 1)]])


def _expected(y):
    most = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)

    def criterion(lags):
        change, level, others = _rows(y, lags, most)
        rest = _residual(change, np.column_stack([others, level]))
        return len(change) * math.log(rest @ rest / len(change)) + 2 * (lags + 2)

    lags = min(range(most + 1), key=criterion)
    change, level, others = _rows(y, lags, lags)
    a, b = _residual(change, others), _residual(level, others)
    r = a @ b / math.sqrt((a @ a) * (b @ b))
    return lags, len(change), r * math.sqrt((len(change) - lags - 2) / (1 - r * r))


def test_statistic_and_lag_of_every_family(spark):
    d = data_dir("sf0.01")
    series = {}
    for r in series_jobs.holdout_split_rows(spark, d).filter("role = 'train'").orderBy("date").collect():
        series.setdefault(r["family"], []).append(r["sales"])
    got = forecast_jobs.stationarity_adf(spark, d).collect()
    compared = 0
    for r in got:
        if len(series[r["family"]]) < 60:
            continue  # few rows leave almost no room for error in the criterion
        lags, n_obs, statistic = _expected(np.array(series[r["family"]]))
        assert (r["n_lags"], r["n_obs"]) == (lags, n_obs)
        assert r["statistic"] == pytest.approx(statistic, rel=1e-6)
        assert r["stationary"] == (r["p_value"] < 0.05)
        compared += 1
    assert compared > 20
