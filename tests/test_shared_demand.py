"""The shared demand model learns effects that single series hide, and beats simple rules."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from folders import data_dir

from mercato.operators import seasonal_diff as SD
from mercato.operators import shared_demand as SH
from mercato.plans import series_jobs as J

KEYS = ["store_nbr", "family"]


def made_up_series(spark, holdout_factor=1.0):
    """Made-up series in which weekends sell half as much again and promotions double sales.
    The last series is new: only one row is left for training."""
    rng = np.random.default_rng(5)
    rows = []
    for store in range(8):
        days = 15 if store == 7 else 150
        for i in range(days):
            day = dt.date(2023, 6, 30) - dt.timedelta(days=days - 1 - i)
            promoted = float(rng.random() < 0.2)
            sales = (10.0 + 20 * store) * (1.5 if day.weekday() >= 5 else 1) * (2 if promoted else 1) - 1
            rows.append((store, "TEA", day, sales * (holdout_factor if i >= days - 14 else 1), promoted, 1))
    schema = "store_nbr int, family string, date date, sales double, onpromo double, n_rows long"
    return SD.split_series(spark.createDataFrame(rows, schema), KEYS).cache()


def test_effects_are_found_and_shared(spark):
    split = made_up_series(spark)
    got = SH.forecast(SH.fit(split, KEYS), split, KEYS).collect()
    assert len(got) == 8 * 14
    for r in got:
        assert r["predicted"] == pytest.approx(r["sales"], rel=0.1), r


def test_holdout_sales_change_no_forecast(spark):
    found = []
    for factor in (1.0, 3.0):
        split = made_up_series(spark, factor)
        rows = SH.forecast(SH.fit(split, KEYS), split, KEYS).collect()
        found.append({(r["store_nbr"], r["date"]): r["predicted"] for r in rows})
    assert found[0] == pytest.approx(found[1])


def test_too_little_history_is_reported(spark):
    split = made_up_series(spark).filter("store_nbr = 7")
    with pytest.raises(ValueError, match="training rows"):
        SH.fit(split, KEYS)


def test_the_job_beats_the_recent_median(spark):
    d = data_dir("sf0.01")
    got = J.train_shared_demand_model(spark, d).cache()
    split = SD.split_series(J._stored_series(spark, d, KEYS), KEYS).cache()
    assert got.count() == split.filter("role = 'holdout'").count() == got.select(*KEYS, "date").distinct().count()
    assert all(r["predicted"] is not None and math.isfinite(r["predicted"]) for r in got.collect())
    recent = split.filter("role = 'train' and idx > train_rows - 56").groupBy(*KEYS).agg(F.median("sales").alias("usual"))
    ours, simple = got.join(recent, KEYS).agg(
        F.avg(F.abs(F.col("sales") - F.col("predicted"))), F.avg(F.abs(F.col("sales") - F.col("usual")))).first()
    assert ours < 0.95 * simple, (ours, simple)
