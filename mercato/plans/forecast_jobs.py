"""Tests of the daily family series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import series as S
from mercato.operators import stationarity as ST
from mercato.plans.common import load

FAMILY = ["family"]


def stationarity_adf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test per family on the raw training sales."""
    split = S.holdout_split(S.drop_zero_periods(S.aggregate_series(load(spark, data_dir, "sales_history"), FAMILY)), FAMILY)
    train = split.filter(F.col("role") == "train").select("family", "date", "sales")
    schema = ("family string, statistic double, p_value double, n_lags int, n_obs int, crit_1 double, "
              "crit_5 double, crit_10 double, stationary boolean")

    def run(pdf):
        import pandas as pd

        y = pdf.sort_values("date")["sales"].to_numpy(dtype=float)
        res = ST.adf(y)
        if res is None:
            return pd.DataFrame(columns=["family", "statistic", "p_value", "n_lags", "n_obs", "crit_1", "crit_5",
                                         "crit_10", "stationary"])
        stat, p, k, nobs, crit = res
        return pd.DataFrame([{"family": pdf["family"].iloc[0], "statistic": stat, "p_value": p, "n_lags": k,
                              "n_obs": nobs, "crit_1": crit["1%"], "crit_5": crit["5%"], "crit_10": crit["10%"],
                              "stationary": bool(p < 0.05)}])

    return train.groupBy("family").applyInPandas(run, schema)
