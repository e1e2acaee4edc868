"""Forecast accuracy as aggregates over aligned (actual, predicted) rows.

Each metric is an aggregate expression, so any number of series is scored in one
``groupBy`` with map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _err(actual: str, predicted: str) -> Column:
    return F.col(actual) - F.col(predicted)


def rmse(actual: str = "actual", predicted: str = "predicted") -> Column:
    return F.sqrt(F.avg(F.pow(_err(actual, predicted), 2)))


def mae(actual: str = "actual", predicted: str = "predicted") -> Column:
    return F.avg(F.abs(_err(actual, predicted)))


def r2(actual: str = "actual", predicted: str = "predicted") -> Column:
    """1 - SSE/SST about the mean of the actuals; constant actuals give 1 when the
    predictions are exact and 0 otherwise."""
    sse = F.sum(F.pow(_err(actual, predicted), 2))
    sst = F.var_pop(actual) * F.count(actual)
    return F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        1 - F.try_divide(sse, sst)
    )


def mape(actual: str = "actual", predicted: str = "predicted") -> Column:
    """100 × mean |a − p| / |a| over rows whose actual is not zero."""
    a = F.col(actual)
    return 100 * F.avg(F.when(a != 0, F.abs(_err(actual, predicted)) / F.abs(a)))
