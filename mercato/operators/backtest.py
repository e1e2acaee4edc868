"""Accuracy of the fixed-order model on every earlier stretch of a series.

A fit is a ratio of two sums over training rows, so one pass of running sums yields the
model of every cut-off date; no series is fitted twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators import metrics as M
from mercato.operators import series as S


def season_earlier(column: str | Column, step: Column, over, m: int, n_valid: int) -> Column:
    """The value one season before a row or, in a hold-out, as many seasons as it takes to
    reach a training row. ``step`` counts hold-out rows from 1 and is null elsewhere."""
    turns = F.coalesce(F.ceil(step / m), F.lit(1))
    values = [F.when(turns == i, F.lag(column, i * m).over(over)) for i in range(1, -(-n_valid // m) + 1)]
    return F.coalesce(*values)


def rolling_accuracy(daily: DataFrame, keys=None, n_valid: int = S.HOLDOUT_ROWS, m: int = S.SEASON) -> DataFrame:
    """One row per series and fold. Fold 0 holds out the last ``n_valid`` rows, fold 1 the
    ``n_valid`` before them, and so on; all rows before a fold are its training rows. Folds
    without training rows, or with sales at or below -1 up to their end, are left out."""
    keys = S._keys(keys)
    rows = S.number_rows(S.drop_zero_periods(daily), keys)
    rows = rows.withColumn("fold", F.floor((F.col("n") - F.col("idx")) / n_valid).cast("int"))
    rows = rows.withColumn("train_rows", (F.col("n") - n_valid * (F.col("fold") + 1)).cast("int"))
    over = Window.partitionBy(*keys).orderBy("idx")
    y, x = F.log1p("sales"), F.col("onpromo")
    dy, dx = y - F.lag(y, m).over(over), x - F.lag(x, m).over(over)
    step = F.col("idx") - F.col("train_rows")
    rows = rows.withColumns({
        "xy": dx * dy, "xx": dx * dx,
        "y0": season_earlier(y, step, over, m, n_valid), "x0": season_earlier(x, step, over, m, n_valid)})
    # Older folds have higher numbers: a fold's training rows are all rows of those.
    by_age = Window.partitionBy(*keys).orderBy(F.desc("fold"))
    before, so_far = by_age.rangeBetween(Window.unboundedPreceding, -1), by_age.rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "beta": F.coalesce(F.try_divide(F.sum("xy").over(before), F.sum("xx").over(before)), F.lit(0.0)),
        "train_end": F.max("date").over(before), "least": F.min("sales").over(so_far)})
    rows = rows.filter((F.col("train_rows") >= 1) & (F.col("least") > -1))
    rows = rows.withColumn("predicted", F.expm1(F.col("y0") + F.col("beta") * (x - F.col("x0")))).filter("predicted is not null")
    return rows.groupBy(*keys, "fold", "train_end", "train_rows", "beta").agg(
        M.rmse("sales").alias("rmse"), M.mae("sales").alias("mae"), M.r2("sales").alias("r2"), M.mape("sales").alias("mape"))
