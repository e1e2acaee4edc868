"""The fixed-order model ``(0,0,0)(0,1,0,m)`` with promotions as regressor.

With Δ the change from the row ``m`` rows earlier, the fit is the regression through
the origin of Δy on Δx, ``beta = Σ ΔxΔy / Σ Δx²``, and a forecast repeats the value
``m`` rows earlier plus ``beta`` times the change in x. Unrolled over the forecast
horizon this telescopes to

    f(n + i) = y(s) + beta · (x(n + i) − x(s)),   s = n − m + 1 + ((i − 1) mod m)

so every step needs only the last ``m`` training values. The model row keeps those as
arrays; forecasting is a join of the model rows to the steps and a column expression,
with no Python and no sequential loop. Positions are rows, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators import metrics as M
from mercato.operators import series as S

SEASON = 7


def fit(split: DataFrame, keys=None, m: int = SEASON) -> DataFrame:
    """One model row per series from the training rows of ``holdout_split`` output.

    Columns: keys, ``train_rows``, ``beta``, ``last_train_date``, ``anchor_y`` and
    ``anchor_x`` (the last ``m`` training values of log sales and promotions, oldest
    first) and ``m``."""
    keys = S._keys(keys)
    train = split.filter(F.col("role") == "train").select(*keys, "date", "idx", "train_rows", "sales", "onpromo")
    w = Window.partitionBy(*keys).orderBy("idx")
    y = F.log1p("sales")
    with_d = train.select(
        "*",
        (y - F.lag(y, m).over(w)).alias("dy"),
        (F.col("onpromo") - F.lag("onpromo", m).over(w)).alias("dx"),
    )
    anchor = F.col("idx") > F.col("train_rows") - m
    model = with_d.groupBy(*keys).agg(
        F.max("train_rows").cast("int").alias("train_rows"),
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.max("date").alias("last_train_date"),
        F.array_sort(F.collect_list(F.when(anchor, F.struct("idx", y.alias("y"), F.col("onpromo").alias("x"))))).alias("anchors"),
    )
    beta = F.when(F.coalesce(F.col("sxx"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("sxy") / F.col("sxx"))
    return model.select(
        *keys,
        "train_rows",
        beta.alias("beta"),
        "last_train_date",
        F.col("anchors.y").alias("anchor_y"),
        F.col("anchors.x").alias("anchor_x"),
        F.lit(m).alias("m"),
    )


def forecast(models: DataFrame, steps: DataFrame, keys=None) -> DataFrame:
    """Log-scale and sales-unit forecasts for rows ``(keys, step, onpromo)``.

    ``step`` counts from 1 right after the last training row. A step whose seasonal
    anchor falls before the first training row has no forecast (null)."""
    keys = S._keys(keys)
    j = steps.join(models, keys)
    length = F.size("anchor_y")
    pos = (F.col("step") - 1) % F.col("m") - (F.col("m") - length)
    ay = F.when(pos >= 0, F.element_at("anchor_y", (pos + 1).cast("int")))
    ax = F.when(pos >= 0, F.element_at("anchor_x", (pos + 1).cast("int")))
    f = ay + F.col("beta") * (F.col("onpromo") - ax)
    return j.withColumn("f", f).withColumn("predicted", F.expm1("f"))


def holdout_rows(split: DataFrame, models: DataFrame, keys=None) -> DataFrame:
    """Hold-out rows with actual sales and the model's prediction."""
    keys = S._keys(keys)
    hold = split.filter(F.col("role") == "holdout").select(*keys, "date", "step", "onpromo", F.col("sales").alias("actual"))
    return forecast(models, hold, keys)


def accuracy(split: DataFrame, keys=None, m: int = SEASON) -> DataFrame:
    """Per series of ``split``: training length, beta and hold-out RMSE, MAE, R² and MAPE.

    With less than a season of training rows, some hold-out rows have no forecast; the
    metrics skip those."""
    keys = S._keys(keys)
    rows = holdout_rows(split, fit(split, keys, m), keys).filter(F.col("predicted").isNotNull())
    return rows.groupBy(*keys).agg(
        F.first("train_rows").cast("int").alias("train_rows"),
        F.first("beta").alias("beta"),
        M.rmse("actual").alias("rmse"),
        M.mae("actual").alias("mae"),
        M.r2("actual").alias("r2"),
        M.mape("actual").alias("mape"),
    )


def split_series(daily: DataFrame, keys=None, n_valid: int = S.HOLDOUT_ROWS) -> DataFrame:
    """Training and hold-out rows of all daily series that have a model: exactly-zero days
    dropped, at least ``n_valid + 1`` rows left, and no day at or below -1."""
    keys = S._keys(keys)
    return S.loggable(S.holdout_split(S.drop_zero_periods(daily), keys, n_valid), keys)


def all_training(split: DataFrame) -> DataFrame:
    """The same series with nothing held out."""
    return split.withColumns({"role": F.lit("train"), "step": F.col("idx").cast("int"), "train_rows": F.col("n")})


def forecast_future(models: DataFrame, future: DataFrame, keys=None) -> DataFrame:
    """Forecast every future store row whose series has a model.

    Models of whole families give every store of a family the same forecast for a date.
    The first future date follows the last training row. Dates that lack a row a season
    earlier get a null."""
    keys = S._keys(keys)
    steps = S.aggregate_future(future, keys).select(*keys, "date", "step", "onpromo")
    ahead = forecast(models, steps, keys).select(*keys, "date", F.col("predicted").alias("predicted_sales"))
    rows = future.select("id", "date", "store_nbr", "family")
    return rows.join(ahead, [*keys, "date"]).select("id", "date", "store_nbr", "family", "predicted_sales")
