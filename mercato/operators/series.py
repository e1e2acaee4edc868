"""Series preparation: roll store rows up into one series per key, clean, split and
scale them.

A "series" DataFrame holds every series at once in long form:
``(*keys, date, sales, onpromo, ...)``. Nothing loops over series on the driver; all
per-series work is a ``groupBy`` or a window partitioned by the keys. The roll-up is
the only shuffle of raw rows, and it is preceded by a map-side partial aggregate, so a
family holding a third of all rows sends at most one partial row per partition and
date through the shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger("mercato")

DEFAULT_KEYS = ["family"]
HOLDOUT_ROWS = 14
SEASON = 7


def _keys(keys) -> list[str]:
    return list(keys) if keys else list(DEFAULT_KEYS)


def aggregate_series(history: DataFrame, keys=None, period: str = "D") -> DataFrame:
    """Sum sales and promoted items per key and period over all stores.

    Nulls are skipped; a period whose values are all null sums to 0.0. Repeated and
    corrected rows are summed as they are. ``period`` is ``D`` (the date), ``W``
    (the Monday starting the week) or ``M`` (the first of the month); the output
    column is ``date`` for days and ``week_start``/``month_start`` otherwise.
    """
    keys = _keys(keys)
    if period == "D":
        pcol, pname = F.col("date"), "date"
    elif period == "W":
        pcol, pname = F.to_date(F.date_trunc("week", F.col("date"))), "week_start"
    elif period == "M":
        pcol, pname = F.to_date(F.date_trunc("month", F.col("date"))), "month_start"
    else:
        raise ValueError(f"unknown period {period!r}")
    aggs = [
        F.coalesce(F.sum("sales"), F.lit(0.0)).cast("double").alias("sales"),
        F.coalesce(F.sum("onpromotion"), F.lit(0)).cast("double").alias("onpromo"),
        F.count(F.lit(1)).alias("n_rows"),
    ]
    if period != "D":
        aggs.append(F.countDistinct("date").cast("int").alias("n_days"))
    return history.groupBy(*keys, pcol.alias(pname)).agg(*aggs)


def fill_calendar(series: DataFrame, keys=None) -> DataFrame:
    """Add every missing day between each series' first and last date with zero sales
    and promotions; ``filled`` marks the added days.

    The calendar is generated per key from its own bounds (``sequence`` + ``explode``)
    and joined back on ``(keys, date)``: work grows with the series, not with the
    number of stores."""
    keys = _keys(keys)
    bounds = series.groupBy(*keys).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select(*keys, F.explode(F.sequence("lo", "hi")).alias("date"))
    joined = calendar.join(series, [*keys, "date"], "left")
    return joined.select(
        *keys,
        "date",
        F.coalesce("sales", F.lit(0.0)).alias("sales"),
        F.coalesce("onpromo", F.lit(0.0)).alias("onpromo"),
        F.col("n_rows").isNull().alias("filled"),
    )


def drop_zero_periods(series: DataFrame) -> DataFrame:
    """Drop periods whose total sales are exactly zero; negative totals stay."""
    return series.filter(F.col("sales") != 0)


def zero_period_counts(series: DataFrame, keys=None) -> DataFrame:
    """Per key: days with rows, exactly-zero days, negative days and kept days."""
    keys = _keys(keys)
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("sales") == 0).alias("zero_days"),
        F.count_if(F.col("sales") < 0).alias("negative_days"),
        F.count_if(F.col("sales") != 0).alias("kept_days"),
    )


def number_rows(series: DataFrame, keys=None) -> DataFrame:
    """Add ``idx`` (1-based position in date order) and ``n`` (series length)."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    return series.withColumn("idx", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )


def eligibility(series: DataFrame, keys=None, n_valid: int = HOLDOUT_ROWS) -> DataFrame:
    """Per key: cleaned length, whether it can hold ``n_valid`` hold-out rows plus at
    least one training row, the training length and the first hold-out date."""
    keys = _keys(keys)
    numbered = number_rows(series, keys)
    agg = numbered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.when(F.col("idx") == F.col("n") - n_valid + 1, F.col("date"))).alias("start"),
    )
    eligible = F.col("n_rows") >= n_valid + 1
    return agg.select(
        *keys,
        "n_rows",
        eligible.alias("eligible"),
        F.when(eligible, F.col("n_rows") - n_valid).alias("train_rows"),
        F.when(eligible, F.col("start")).alias("holdout_start"),
    )


def holdout_split(series: DataFrame, keys=None, n_valid: int = HOLDOUT_ROWS) -> DataFrame:
    """Split every series with at least ``n_valid + 1`` rows into training rows and a
    hold-out of its last ``n_valid`` rows.

    Adds ``role`` ('train' or 'holdout'), ``step`` (1-based within the role), ``idx``
    (position in the series) and ``train_rows``. With ``n_valid=0`` every row trains."""
    keys = _keys(keys)
    numbered = number_rows(series, keys).filter(F.col("n") >= n_valid + 1)
    train_rows = F.col("n") - n_valid
    is_hold = F.col("idx") > train_rows
    return numbered.select(
        "*",
        F.when(is_hold, F.lit("holdout")).otherwise(F.lit("train")).alias("role"),
        F.when(is_hold, F.col("idx") - train_rows).otherwise(F.col("idx")).cast("int").alias("step"),
        train_rows.alias("train_rows"),
    )


def loggable(split: DataFrame, keys=None) -> DataFrame:
    """Keep series whose sales never fall to -1 or below, where ``ln(1 + sales)`` is
    defined on every row."""
    least = F.min("sales").over(Window.partitionBy(*_keys(keys)))
    return split.withColumn("_least", least).filter(F.col("_least") > -1).drop("_least")


def fit_scaler(train: DataFrame, keys=None) -> DataFrame:
    """Per key, mean and population standard deviation of log sales and promotions
    over training rows; a deviation of 0 becomes a scale of 1."""
    keys = _keys(keys)
    y = F.log1p("sales")

    def scale(c: Column) -> Column:
        s = F.stddev_pop(c)
        return F.when(s == 0, F.lit(1.0)).otherwise(s)

    return train.groupBy(*keys).agg(
        F.avg(y).alias("y_mean"),
        scale(y).alias("y_scale"),
        F.avg("onpromo").alias("x_mean"),
        scale(F.col("onpromo")).alias("x_scale"),
    )


def apply_scaler(df: DataFrame, scalers: DataFrame, keys=None) -> DataFrame:
    """Standardise log sales and promotions with each key's training statistics."""
    keys = _keys(keys)
    j = df.join(scalers, keys)
    return j.withColumn("y_scaled", (F.log1p("sales") - F.col("y_mean")) / F.col("y_scale")).withColumn(
        "x_scaled", (F.col("onpromo") - F.col("x_mean")) / F.col("x_scale")
    )


def aggregate_future(future: DataFrame, keys=None) -> DataFrame:
    """Future promotions per key and date (nulls as 0), numbered as forecast steps,
    with each key's horizon."""
    keys = _keys(keys)
    daily = future.groupBy(*keys, "date").agg(
        F.coalesce(F.sum("onpromotion"), F.lit(0)).cast("double").alias("onpromo"),
        F.count(F.lit(1)).alias("n_stores"),
    )
    w = Window.partitionBy(*keys).orderBy("date")
    return daily.withColumn("step", F.row_number().over(w).cast("int")).withColumn(
        "horizon", F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int")
    )


def list_series(history: DataFrame, future: DataFrame, keys=None) -> DataFrame:
    """The distinct series of the history with row, day and store counts, date range,
    whether future rows exist, and the table-level counts on every row."""
    keys = _keys(keys)
    per = history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("date").alias("n_days"),
        F.countDistinct("store_nbr").alias("n_stores"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    fut = future.groupBy(*keys).agg(F.count(F.lit(1)).alias("fut_rows"))
    # Both sides are one row per series, so the table-wide totals are windows over
    # this small joined table rather than a join with a one-row aggregate.
    everything = Window.partitionBy()
    out = per.join(fut, keys, "full").select(
        "*",
        F.coalesce(F.sum("n_rows").over(everything), F.lit(0)).alias("history_rows"),
        F.coalesce(F.sum("fut_rows").over(everything), F.lit(0)).alias("future_rows"),
        F.count("n_rows").over(everything).alias("n_families"),
    )
    return out.filter(F.col("n_rows").isNotNull()).select(
        *keys, "n_rows", "n_days", "n_stores", "first_date", "last_date",
        F.col("fut_rows").isNotNull().alias("in_future"),
        "history_rows", "future_rows", "n_families",
    )


def select_group(df: DataFrame, column: str, value: str) -> DataFrame:
    """Case-sensitive equality filter on one column; pushed down to the scan."""
    return df.filter(F.col(column) == F.lit(value))


def since(df: DataFrame, start, column: str = "date") -> DataFrame:
    return df.filter(F.col(column) >= F.lit(start).cast("date"))
