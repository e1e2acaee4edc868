"""One demand model for all series together.

A series' level is the mean of its recent rows. The model explains how far a day's log sales
lie above the level by how far promotions, weekday and season differ from what they were
then. What one series shows about weekends or promotions so helps all others, and a new
series with few rows gets a full forecast. Forecasts are medians, as the fit is on logs.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators import series as S

# Rows that make a level.
RECENT = 56
# Rows between a training row and those of its level. A hold-out row has half its horizon.
GAP = S.HOLDOUT_ROWS // 2
YEAR_WAVES = 2


def drivers() -> dict[str, Column]:
    """What is known of a day before it comes, as numbers."""
    promoted = F.greatest(F.coalesce("onpromo", F.lit(0.0)), F.lit(0.0))
    found = {"promoted": F.when(promoted > 0, 1.0).otherwise(0.0), "promotions": F.log1p(promoted)}
    found |= {f"weekday_{d}": F.when(F.weekday("date") == d, 1.0).otherwise(0.0) for d in range(1, 7)}
    for wave in range(1, YEAR_WAVES + 1):
        angle = F.dayofyear("date") * (2 * math.pi * wave / 365.25)
        found |= {f"sine_{wave}": F.sin(angle), f"cosine_{wave}": F.cos(angle)}
    return found


def _against_levels(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows.withColumns({name: F.col(name) - F.col(f"{name}_level") for name in names})


def training_changes(split: DataFrame, keys: list[str]) -> DataFrame:
    """Training rows of ``split`` with the drivers and ``log_sales`` as differences from the
    level ``GAP`` rows earlier. Rows without such a level are left out."""
    values = {"log_sales": F.log1p("sales"), **drivers()}
    rows = split.filter("role = 'train'").select(*keys, "idx", *[c.alias(name) for name, c in values.items()])
    before = Window.partitionBy(*keys).orderBy("idx").rowsBetween(-GAP - RECENT, -GAP - 1)
    rows = rows.withColumns({f"{name}_level": F.avg(name).over(before) for name in values})
    return _against_levels(rows.filter("log_sales_level is not null"), list(values))


def holdout_changes(split: DataFrame, keys: list[str]) -> DataFrame:
    """Hold-out rows with the drivers as differences from the level of the last training rows."""
    values = {"log_sales": F.log1p("sales"), **drivers()}
    recent = split.filter(f"role = 'train' and idx > train_rows - {RECENT}").withColumns(values)
    levels = recent.groupBy(*keys).agg(*[F.avg(name).alias(f"{name}_level") for name in values])
    rows = split.filter("role = 'holdout'").select(*keys, "date", "sales", *[c.alias(n) for n, c in drivers().items()])
    return _against_levels(rows.join(levels, keys), list(drivers()))


def fit(split: DataFrame, keys: list[str]) -> PipelineModel:
    """The model of all series in ``split``; fails if none has enough rows to learn from."""
    rows = training_changes(split, keys)
    if rows.isEmpty():
        raise ValueError(f"no series has more than {GAP} training rows")
    line = LinearRegression(featuresCol="drivers", labelCol="log_sales", predictionCol="change")
    return Pipeline(stages=[VectorAssembler(inputCols=list(drivers()), outputCol="drivers"), line]).fit(rows)


def forecast(model: PipelineModel, split: DataFrame, keys: list[str]) -> DataFrame:
    """Keys, ``date``, ``sales`` and ``predicted`` for every hold-out row of ``split``."""
    found = model.transform(holdout_changes(split, keys))
    return found.select(*keys, "date", "sales", F.expm1(F.col("log_sales_level") + F.col("change")).alias("predicted"))
