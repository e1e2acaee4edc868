"""The seasonal-difference model with any number of regressors.

Spark sums the normal equations of all series in one ``groupBy``; the solution is a few
column expressions per series. The number of regressors bounds a model's size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators import metrics as M
from mercato.operators import series as S
from mercato.operators.backtest import season_earlier

# A regressor is redundant if the earlier ones leave less than this share of its variation.
LEAST_SHARE = 1e-10


def seasonal_changes(split: DataFrame, regressors: list[str], keys=None, m: int = S.SEASON,
                     n_valid: int = S.HOLDOUT_ROWS) -> DataFrame:
    """Rows of ``split`` with ``y0``, the log sales that a forecast starts from, ``dy``, and the
    regressors' changes since then, ``dx0``, ``dx1`` and so on."""
    over = Window.partitionBy(*S._keys(keys)).orderBy("idx")
    step = F.when(F.col("role") == "holdout", F.col("step"))
    y0 = season_earlier(F.log1p("sales"), step, over, m, n_valid)
    changes = {f"dx{i}": F.col(c) - season_earlier(c, step, over, m, n_valid) for i, c in enumerate(regressors)}
    return split.withColumns({"y0": y0, "dy": F.log1p("sales") - y0, **changes})


def fit(changes: DataFrame, n: int, keys=None) -> DataFrame:
    """``coefficients`` per series: the least squares of ``dy`` on its ``n`` regressors over
    training rows. From the first regressor that the earlier ones make redundant, all are 0."""
    keys = S._keys(keys)
    train = changes.filter((F.col("role") == "train") & F.col("dy").isNotNull())
    products = {f"r{i}": F.sum(F.col(f"dx{i}") * F.col("dy")) for i in range(n)}
    products |= {f"s{i}_{j}": F.sum(F.col(f"dx{i}") * F.col(f"dx{j}")) for i in range(n) for j in range(i, n)}
    sums = train.groupBy(*keys).agg(*[c.alias(name) for name, c in products.items()])
    sums = sums.withColumns({f"v{i}": F.col(f"s{i}_{i}") for i in range(n)}).withColumn("unique", F.lit(True))
    for i in range(n):  # eliminate regressor i from the later equations
        pivot = F.col(f"s{i}_{i}")
        sums = sums.withColumn("unique", F.col("unique") & (pivot > LEAST_SHARE * F.col(f"v{i}")))
        sums = sums.withColumn(f"u{i}", F.col("unique"))
        left = {}
        for j in range(i + 1, n):
            factor = F.coalesce(F.try_divide(F.col(f"s{i}_{j}"), pivot), F.lit(0.0))
            left[f"r{j}"] = F.col(f"r{j}") - factor * F.col(f"r{i}")
            left |= {f"s{j}_{k}": F.col(f"s{j}_{k}") - factor * F.col(f"s{i}_{k}") for k in range(j, n)}
        sums = sums.withColumns(left) if left else sums
    for i in reversed(range(n)):
        known = sum((F.col(f"s{i}_{j}") * F.col(f"c{j}") for j in range(i + 1, n)), F.lit(0.0))
        solved = F.try_divide(F.col(f"r{i}") - known, F.col(f"s{i}_{i}"))
        sums = sums.withColumn(f"c{i}", F.when(F.col(f"u{i}"), solved).otherwise(0.0))
    return sums.select(*keys, F.array(*[f"c{i}" for i in range(n)]).alias("coefficients"))


def accuracy(split: DataFrame, regressors: list[str], keys=None, m: int = S.SEASON,
             n_valid: int = S.HOLDOUT_ROWS) -> DataFrame:
    """Coefficients and hold-out RMSE per series. Series without a season of training rows
    have coefficients of 0; hold-out rows without an earlier season aren't scored."""
    keys = S._keys(keys)
    changes = seasonal_changes(split, regressors, keys, m, n_valid)
    models = fit(changes, len(regressors), keys)
    rows = changes.filter((F.col("role") == "holdout") & F.col("y0").isNotNull()).join(models, keys, "left")
    none = F.array(*[F.lit(0.0)] * len(regressors))
    rows = rows.withColumn("coefficients", F.coalesce("coefficients", none))
    change = sum((F.col("coefficients")[i] * F.col(f"dx{i}") for i in range(len(regressors))), F.lit(0.0))
    rows = rows.withColumn("predicted", F.expm1(F.col("y0") + change))
    return rows.groupBy(*keys).agg(F.first("coefficients").alias("coefficients"), M.rmse("sales").alias("rmse"))
