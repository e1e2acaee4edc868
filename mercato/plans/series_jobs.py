"""Series preparation and fixed-order forecasting jobs over a folder of tables.

Every function takes a session and the folder holding ``sales_history`` and
``sales_future`` and returns its result as a DataFrame. Family text is used exactly
as stored: case and white space distinguish families.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import text as TX
from mercato.operators import backtest as BT
from mercato.operators import metrics as M
from mercato.operators import model_store as MS
from mercato.operators import regression as RG
from mercato.operators import seasonal_diff as SD
from mercato.operators import series as S
from mercato.operators import shared_demand as SH
from mercato.plans.common import load, materialize
from mercato.plans.news_jobs import daily_news_sentiment
from mercato.session import input_key, output_dir, output_root
from mercato.sources import tables

log = logging.getLogger("mercato")

FAMILY = ["family"]
STORE_FAMILY = ["store_nbr", "family"]


def ingest_sales_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read history and future store rows with their fixed schema, fail on an empty
    history, warn on an empty future, store both as tables and return the stored
    history rows unchanged."""
    history = load(spark, data_dir, "sales_history")
    future = load(spark, data_dir, "sales_future")
    tables.check_sales_inputs(history, future)
    out = output_dir(spark, "ingest_sales")
    history.write.mode("overwrite").parquet(f"{out}/sales_history")
    future.write.mode("overwrite").parquet(f"{out}/sales_future")
    return tables.read_sales(spark, f"{out}/sales_history")


def family_history(spark: SparkSession, data_dir: str, family: str = "PANTRY") -> DataFrame:
    """Every history row of one family by exact, case-sensitive equality; fails when
    there are none and warns when the family has no future rows."""
    history = S.select_group(load(spark, data_dir, "sales_history"), "family", family)
    if history.isEmpty():
        raise ValueError(f"family {family!r} has no sales history")
    future = S.select_group(load(spark, data_dir, "sales_future"), "family", family)
    if future.isEmpty():
        log.warning("family %r has no future rows", family)
    return history


def family_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct families with row, day and store counts, date range and whether future
    rows exist, plus table-level counts."""
    return S.list_series(load(spark, data_dir, "sales_history"), load(spark, data_dir, "sales_future"), FAMILY)


def daily_family_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily series per family: total sales and promoted items per date."""
    return S.aggregate_series(load(spark, data_dir, "sales_history"), FAMILY, "D")


def weekly_family_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weekly (Monday to Sunday) series per family."""
    w = S.aggregate_series(load(spark, data_dir, "sales_history"), FAMILY, "W")
    return w.select("family", "week_start", "sales", "onpromo", "n_days")


def monthly_family_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly series per family; months without rows are absent."""
    m = S.aggregate_series(load(spark, data_dir, "sales_history"), FAMILY, "M")
    return m.select("family", "month_start", "sales", "onpromo", "n_days")


def daily_series_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily family series with missing days between first and last date as zeros."""
    return S.fill_calendar(S.aggregate_series(load(spark, data_dir, "sales_history"), FAMILY), FAMILY)


def zero_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: days, exactly-zero days (dropped by the forecasts), negative days
    (kept) and kept days."""
    return S.zero_period_counts(S.aggregate_series(load(spark, data_dir, "sales_history"), FAMILY), FAMILY)


def _clean_daily(spark: SparkSession, data_dir: str, keys=FAMILY) -> DataFrame:
    return S.drop_zero_periods(S.aggregate_series(load(spark, data_dir, "sales_history"), keys))


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: cleaned length and whether it holds a 14-row hold-out plus training."""
    return S.eligibility(_clean_daily(spark, data_dir), FAMILY)


def holdout_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and the 14-row hold-out of every eligible family series."""
    split = S.holdout_split(_clean_daily(spark, data_dir), FAMILY)
    return split.select("family", "date", "sales", "onpromo", "role", "step")


def _scalers(split: DataFrame, keys=FAMILY) -> DataFrame:
    # Only training rows decide both the statistics and whether the log is defined.
    train = S.loggable(split.filter(F.col("role") == "train"), keys)
    return S.fit_scaler(train, keys)


def series_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-only mean and population deviation of log sales and promotions."""
    split = S.holdout_split(_clean_daily(spark, data_dir), FAMILY)
    return _scalers(split)


def scaled_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and hold-out rows scaled with the family's training statistics."""
    split = S.holdout_split(_clean_daily(spark, data_dir), FAMILY)
    scaled = S.apply_scaler(split, _scalers(split), FAMILY)
    return scaled.select("family", "date", "role", "y_scaled", "x_scaled")


def future_promotion_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future daily promotion totals per family, numbered as forecast steps."""
    return S.aggregate_future(load(spark, data_dir, "sales_future"), FAMILY).select(
        "family", "date", "onpromo", "n_stores", "step", "horizon"
    )


def family_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe output-file and stored-model names for each family."""
    fam = load(spark, data_dir, "sales_history").select("family").distinct()
    return fam.select("family", TX.safe_file_name("family").alias("file_name"), TX.early_model_name("family").alias("early_name"))


def _stored_series(spark: SparkSession, data_dir: str, keys=FAMILY) -> DataFrame:
    """Daily series, written once: everything else a forecasting job does reads this small
    table, and the sales history is scanned once."""
    return materialize(spark, S.aggregate_series(load(spark, data_dir, "sales_history"), keys), "daily_series")


def _report_left_out(daily: DataFrame, kept: DataFrame, keys=FAMILY, path: str | None = None) -> None:
    left_out = daily.select(*keys).distinct().join(kept.select(*keys), keys, "left_anti")
    left_out = left_out.withColumn("reason", F.lit("too short, or a day's sales at or below -1")).collect()
    if left_out:
        log.warning("%d series have no model: %s", len(left_out), [tuple(r)[:-1] for r in left_out[:20]])
    if path:
        spark = daily.sparkSession
        tables.write_report(spark.createDataFrame(left_out, ", ".join(f"{k} string" for k in [*keys, "reason"])), path)


def _score_holdout(daily: DataFrame, path: str, keys=FAMILY) -> DataFrame:
    """Hold-out accuracy, written as a table with a header; families without a model and
    those with less than a season of training rows are reported."""
    spark = daily.sparkSession
    scored = materialize_csv(spark, SD.accuracy(SD.split_series(daily, keys), keys), path)
    _report_left_out(daily, scored, keys)
    short = scored.filter(F.col("train_rows") < S.SEASON).count()
    if short:
        log.warning("%d series have less than a season of training rows", short)
    return scored


def holdout_accuracy_fixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE, MAE, R² and MAPE of the fixed seasonal-difference model per
    family; the table is written with a header, and families that cannot be scored
    are reported while the others continue."""
    return _score_holdout(_stored_series(spark, data_dir), f"{output_dir(spark, 'holdout_accuracy')}/metrics")


def materialize_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a result as Parquet (for reuse) and as CSV with a header; return the
    Parquet copy."""
    df.write.mode("overwrite").parquet(path + ".parquet")
    stored = spark.read.parquet(path + ".parquet")
    tables.write_table(stored, path + ".csv", fmt="csv")
    return stored


def future_forecast_fixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every future store row with the whole-family forecast for its date.

    Writes the forecasts sorted by family, date and store, one folder per family named
    after it, and the hold-out metrics beside them."""
    daily, future = _stored_series(spark, data_dir), load(spark, data_dir, "sales_future")
    out = output_dir(spark, "future_forecast")
    models = SD.fit(SD.split_series(daily))
    SD.forecast_future(models, future).write.parquet(f"{out}/forecast.parquet")
    stored = spark.read.parquet(f"{out}/forecast.parquet")
    tables.write_table(stored.orderBy("family", "date", "store_nbr"), f"{out}/forecast.csv", fmt="csv")
    named = stored.withColumn("file_name", TX.safe_file_name("family"))
    tables.write_per_series(named, f"{out}/by_family", FAMILY, name_col="file_name")
    _score_holdout(daily, f"{out}/metrics")
    return stored


def future_forecast_refitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every future store row with the whole-family forecast of a model fitted to the full
    history. Saves the models, the forecasts, and the families left without a model."""
    daily, future = _stored_series(spark, data_dir), load(spark, data_dir, "sales_future")
    out = output_dir(spark, "future_forecast_refitted")
    SD.fit(SD.all_training(SD.split_series(daily))).write.parquet(f"{out}/models")
    models = spark.read.parquet(f"{out}/models")
    stored = materialize_csv(spark, SD.forecast_future(models, future), f"{out}/forecast")
    _report_left_out(daily, models, path=f"{out}/left_out.json")
    return stored


def store_family_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the fixed model for every store-and-family series."""
    daily = S.aggregate_series(load(spark, data_dir, "sales_history"), STORE_FAMILY)
    return SD.accuracy(SD.split_series(daily, STORE_FAMILY), STORE_FAMILY)


def store_family_future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each future store row forecast from its own store-and-family series."""
    daily = S.aggregate_series(load(spark, data_dir, "sales_history"), STORE_FAMILY)
    models = SD.fit(SD.split_series(daily, STORE_FAMILY), STORE_FAMILY)
    return SD.forecast_future(models, load(spark, data_dir, "sales_future"), STORE_FAMILY)


def relative_rmse_fixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE as a percentage of the family's mean daily sales (whole series)."""
    split = SD.split_series(_stored_series(spark, data_dir))
    means = split.groupBy("family").agg(F.avg("sales").alias("mean_sales"))
    j = SD.accuracy(split).select("family", "rmse").join(means, "family")
    return j.select("family", "rmse", "mean_sales", (100 * F.try_divide(F.col("rmse"), F.col("mean_sales"))).alias("relative_rmse"))


def rank_series(accuracy: DataFrame) -> DataFrame:
    """Series from best to worst hold-out RMSE; ties by family text."""
    # One row per family: ranking this small result on one partition is intended.
    return accuracy.withColumn("rank", F.row_number().over(Window.orderBy("rmse", "family")).cast("int"))


def rank_families_by_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families from best to worst hold-out RMSE; ties broken by family text."""
    daily = S.aggregate_series(load(spark, data_dir, "sales_history"), FAMILY)
    return rank_series(SD.accuracy(SD.split_series(daily)).select("family", "rmse"))


def recent_history_with_forecast(spark: SparkSession, data_dir: str, start: str = "2023-04-01") -> DataFrame:
    """Recent daily history and the future forecast of each forecast family on one
    time axis."""
    daily = _stored_series(spark, data_dir)
    steps = S.aggregate_future(load(spark, data_dir, "sales_future")).select("family", "date", "step", "onpromo")
    ahead = SD.forecast(SD.fit(SD.split_series(daily)), steps)
    ahead = ahead.select("family", "date", F.lit("forecast").alias("kind"), F.col("predicted").alias("value"))
    past = S.since(daily, start).join(ahead.select("family").distinct(), "family", "left_semi")
    return past.select("family", "date", F.lit("history").alias("kind"), F.col("sales").alias("value")).unionByName(ahead)


def rolling_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accurate the fixed-order model would have been on every earlier stretch of 14
    selling days, fitted each time to the days before it."""
    folds = BT.rolling_accuracy(S.aggregate_series(load(spark, data_dir, "sales_history"), FAMILY))
    return materialize_csv(spark, folds, f"{output_dir(spark, 'rolling_accuracy')}/metrics")


def refresh_store_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily upkeep of stored models, played over the last two days of the history: the
    first run sees all days but the latest, the second all. The second run fits only series
    with new selling days and reuses the rest."""
    daily = _stored_series(spark, data_dir, STORE_FAMILY)
    store = f"{output_dir(spark, 'store_models')}/models"
    latest = daily.agg(F.max("date")).first()[0]
    for run, seen in ((1, daily.filter(F.col("date") < F.lit(latest))), (2, daily)):
        series = SD.all_training(SD.split_series(seen, STORE_FAMILY))
        models = MS.refresh_models(series, store, STORE_FAMILY, run)
    return models.select(*STORE_FAMILY, "train_rows", F.col("last_train_date").alias("last_date"), "beta", "fitted_run")


def _family_models(daily: DataFrame, data_dir: str) -> DataFrame:
    """Models fitted to the training rows of each family, from the store that all runs over
    this input share; missing ones are fitted and added."""
    store = f"{output_root(daily.sparkSession)}/family_models/{input_key(data_dir)}"
    return MS.refresh_models(SD.split_series(daily), store, FAMILY, 1)


def forecast_with_model_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families ranked by hold-out RMSE, with models taken from the store where it has them."""
    daily = _stored_series(spark, data_dir)
    models = _family_models(daily, data_dir)
    rows = SD.holdout_rows(SD.split_series(daily), models).filter("predicted is not null")
    scored = rows.groupBy("family").agg(
        F.first("train_rows").alias("train_rows"), F.first("beta").alias("beta"), M.rmse().alias("rmse"))
    return rank_series(scored)


def forecast_from_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales forecast by each family's stored model, for its hold-out days (with the actual
    sales) and for its future days."""
    daily = _stored_series(spark, data_dir)
    models = _family_models(daily, data_dir)
    held_out = SD.holdout_rows(SD.split_series(daily), models).withColumn("kind", F.lit("holdout"))
    steps = S.aggregate_future(load(spark, data_dir, "sales_future")).select("family", "date", "step", "onpromo")
    ahead = SD.forecast(models, steps).withColumns({"kind": F.lit("future"), "actual": F.lit(None).cast("double")})
    columns = ["family", "kind", "step", "date", "onpromo", "actual", "predicted"]
    return held_out.select(columns).unionByName(ahead.select(columns))


def forecast_with_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether daily news sentiment improves each family's hold-out forecast beyond what
    promotions explain. A day's sentiment counts 14 selling days later, so that forecasts
    use only news from before the hold-out; days without news count as neutral."""
    split = SD.split_series(_stored_series(spark, data_dir))
    news = daily_news_sentiment(spark, data_dir).select(F.col("day").alias("news_day"), "mean_polarity")
    earlier = F.lag("date", S.HOLDOUT_ROWS).over(Window.partitionBy("family").orderBy("idx"))
    split = split.withColumn("news_day", earlier).join(news, "news_day", "left")
    split = materialize(spark, split.fillna({"mean_polarity": 0.0}), "news_forecast", "series")
    base = RG.accuracy(split, ["onpromo"]).select("family", F.col("rmse").alias("rmse_base"))
    both = RG.accuracy(split, ["onpromo", "mean_polarity"]).join(base, "family")
    gain = 100 * F.try_divide(F.col("rmse_base") - F.col("rmse"), F.col("rmse_base"))
    found = both.select("family", F.col("coefficients")[0].alias("beta"), F.col("coefficients")[1].alias("gamma"),
                        "rmse_base", F.col("rmse").alias("rmse_news"), gain.alias("gain_pct"))
    return materialize_csv(spark, found, f"{output_dir(spark, 'news_forecast')}/comparison")


def train_shared_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One demand model learned from all store and family series together, and its forecast of
    each series' hold-out. The model is saved, forecasts come from the saved copy, and the
    accuracy per family is written as a table with a header."""
    split = materialize(spark, SD.split_series(_stored_series(spark, data_dir, STORE_FAMILY), STORE_FAMILY), "shared_demand", "series")
    out = output_dir(spark, "shared_demand")
    SH.fit(split, STORE_FAMILY).write().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    SH.forecast(model, split, STORE_FAMILY).write.parquet(f"{out}/forecast")
    stored = spark.read.parquet(f"{out}/forecast")
    scores = stored.groupBy("family").agg(
        M.rmse("sales").alias("rmse"), M.mae("sales").alias("mae"), M.r2("sales").alias("r2"), M.mape("sales").alias("mape"))
    materialize_csv(spark, scores, f"{out}/metrics")
    return stored
