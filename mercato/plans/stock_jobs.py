"""Jobs for stock planning: trusted sales rows, and how much each store will need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import text as TX
from mercato.operators import summaries as SU
from mercato.plans.common import load, materialize
from mercato.plans.series_jobs import future_forecast_refitted
from mercato.session import output_dir
from mercato.sources import tables

# Days of past sales that a store's share is taken from: whole weeks, nearly a year.
SHARE_DAYS = 364


def versions_by_day(rows: DataFrame) -> DataFrame:
    """Per store, family and day, the ``best`` row with sales and the numbers of rows, of
    versions and of versions with sales. One shuffle, by series, settles copies and corrections."""
    sold = F.struct("id", "sales", "onpromotion")
    keys = ["store_nbr", "family", "date"]
    versions = rows.repartition("store_nbr", "family").groupBy(*keys, "id").agg(
        F.max(F.when(F.col("sales").isNotNull(), sold)).alias("version"), F.count(F.lit(1)).alias("n"))
    return versions.groupBy(*keys).agg(
        F.max("version").alias("best"), F.sum("n").alias("n_rows"), F.count("id").alias("n_versions"),
        F.count("version.id").alias("n_sold"))


def clean_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store, family and day: of all rows with sales, that with the highest id,
    as corrections arrive later. Families are spelt in upper case without outer white space.
    Rows without sales go to a quarantine table, and a report counts what was left out."""
    rows = load(spark, data_dir, "sales_history").withColumn("family", F.upper(TX.strip_ws("family")))
    sold = F.col("sales").isNotNull()
    days = materialize(spark, versions_by_day(rows), "clean_sales_history", "days")
    out = output_dir(spark, "clean_sales_history")
    rows.filter(~sold).dropDuplicates(["id"]).write.parquet(f"{out}/quarantine")
    tables.write_report(days.agg(
        F.sum(F.col("n_rows") - F.col("n_versions")).alias("dropped_copies"),
        F.sum(F.greatest(F.col("n_sold") - 1, F.lit(0))).alias("replaced_rows"),
        F.sum(F.col("n_versions") - F.col("n_sold")).alias("quarantined_rows")), f"{out}/report.json")
    clean = days.filter("best is not null").select(
        "best.id", "date", "store_nbr", "family", "best.sales", "best.onpromotion", F.col("n_versions").cast("int"))
    clean.write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def store_demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each store will need of each family over its future dates: the family's
    forecast, shared out by the stores' sales of the last ``SHARE_DAYS`` days. Stores of a
    family without such sales get equal shares."""
    keys = ["store_nbr", "family"]
    forecast = future_forecast_refitted(spark, data_dir).groupBy(*keys, "date").agg(F.max("predicted_sales").alias("ahead"))
    stores = forecast.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_days"), F.sum("ahead").alias("ahead"))
    history = load(spark, data_dir, "sales_history")
    latest = history.agg(F.max("date")).first()[0]
    recent = history.filter(F.col("date") > F.date_sub(F.lit(latest), SHARE_DAYS))
    past = recent.groupBy(*keys).agg(F.sum("sales").alias("sold"))
    plan = stores.join(past, keys, "left").withColumn("past_sales", F.greatest(F.coalesce("sold", F.lit(0.0)), F.lit(0.0)))
    family = Window.partitionBy("family")
    total = F.sum("past_sales").over(family)
    share = F.when(total > 0, F.col("past_sales") / F.nullif(total, F.lit(0.0))).otherwise(1 / F.count(F.lit(1)).over(family))
    plan = plan.withColumn("share", share).select(
        *keys, "n_days", "past_sales", "share", (F.col("share") * F.col("ahead")).alias("demand"))
    return materialize(spark, plan, "store_demand_plan", "plan")


def sales_quantiles_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and peak daily store sales per family and quarter. Each family's day is
    summarised once; quarters, like any other range of days, are read from the summaries."""
    days = SU.summarise(clean_sales_history(spark, data_dir), ["family", "date"], "sales")
    days = materialize(spark, days, "sales_quantiles", "days")
    quarter = F.trunc("date", "quarter").alias("quarter_start")
    return SU.quantiles(days, ["family", quarter], {"p50": 0.5, "p90": 0.9, "p95": 0.95})


def reorder_levels(spark: SparkSession, data_dir: str, days: int = 364, span: int = 7, share: float = 0.95) -> DataFrame:
    """The stock at which a store should reorder a family, so that a week's demand is covered
    in 95 % of all weeks (any 7 days in a row) of the last 52 weeks. Days without a row count
    as no demand; series of less than a week are left out."""
    keys = ["store_nbr", "family"]
    clean = clean_sales_history(spark, data_dir).select(*keys, "date", "sales")
    end = clean.agg(F.max("date")).first()[0]
    first = F.greatest(F.min("date"), F.date_sub(F.lit(end), days - 1))
    series = clean.groupBy(*keys).agg(first.alias("first")).filter(F.date_add("first", span - 1) <= F.lit(end))
    calendar = series.select(*keys, F.posexplode(F.sequence("first", F.lit(end))).alias("day", "date"))
    recent = clean.filter(F.col("date") > F.date_sub(F.lit(end), days))
    daily = calendar.join(recent, [*keys, "date"], "left").fillna({"sales": 0.0})
    last_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(1 - span, 0)
    weeks = daily.withColumn("demand", F.sum("sales").over(last_days)).filter(F.col("day") >= span - 1)
    weeks = weeks.withColumns({
        "place": F.row_number().over(Window.partitionBy(*keys).orderBy("demand")),
        "n_weeks": F.count(F.lit(1)).over(Window.partitionBy(*keys))})
    # In hundredths, as a share such as 0.95 isn't exact.
    needed = F.ceil(round(100 * share) * F.col("n_weeks") / 100)
    levels = weeks.groupBy(*keys).agg(
        F.max("n_weeks").cast("int").alias("n_weeks"), F.avg("demand").alias("mean_demand"),
        F.max(F.when(F.col("place") == needed, F.col("demand"))).alias("reorder_level"))
    levels = levels.withColumn("safety_stock", F.col("reorder_level") - F.col("mean_demand"))
    return materialize(spark, levels, "reorder_levels", "levels")


def suspected_stock_outs(spark: SparkSession, data_dir: str, recent: int = 8, least: float = 5.0) -> DataFrame:
    """Spells in which an open store sold nothing of a family that it normally sells. Normal is
    the mean of the latest ``recent`` days with sales, if it is ``least`` or more; the same mean
    estimates the sales lost on each day."""
    keys = ["store_nbr", "family"]
    rows = clean_sales_history(spark, data_dir).select(*keys, "date", "sales").withColumn("sold", F.col("sales") > 0)
    open_days = rows.filter("sold").select("store_nbr", "date").distinct()
    in_order = Window.partitionBy(*keys).orderBy("date")
    with_sales = Window.partitionBy(*keys, "sold").orderBy("date").rowsBetween(1 - recent, 0)
    mean = F.when(F.col("sold") & (F.count("sales").over(with_sales) == recent), F.avg("sales").over(with_sales))
    # All windows over whole series use this one shuffle.
    rows = rows.repartition(*keys).withColumn("mean", mean)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"expected": F.last("mean", ignorenulls=True).over(earlier), "place": F.row_number().over(in_order)})
    suspects = rows.filter((F.col("sales") == 0) & (F.col("expected") >= least)).join(open_days, ["store_nbr", "date"], "left_semi")
    # Places without a gap make a spell.
    rows = suspects.withColumn("spell", F.col("place") - F.row_number().over(in_order))
    spells = rows.groupBy(*keys, "spell").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).cast("int").alias("n_days"),
        F.first("expected").alias("expected"))
    return spells.drop("spell").withColumn("lost_sales", F.col("expected") * F.col("n_days"))
