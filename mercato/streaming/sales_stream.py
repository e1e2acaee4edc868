"""Daily family totals kept current while store reports arrive.

Each family and day has its stores' latest reports as Spark's streaming state. A report
replaces an earlier one of the same store if its id is higher, so repeats change nothing,
corrections count once and the order of arrival doesn't matter. State never expires, as a
correction may come at any time; it holds one report per store, however many arrive.

Totals that a batch has changed are appended to a table with the number of the batch. The
latest row of a family and day is its present total, also if a batch is written again after
a restart."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mercato.functions import text as TX
from mercato.sources import tables
from mercato.streaming.news_stream import stream_places

TOTALS = "family string, date date, sales double, onpromo double, n_stores long"
REPORTS = "stores array<int>, ids array<long>, sales array<double>, promoted array<long>"


def sales_stream(spark: SparkSession, data_dir: str, files_at_once: int | None = None) -> DataFrame:
    """Store reports as files are appended to the ``sales_history`` table, file or folder."""
    reader = spark.readStream.schema(tables.SALES_HISTORY_SCHEMA)
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    # A pattern, as a stream's plain path has to be a folder.
    return reader.parquet(tables.table_path(data_dir, "sales_[h]istory"))


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    latest = {store: report for store, *report in zip(*state.get)} if state.exists else {}
    for rows in batches:
        for store, *report in zip(*(rows[c].tolist() for c in ("store_nbr", "id", "sales", "promoted"))):
            if store not in latest or report[0] > latest[store][0]:
                latest[store] = report
    stores = sorted(latest)  # a fixed order of adding up
    ids, sales, promoted = (list(c) for c in zip(*(latest[s] for s in stores)))
    state.update((stores, ids, sales, promoted))
    yield pd.DataFrame({"family": [key[0]], "date": [key[1]], "sales": [sum(sales)],
                        "onpromo": [float(sum(promoted))], "n_stores": [len(stores)]})


def family_totals(reports: DataFrame) -> DataFrame:
    """The new totals of every family and day that a batch of the stream touches."""
    sold = reports.filter("sales is not null and store_nbr is not null and date is not null and id is not null").select(
        F.upper(TX.strip_ws("family")).alias("family"), "date", "store_nbr", "id", "sales",
        F.coalesce("onpromotion", F.lit(0)).alias("promoted"))
    return sold.groupBy("family", "date").applyInPandasWithState(
        _update, TOTALS, REPORTS, "update", GroupStateTimeout.NoTimeout)


def current_totals(spark: SparkSession, path: str) -> DataFrame:
    """One row per family and day from the table that the stream appends to."""
    rows = spark.read.schema(f"{TOTALS}, batch long").parquet(path)
    latest = F.max_by(F.struct("sales", "onpromo", "n_stores"), "batch").alias("t")
    return rows.groupBy("family", "date").agg(latest).select("family", "date", "t.*")


def live_family_totals(spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None,
                       files_at_once: int | None = None) -> DataFrame:
    """Bring the totals up to date with all reports that have arrived, and return them. A
    later run, or one after a stop, goes on where the last one ended."""
    table, checkpoint = stream_places(spark, data_dir, "family_totals", table, checkpoint)

    def keep(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(table)

    totals = family_totals(sales_stream(spark, data_dir, files_at_once))
    query = totals.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return current_totals(spark, table)
