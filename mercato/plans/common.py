"""Shared plumbing of the jobs: table loading and writing a result before returning it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import output_dir
from mercato.sources import tables


# Tables whose rows carry long text: per-row work on them is heavy, so they are
# spread over the cluster when the files give fewer input partitions than cores.
TEXT_TABLES = {"news_articles", "news_clean"}
# Rows with text that one task works on when a table is spread.
ROWS_PER_TASK = 20_000


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism, or over more tasks if it is large,
    where its input splits are fewer or uneven. A Parquet file is cut only between row groups,
    so most splits of a large file can be empty; counting the rows of splits reads no text."""
    target = df.sparkSession.sparkContext.defaultParallelism
    splits = df.groupBy(F.spark_partition_id().alias("split")).agg(F.count(F.lit(1)).alias("n"))
    most, total = splits.agg(F.max("n"), F.sum("n")).first()
    tasks = max(target, math.ceil((total or 0) / ROWS_PER_TASK))
    if df.rdd.getNumPartitions() < target or 2 * (total or 0) < tasks * (most or 0):
        return df.repartition(tasks)
    return df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == "sales_history":
        return tables.read_sales(spark, tables.table_path(data_dir, name))
    if name == "sales_future":
        return tables.read_sales(spark, tables.table_path(data_dir, name), future=True)
    if name == "news_articles":
        return spread(tables.read_news(spark, tables.table_path(data_dir, name)))
    df = tables.read_table(spark, data_dir, name)
    return spread(df) if name in TEXT_TABLES else df


def materialize(spark: SparkSession, df: DataFrame, job: str, name: str = "result") -> DataFrame:
    """Write ``df`` as Parquet under the job's output folder and return the written
    table, so callers reuse it instead of recomputing the plan."""
    path = f"{output_dir(spark, job)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
