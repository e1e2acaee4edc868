"""Plumbing shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import checkpoint_dir, ship_package


# Functions are sent to Python workers as soon as they are used on a table.
ship_package()

# Texts can be long: small batches keep the memory of Python workers small.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Let Python workers read texts in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder name for one run, in the checkpoint folder that all executors share."""
    prepare(spark)
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table. This cuts the
    lineage, and a lost executor costs no more than the step that is running."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bounded(df: DataFrame, most: int = 10_000) -> DataFrame:
    """A settled table, to be broadcast in joins if it has at most ``most`` rows. A larger one
    is joined by a shuffle, in which Spark splits keys with very many rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
