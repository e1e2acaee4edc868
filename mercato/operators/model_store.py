"""Stored forecasting models: one row per series, settings and last training date.

A run fits only the series for which the store has no such row and appends them. Series
are fitted in parts, each written by a job of its own, so a run that stops keeps the parts
it has finished, and the next run fits only the rest. Stored rows are never changed."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.operators import seasonal_diff as SD
from mercato.operators import series as S
from mercato.session import output_dir

log = logging.getLogger("mercato")

PARTS = 8


def load_models(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All models stored under ``path``; none where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def refresh_models(split: DataFrame, path: str, keys=None, run: int = 1, m: int = SD.SEASON, parts: int = PARTS) -> DataFrame:
    """The model of every series in ``split``, fitted to its training rows: taken from the
    store where series, settings and last training date agree, else fitted and added.

    Adds ``settings`` and ``fitted_run``, the ``run`` that fitted the model."""
    keys, spark = S._keys(keys), split.sparkSession
    settings = f"seasonal difference {m}; {', '.join(keys)}; promotions"
    schema = StructType(SD.fit(split, keys, m).schema.fields).add("settings", "string").add("fitted_run", "integer")
    same = [*keys, "last_train_date"]

    def stored() -> DataFrame:
        # Two runs at once may both have added a model.
        return load_models(spark, path, schema).filter(F.col("settings") == settings).dropDuplicates(same)

    train = split.filter(F.col("role") == "train")
    wanted = train.groupBy(*keys).agg(F.max("date").alias("last_train_date"))
    missing = wanted.join(stored(), same, "left_anti").drop("last_train_date")
    # The missing series' rows are written once, apart by part, so each part reads its own.
    todo = f"{output_dir(spark, 'series_to_fit')}/rows"
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).alias("part")
    train.join(missing, keys, "left_semi").select("*", part).repartition("part", *keys).write.partitionBy("part").parquet(todo)
    rows = spark.read.schema(StructType(train.schema.fields).add("part", "integer")).parquet(todo)
    fresh = rows.select(*keys).distinct().count()
    for i in range(parts) if fresh else ():
        fitted = SD.fit(rows.filter(F.col("part") == i), keys, m)
        fitted.withColumns({"settings": F.lit(settings), "fitted_run": F.lit(run)}).write.mode("append").parquet(path)
    current = wanted.join(stored(), same)
    log.info("%d models fitted, %d reused", fresh, current.count() - fresh)
    return current.select(schema.fieldNames())
