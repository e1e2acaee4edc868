"""Readers and writers for the job's tables.

Inputs are read with fixed schemas, never inferred, so a changed file fails loudly
instead of silently retyping a column. Parquet is the format at scale; CSV is
accepted for the files the jobs historically received.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import text as TX

log = logging.getLogger("mercato")

SALES_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.IntegerType()),
        T.StructField("family", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("onpromotion", T.LongType()),
    ]
)

SALES_FUTURE_SCHEMA = T.StructType([f for f in SALES_HISTORY_SCHEMA.fields if f.name != "sales"])

# The text columns a raw news file is expected to carry.
NEWS_EXPECTED = ["title", "description", "content", "publishedAt", "url"]

NEWS_SCHEMA = T.StructType(
    [T.StructField("article_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in NEWS_EXPECTED]
)


# CSV fields that are null; an empty text is an empty field in quotes.
NULL_MARK = "\\N"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_with_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "csv":
        return spark.read.schema(schema).csv(path, header=True, multiLine=True, escape='"', nullValue=NULL_MARK)
    return spark.read.schema(schema).parquet(path)


def read_sales(spark: SparkSession, path: str, future: bool = False, fmt: str = "parquet") -> DataFrame:
    """Sales history (or future store rows with ``future=True``) with the fixed schema.

    Values are passed through unchanged: nulls stay null, family text keeps its case
    and white space."""
    schema = SALES_FUTURE_SCHEMA if future else SALES_HISTORY_SCHEMA
    return _read_with_schema(spark, path, schema, fmt)


def check_sales_inputs(history: DataFrame, future: DataFrame) -> None:
    """Fail on an empty history; only warn on an empty future."""
    if history.isEmpty():
        raise ValueError("sales history has no rows")
    if future.isEmpty():
        log.warning("future sales rows are empty; no forecast rows will be written")


def read_news(spark: SparkSession, path: str, fmt: str = "parquet", expected=NEWS_EXPECTED) -> DataFrame:
    """Raw articles: ``article_id`` plus the expected text columns as strings.

    A column missing from the file is added as all null and named in a warning; the
    read does not fail for it. Files as fetched carry no ``article_id``: its column is
    null then. Text is kept byte for byte."""
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue=NULL_MARK)
    else:
        raw = spark.read.parquet(path)
    return conform_news(raw, expected)


def conform_news(raw: DataFrame, expected=NEWS_EXPECTED) -> DataFrame:
    present = set(raw.columns)
    missing = [c for c in expected if c not in present]
    if missing:
        log.warning("news input lacks expected columns %s; they are treated as null", missing)
    article_id = F.col("article_id") if "article_id" in present else F.lit(None)
    cols = [article_id.cast("bigint").alias("article_id")]
    for c in expected:
        cols.append(F.col(c).cast("string").alias(c) if c in present else F.lit(None).cast("string").alias(c))
    return raw.select(*cols)


def missing_columns(df: DataFrame, expected=NEWS_EXPECTED) -> list[str]:
    return [c for c in expected if c not in set(df.columns)]


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a result. CSV gets a header, quotes multi-line text and keeps leading
    and trailing spaces, so text reads back equal; nulls are marked, as empty text isn't null.
    No index column is ever added."""
    w = df.write.mode(mode)
    if fmt == "csv":
        (w.option("header", True).option("escape", '"').option("nullValue", NULL_MARK)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "json":
        w.json(path)
    else:
        w.parquet(path)
    return path


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).csv(path, header=True, multiLine=True, escape='"', nullValue=NULL_MARK)


def write_per_series(df: DataFrame, path: str, keys: list[str], name_col: str | None = None, fmt: str = "csv") -> str:
    """One output folder per series, named after it (``name_col`` holds a safe file
    name; the raw key is used otherwise). Rows are rebalanced by the name: adaptive
    execution splits a large series over as many tasks as its size asks for."""
    part = name_col or keys[0]
    out = df.hint("rebalance", F.col(part))
    w = out.write.mode("overwrite").partitionBy(part)
    if fmt == "csv":
        (w.option("header", True).option("escape", '"').option("nullValue", NULL_MARK)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        w.parquet(path)
    return path


def write_report(df: DataFrame, path: str) -> str:
    """Evaluation results or training history as JSON lines."""
    df.write.mode("overwrite").json(path)
    return path


def preview(df: DataFrame, by: list, n: int = 5, width: int = 50) -> DataFrame:
    """The first ``n`` rows in the order of ``by``, with long texts cut for reading. Spark
    keeps only ``n`` rows of every partition on the way."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.orderBy(*by).limit(n).select(*[TX.ellipsize(c, width).alias(c) if c in texts else c for c in df.columns])
