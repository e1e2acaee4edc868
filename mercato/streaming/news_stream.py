"""Streaming news labelling and scoring.

``news_articles`` is read as a stream of appended Parquet files; every article is
labelled (or scored) from its own row only, so the stateless transformation of the
batch job runs unchanged and an emitted row never changes. Results are appended to a
Parquet table; the checkpoint records progress so a restarted query resumes with no
row lost or written twice. ``availableNow`` processes what has arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import labelling as LB
from mercato.plans import classifier_jobs as CJ
from mercato.plans import training_jobs as TJ
from mercato.session import input_key, output_root
from mercato.sources import tables


def article_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles as files are appended to the ``news_articles`` table, file or folder."""
    # A pattern, as a stream's plain path has to be a folder.
    path = tables.table_path(data_dir, "news_[a]rticles")
    raw = spark.readStream.schema(tables.NEWS_SCHEMA).parquet(path)
    # One large file may be a single piece to read; its texts are still worked on by all cores.
    return tables.conform_news(raw).repartition(spark.sparkContext.defaultParallelism)


def stream_places(spark: SparkSession, data_dir: str, job: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Where a stream keeps its results and its progress. Both follow from the input, so
    that the same job over the same table goes on where it stopped."""
    root = f"{output_root(spark)}/streams/{job}/{input_key(data_dir)}"
    return sink or f"{root}/rows", checkpoint or f"{root}/progress"


def _run(stream: DataFrame, sink: str, checkpoint: str) -> None:
    q = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def label_news_stream(spark: SparkSession, data_dir: str, sink: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Label arriving articles exactly as the batch labelling job does and append
    them to ``sink``; returns the labelled table once the available input is done."""
    sink, checkpoint = stream_places(spark, data_dir, "label_news", sink, checkpoint)
    lexicon = LB.PolarityLexicon(tables.read_table(spark, data_dir, "polarity_lexicon"))
    labelled = LB.label_articles(article_stream(spark, data_dir), lexicon)
    _run(labelled, sink, checkpoint)
    return spark.read.parquet(sink)


def score_news_stream(spark: SparkSession, data_dir: str, sink: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Score arriving articles with the saved sentiment classifier (fixed during the
    stream) and append logits and predicted class to ``sink``."""
    sink, checkpoint = stream_places(spark, data_dir, "score_news", sink, checkpoint)
    model = CJ.sentiment_model(spark, data_dir)
    texts = TJ.training_examples(article_stream(spark, data_dir))
    scored = CJ.score_texts(model, texts)
    _run(scored, sink, checkpoint)
    return spark.read.parquet(sink).select("article_id", "logits", F.col("predicted").cast("int"))
