"""Evaluation jobs over stored classifier scores (``article_scores``) and training
logs (``epoch_metrics``): predictions, losses, confusion matrices, reports, metrics
and early stopping, per run and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import evaluation as EV
from mercato.plans.common import load
from mercato.session import output_dir
from mercato.sources import tables

KEYS = ["run_id", "split"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "article_scores")


def _usable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scores(spark, data_dir)
    return s.filter(EV.usable()).select(*KEYS, "label", EV.argmax().alias("predicted"))


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the largest logit per scored article (null for unusable logits)."""
    return _scores(spark, data_dir).select("score_id", "run_id", "article_id", "split", "label",
                                           EV.predicted().alias("predicted"))


def focal_loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean focal loss (alpha 1, gamma 2) and cross-entropy per run and split."""
    return EV.focal_loss_table(_scores(spark, data_dir), KEYS)


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-cell confusion matrix per run and split."""
    return EV.confusion(_usable_predictions(spark, data_dir), KEYS)


def classification_report_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages, per run and split;
    also written as JSON, one document per run and split naming the split."""
    rep = EV.report(_usable_predictions(spark, data_dir), KEYS)
    out = output_dir(spark, "classification_report")
    rep.write.mode("overwrite").parquet(f"{out}/report.parquet")
    stored = spark.read.parquet(f"{out}/report.parquet")
    docs = stored.groupBy(*KEYS).agg(
        F.collect_list(F.struct("class", "precision", "recall", "f1", "support")).alias("classes")
    )
    tables.write_report(docs, f"{out}/report.json")
    return stored


def classification_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro-F1 and weighted F1 per run and split."""
    return EV.summary_metrics(_usable_predictions(spark, data_dir), KEYS)


def best_epoch_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each logged run stops under its configuration's rule, and its best epoch."""
    log = EV.latest_epochs(load(spark, data_dir, "epoch_metrics"))
    return EV.early_stopping(log)


def doubtful_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels to look at again: the mean class probabilities of all runs that scored the
    article put another class above the given label."""
    top = F.array_max("logits")
    powers = [F.exp(F.col("logits")[c] - top) for c in range(3)]
    scored = _scores(spark, data_dir).filter(EV.usable()).select(
        "article_id", "label", *[(p / (powers[0] + powers[1] + powers[2])).alias(f"p{c}") for c, p in enumerate(powers)])
    means = scored.groupBy("article_id", "label").agg(
        F.array(*[F.avg(f"p{c}") for c in range(3)]).alias("p"), F.count(F.lit(1)).alias("n_scores"))
    best = F.array_max("p")
    doubtful = means.select(
        "article_id", "label", (F.array_position("p", best) - 1).cast("int").alias("suggested"),
        F.get("p", F.col("label")).alias("label_prob"), best.alias("suggested_prob"), "n_scores")
    titles = load(spark, data_dir, "news_articles").select("article_id", "title")
    return doubtful.filter("suggested_prob > label_prob").join(titles, "article_id", "left")
