"""Classifier jobs: class-weighted and focal-loss sentiment classifiers, a classifier
over document embeddings, evaluation of a saved model and corpus scoring.

Saved models live under ``<output root>/models/<job>/<input key>``, where the input
key names the data folder, so a later job (evaluation, scoring, streaming) finds the
model its training job stored for the same inputs.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import text as TX
from mercato.operators import classify as CL
from mercato.operators import evaluation as EV
from mercato.operators import sampling as SM
from mercato.plans import news_jobs as NJ
from mercato.plans import training_jobs as TJ
from mercato.plans.common import load, materialize, spread
from mercato.session import input_key, output_dir, output_root
from mercato.sources import tables

log = logging.getLogger("mercato")

SEED = 42
NEWS_LABELS = {"Negative": 0, "Neutral": 1, "Positive": 2}


def model_path(spark: SparkSession, job: str, data_dir: str) -> str:
    return f"{output_root(spark)}/models/{job}/{input_key(data_dir)}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


# ---------------------------------------------------------------- class-weighted


def _balanced_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = TJ.balanced_rows(spark, data_dir).withColumn("text", TX.join_clean_text())
    return SM.stratified_split(rows.select("article_id", "label", "text"), "article_id", "label", 0.2, SEED)


def _weighted(train: DataFrame, label: str = "label") -> DataFrame:
    """Each training row weighted ``n / (k * n_c)`` from the training rows' counts;
    the weight table has one row per class and is broadcast."""
    counts = SM.class_counts(train, label)
    everything = Window.partitionBy()
    w = counts.select(label, (F.sum("n_c").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n_c"))).alias("w"))
    return train.join(F.broadcast(w), label)


def _weighted_pipeline(max_iter: int) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\p{L}\p{N}]+", gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=CL.N_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", family="multinomial",
                           regParam=0.01, maxIter=max_iter),
    ])


def _log_loss(model, rows: DataFrame) -> float:
    p = model.transform(rows).select(
        F.element_at(vector_to_array("probability"), (F.col("label") + 1).cast("int")).alias("p"))
    return p.agg(F.avg(-F.log(F.greatest(F.col("p"), F.lit(1e-12))))).first()[0]


def fit_weighted_logistic(train: DataFrame, val: DataFrame, patience: int = 2, first: int = 5, max_rounds: int = 5):
    """MLlib weighted logistic regression with early stopping on validation loss:
    fits with 5, 10, 20, … iterations (doubling each round) and keeps the best,
    stopping after ``patience`` rounds without a strictly lower loss."""
    best, best_loss, waited = None, None, 0
    train, val = train.cache(), val.cache()
    for r in range(max_rounds):
        model = _weighted_pipeline(first * (2 ** r)).fit(train)
        loss = _log_loss(model, val)
        if best_loss is None or loss < best_loss:
            best, best_loss, waited = model, loss, 0
        else:
            waited += 1
            if waited >= patience:
                break
    train.unpersist(), val.unpersist()
    return best


def _predict(model: PipelineModel, rows: DataFrame, key: str) -> DataFrame:
    return model.transform(rows).select(key, "label", F.col("prediction").cast("int").alias("predicted"))


def train_weighted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted classifier on the balanced news rows with an 80/20 stratified
    split; the held-out fifth is both the stopping set and the scored set. The model
    is saved with its text encoding, reloaded, and the reload must agree."""
    split = _balanced_split(spark, data_dir)
    train = _weighted(split.filter(F.col("split") == "train"))
    test = split.filter(F.col("split") == "test")
    model = fit_weighted_logistic(train, test)
    path = model_path(spark, "weighted_classifier", data_dir)
    model.write().overwrite().save(path)
    before = _predict(model, test, "article_id")
    after = _predict(PipelineModel.load(path), test, "article_id")
    diff = before.join(after.withColumnRenamed("predicted", "p2"), ["article_id", "label"]).filter(
        F.col("predicted") != F.col("p2")).count()
    if diff:
        raise RuntimeError(f"reloaded classifier disagrees on {diff} rows")
    out = output_dir(spark, "weighted_classifier")
    after.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def evaluate_saved_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved class-weighted classifier (training it first when none is
    stored for these inputs), rebuild its test split from the seed, and report the
    confusion matrix; the per-class report is written beside it."""
    path = model_path(spark, "weighted_classifier", data_dir)
    if not _exists(spark, path):
        train_weighted_classifier(spark, data_dir)
    model = PipelineModel.load(path)
    test = _balanced_split(spark, data_dir).filter(F.col("split") == "test")
    preds = _predict(model, test, "article_id").withColumn("run_id", F.lit(0)).withColumn("split", F.lit("test"))
    out = output_dir(spark, "evaluate_classifier")
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    tables.write_report(EV.report(stored), f"{out}/report.json")
    return EV.confusion(stored).select("label", "predicted", "n_rows")


# ---------------------------------------------------------------- embeddings


def train_classifier_on_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted multinomial classifier over 64-dimensional document embeddings,
    scored on a stratified held-out fifth; the saved model must reload identically."""
    emb = load(spark, data_dir, "embeddings")
    ok = (
        F.col("label").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") == 64)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    rows = emb.filter(ok).select("vec_id", "label", array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    split = SM.stratified_split(rows, "vec_id", "label", 0.2, SEED)
    train = _weighted(split.filter(F.col("split") == "train"))
    test = split.filter(F.col("split") == "test")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", family="multinomial",
                            regParam=0.001, maxIter=200)
    model = Pipeline(stages=[lr]).fit(train)
    path = model_path(spark, "embedding_classifier", data_dir)
    model.write().overwrite().save(path)
    before = _predict(model, test, "vec_id")
    after = _predict(PipelineModel.load(path), test, "vec_id")
    diff = before.join(after.withColumnRenamed("predicted", "p2"), ["vec_id", "label"]).filter(
        F.col("predicted") != F.col("p2")).count()
    if diff:
        raise RuntimeError(f"reloaded classifier disagrees on {diff} rows")
    return after.select("vec_id", F.col("label").cast("int"), "predicted")


# ---------------------------------------------------------------- focal loss


def _history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    rows = [(h["epoch"], float(h["train_loss"]), h["val_loss"], h["val_accuracy"], h["val_macro_f1"], h["is_best"])
            for h in history]
    return spark.createDataFrame(rows, "epoch int, train_loss double, val_loss double, val_accuracy double, "
                                       "val_macro_f1 double, is_best boolean")


def train_focal_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax classifier under focal loss on the cleaned news, three-way split,
    at most 8 epochs stopped on validation macro-F1 with patience 5; returns and
    writes the per-epoch history, and saves the best epoch's model."""
    rows = TJ._valid(spark, data_dir).select("article_id", TJ.label_code().alias("label"), TX.join_clean_text().alias("text"))
    split = SM.three_way_split(rows, "article_id", "label", 0.25, 0.3, SEED)
    out = output_dir(spark, "focal_classifier")
    split.write.mode("overwrite").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    model = CL.FocalSoftmax()
    train = model.features(spread(split.filter(F.col("split") == "train")), "text").cache()
    val = model.features(spread(split.filter(F.col("split") == "validation")), "text").cache()
    history = CL.train_with_early_stopping(model, train, val, "label", "val_macro_f1", True, 5)
    train.unpersist(), val.unpersist()
    model.save(spark, model_path(spark, "focal_classifier", data_dir))
    frame = _history_frame(spark, history)
    frame.coalesce(1).write.mode("overwrite").json(f"{out}/history.json")
    return frame


def labelled_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training text of each article with its lexicon label coded 0..2."""
    labelled = NJ.labelled_articles(spark, data_dir, TJ.training_example().alias("training_text"))
    texts = labelled.filter(F.col("training_text").isNotNull()).select("article_id", "training_text")
    labels = labelled.select("article_id", "stock_sentiment")
    code = F.lit(None).cast("int")
    for k, v in NEWS_LABELS.items():
        code = F.when(F.col("stock_sentiment") == k, F.lit(v)).otherwise(code)
    return texts.join(labels, "article_id").select("article_id", "training_text", code.alias("label"))


def _sentiment_job(spark: SparkSession, data_dir: str, job: str, metric: str, patience: int,
                   max_tokens: int | None) -> DataFrame:
    # Splitting and augmenting read their rows several times, so these are written first.
    rows = materialize(spark, labelled_training_rows(spark, data_dir), job, "rows")
    out = output_dir(spark, job)
    split = SM.three_way_split(rows, "article_id", "label", 0.25, 0.3, SEED)
    split.write.mode("overwrite").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    for r in TJ.class_distribution(split, "label").collect():
        log.info("class %s: %d rows (%.1f%%)", r["label"], r["n_rows"], r["pct"])
    ratio = TJ.imbalance(split, "label").first()
    log.info("imbalance ratio %s (augment: %s)", ratio["ratio"], ratio["flagged"])
    train_rows = split.filter(F.col("split") == "train").select("article_id", "label", "training_text")
    # Articles can be fetched twice: no text that is held out may be trained on. Only
    # training rows are augmented; validation and test rows are never copied.
    train_rows = train_rows.join(split.filter(F.col("split") != "train").select("training_text"), "training_text", "left_anti")
    train_rows = materialize(spark, train_rows, job, "train_rows")
    augmented = SM.oversample(train_rows, "article_id", "label", "training_text", grow=[0, 2], seed=SEED)
    augmented.write.mode("overwrite").parquet(f"{out}/train")
    train_aug = spark.read.parquet(f"{out}/train")
    model = CL.FocalSoftmax(max_tokens=max_tokens)
    train = model.features(spread(train_aug), "training_text").cache()
    val = model.features(spread(split.filter(F.col("split") == "validation")), "training_text").cache()
    history = CL.train_with_early_stopping(model, train, val, "label", metric, True, patience)
    train.unpersist(), val.unpersist()
    _history_frame(spark, history).coalesce(1).write.mode("overwrite").json(f"{out}/history.json")
    model.save(spark, model_path(spark, job, data_dir))
    test = model.score(model.features(split.filter(F.col("split") == "test"), "training_text"))
    preds = test.select("article_id", "label", EV.argmax().alias("predicted"))
    preds.write.mode("overwrite").parquet(f"{out}/test_predictions")
    stored = spark.read.parquet(f"{out}/test_predictions")
    rep = EV.report(stored.withColumn("run_id", F.lit(0)).withColumn("split", F.lit("test")))
    tables.write_report(rep, f"{out}/test_report.json")
    return stored


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job from raw articles: lexicon labels, training text,
    three-way split, augmentation of training rows only, focal-loss training stopped
    on validation macro-F1 (patience 5), test evaluation and saving."""
    return _sentiment_job(spark, data_dir, "sentiment_classifier", "val_macro_f1", 5, None)


def train_accuracy_stopped_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant of the whole training job stopped on validation accuracy with
    patience 3, reading at most the first 128 tokens of each text."""
    return _sentiment_job(spark, data_dir, "accuracy_stopped_classifier", "val_accuracy", 3, 128)


def sentiment_model(spark: SparkSession, data_dir: str) -> CL.FocalSoftmax:
    """The model saved by the whole training job for these inputs, trained first if
    none is stored."""
    path = model_path(spark, "sentiment_classifier", data_dir)
    if not _exists(spark, f"{path}/meta"):
        train_sentiment_classifier(spark, data_dir)
    return CL.FocalSoftmax.load(spark, path)


def score_texts(model: CL.FocalSoftmax, texts: DataFrame) -> DataFrame:
    scored = model.score(model.features(texts, "training_text"))
    return scored.select("article_id", "logits", EV.argmax().alias("predicted"))


def score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three class scores and the predicted class for every article whose training
    text is longer than 10 characters."""
    model = sentiment_model(spark, data_dir)
    return score_texts(model, TJ.training_examples(load(spark, data_dir, "news_articles")))
