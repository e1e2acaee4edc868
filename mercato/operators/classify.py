"""Text classifiers that train on Spark.

Text is turned into hashed token features with Spark SQL (``xxhash64`` of each
lower-case token modulo ``n_features``), so the features of a row never depend on
other rows and scoring needs no vocabulary. Two trainers are offered:

* ``fit_weighted_logistic``: MLlib multinomial logistic regression with per-row class
  weights, stopped early on validation loss.
* ``FocalSoftmax``: a softmax classifier trained under focal loss. In each epoch every
  partition starts from the same weights and trains on its own rows in small batches;
  the partitions' models are then averaged by their rows, in a tree of merging tasks.
  Only the average, ``n_features`` x classes numbers, ever reaches the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators import evaluation as EV

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
N_FEATURES = 1 << 15
MODELS_PER_MERGE = 32


def token_ids(text, n_features: int = N_FEATURES, max_tokens: int | None = None) -> Column:
    """Hashed ids of the lower-case letter/digit tokens of the text, optionally only
    the first ``max_tokens`` tokens."""
    t = F.col(text) if isinstance(text, str) else text
    toks = F.coalesce(F.regexp_extract_all(F.lower(t), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))
    if max_tokens is not None:
        toks = F.slice(toks, 1, max_tokens)
    return F.transform(toks, lambda x: F.pmod(F.xxhash64(x), F.lit(n_features)).cast("int"))


def _design(ids_series: pd.Series, n_features: int):
    """Rows, columns and values of a row-normalised log-count design matrix."""
    lengths = np.fromiter((0 if a is None else len(a) for a in ids_series), dtype=np.int64, count=len(ids_series))
    if lengths.sum() == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), len(ids_series)
    cols = np.concatenate([a for a in ids_series if a is not None and len(a)])
    # Short numbers sort faster.
    size = np.int32 if len(ids_series) * n_features < 2 ** 31 else np.int64
    key = np.repeat(np.arange(len(ids_series), dtype=size) * size(n_features), lengths) + cols.astype(size)
    uniq, counts = np.unique(key, return_counts=True)
    r = uniq // n_features
    c = uniq % n_features
    v = np.log1p(counts.astype(float))
    norm = np.sqrt(np.bincount(r, weights=v * v, minlength=len(ids_series)))
    v = v / np.where(norm[r] > 0, norm[r], 1.0)
    return r, c, v, len(ids_series)


def _logits(r, c, v, n, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    k = w.shape[1]
    z = np.tile(b, (n, 1))
    for j in range(k):
        z[:, j] += np.bincount(r, weights=v * w[c, j], minlength=n)
    return z


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


class Adam:
    """Steps of even size, whatever the scale of each weight's gradients. The weights are many
    and the steps short, so all work is done in place, on blocks that stay in the processor's cache."""

    BLOCK = 16_384

    def __init__(self, params: list[np.ndarray], lr: float, b1: float = 0.9, b2: float = 0.999):
        self.params, self.lr, self.b1, self.b2, self.t = params, lr, b1, b2, 0
        self.means, self.squares = ([np.zeros_like(p) for p in params] for _ in range(2))
        self.spare, self.scale = np.empty(self.BLOCK), np.empty(self.BLOCK)

    def step(self, gradients: list[np.ndarray]) -> None:
        self.t += 1
        for arrays in zip(self.params, gradients, self.means, self.squares):
            flat = [a.reshape(-1) for a in arrays]
            for at in range(0, len(flat[0]), self.BLOCK):
                self._update(*(a[at:at + self.BLOCK] for a in flat))

    def _update(self, p: np.ndarray, g: np.ndarray, m: np.ndarray, v: np.ndarray) -> None:
        x, scale = self.spare[:len(p)], self.scale[:len(p)]
        np.subtract(g, m, out=x)
        x *= 1 - self.b1
        m += x
        np.multiply(g, g, out=x)
        x -= v
        x *= 1 - self.b2
        v += x
        np.divide(v, 1 - self.b2 ** self.t, out=scale)
        np.sqrt(scale, out=scale)
        scale += 1e-8
        np.multiply(m, self.lr, out=x)
        x /= 1 - self.b1 ** self.t
        x /= scale
        p -= x


def focal_gradient(p: np.ndarray, y: np.ndarray, alpha: float, gamma: float) -> tuple[np.ndarray, float]:
    """Gradient of the focal loss by each row's logits, and the loss itself, summed."""
    rows = np.arange(len(y))
    pt = np.clip(p[rows, y], 1e-12, 1.0)
    ce = -np.log(pt)
    scale = alpha * ((1 - pt) ** gamma + gamma * (1 - pt) ** max(gamma - 1, 0) * pt * ce)
    g = p.copy()
    g[rows, y] -= 1.0
    return g * scale[:, None], float(np.sum(alpha * (1 - pt) ** gamma * ce))


def weight_gradient(r: np.ndarray, c: np.ndarray, v: np.ndarray, g: np.ndarray, w: np.ndarray, l2: float) -> np.ndarray:
    """Mean gradient by each weight from the gradients ``g`` by each row's logits, with decay."""
    f, k = w.shape
    places = c[:, None] * k + np.arange(k)
    found = np.bincount(places.ravel(), weights=(v[:, None] * g[r]).ravel(), minlength=f * k).reshape(f, k)
    found /= len(g)
    found += l2 * w
    return found


class FocalSoftmax:
    """Softmax classifier over hashed features trained under focal loss
    ``alpha (1 - p)^gamma (-ln p)``."""

    def __init__(self, n_classes: int = 3, n_features: int = N_FEATURES, alpha: float = 1.0, gamma: float = 2.0,
                 lr: float = 0.2, l2: float = 1e-4, batch_rows: int = 64, max_tokens: int | None = None):
        self.k, self.f = n_classes, n_features
        self.alpha, self.gamma, self.lr, self.l2 = alpha, gamma, lr, l2
        self.batch_rows, self.max_tokens = batch_rows, max_tokens
        self.w = np.zeros((n_features, n_classes))
        self.b = np.zeros(n_classes)
        self.epochs = 0

    def features(self, df: DataFrame, text: str) -> DataFrame:
        return df.withColumn("_ids", token_ids(text, self.f, self.max_tokens))

    def epoch(self, feats: DataFrame, label: str) -> float:
        """Train every partition on its rows once, from the present weights, and take the
        average of the models. Steps get shorter from epoch to epoch. Returns the mean focal
        loss met on the way."""
        sc = feats.sparkSession.sparkContext
        start = sc.broadcast((self.w, self.b))
        self.epochs += 1
        k, f, alpha, gamma, l2, size = self.k, self.f, self.alpha, self.gamma, self.l2, self.batch_rows
        lr = self.lr / self.epochs

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            w, b = (x.copy() for x in start.value)
            adam, loss, n_rows = Adam([w, b], lr), 0.0, 0
            for rows in batches:
                for at in range(0, len(rows), size):
                    part = rows.iloc[at:at + size]
                    r, c, v, n = _design(part["_ids"], f)
                    g, lost = focal_gradient(_softmax(_logits(r, c, v, n, w, b)), part[label].to_numpy().astype(int), alpha, gamma)
                    adam.step([weight_gradient(r, c, v, g, w, l2), g.mean(axis=0)])
                    loss, n_rows = loss + lost, n_rows + n
            if n_rows:
                yield pd.DataFrame({"model": [(n_rows * np.vstack([w, b])).tobytes()], "loss": [loss], "n": [n_rows]})

        def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, loss, n_rows = np.zeros((f + 1) * k), 0.0, 0
            for rows in batches:
                for model in rows["model"]:
                    total += np.frombuffer(model)
                loss, n_rows = loss + rows["loss"].sum(), n_rows + int(rows["n"].sum())
            yield pd.DataFrame({"model": [total.tobytes()], "loss": [loss], "n": [n_rows]})

        schema = "model binary, loss double, n long"
        models = feats.select("_ids", label).mapInPandas(train, schema)
        # Each merging task adds up the models of a few cores; one more adds up theirs.
        for tasks in (sc.defaultParallelism // MODELS_PER_MERGE, 1):
            if tasks:
                models = models.repartition(tasks).mapInPandas(merge, schema)
        merged = models.first()
        start.unpersist()
        if not merged["n"]:
            return 0.0
        total = np.frombuffer(merged["model"]).reshape(f + 1, k) / merged["n"]
        self.w, self.b = total[:-1].copy(), total[-1].copy()
        return merged["loss"] / merged["n"]

    def score(self, feats: DataFrame) -> DataFrame:
        """Add ``logits`` (array of class scores) with an Arrow-batched pandas UDF."""
        spark = feats.sparkSession
        bw = spark.sparkContext.broadcast((self.w, self.b))
        f = self.f

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def logits(ids: pd.Series) -> pd.Series:
            w, b = bw.value
            r, c, v, n = _design(ids, f)
            z = _logits(r, c, v, n, w, b)
            return pd.Series(list(z))

        return feats.withColumn("logits", logits("_ids"))

    def state(self):
        return self.w.copy(), self.b.copy()

    def restore(self, state) -> None:
        self.w, self.b = state[0].copy(), state[1].copy()

    def save(self, spark: SparkSession, path: str) -> None:
        """Weights as a Parquet table (one row per feature with any weight) plus the
        text encoding and loss settings as JSON."""
        nz = np.nonzero(np.any(self.w != 0, axis=1))[0]
        rows = [*zip(nz.tolist(), self.w[nz].tolist()), (-1, self.b.tolist())]
        spark.createDataFrame(rows, "j long, w array<double>").write.mode("overwrite").parquet(f"{path}/weights")
        meta = {"n_classes": self.k, "n_features": self.f, "alpha": self.alpha, "gamma": self.gamma,
                "max_tokens": self.max_tokens, "token_pattern": TOKEN_PATTERN, "hash": "xxhash64"}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FocalSoftmax":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        m = cls(n_classes=meta["n_classes"], n_features=meta["n_features"], alpha=meta["alpha"],
                gamma=meta["gamma"], max_tokens=meta["max_tokens"])
        for row in spark.read.parquet(f"{path}/weights").collect():
            if row["j"] < 0:
                m.b = np.asarray(row["w"])
            else:
                m.w[row["j"]] = row["w"]
        return m


def evaluate(model: FocalSoftmax, feats: DataFrame, label: str) -> dict:
    """Focal loss, accuracy and macro-F1 of the model on labelled rows, in one pass."""
    loss = EV.focal(EV.cross_entropy("logits", "label"), model.gamma, model.alpha)
    scored = model.score(feats.select("_ids", F.col(label).alias("label")))
    rows = scored.select(F.lit("validation").alias("split"), "label", EV.argmax().alias("predicted"), loss.alias("loss"))
    found = EV.summary_metrics(rows, ["split"], loss="loss").first()
    return {f"val_{c}": found[c] if found else None for c in ("loss", "accuracy", "macro_f1")}


def train_with_early_stopping(model: FocalSoftmax, train: DataFrame, val: DataFrame, label: str,
                              metric: str = "val_macro_f1", higher: bool = True, patience: int = 5,
                              max_epochs: int = 8) -> list[dict]:
    """Train epoch by epoch, evaluating on the validation rows after each; stop after
    ``patience`` epochs without strict improvement and restore the best epoch."""
    history, best, best_state, waited = [], None, model.state(), 0
    for epoch in range(1, max_epochs + 1):
        train_loss = model.epoch(train, label)
        row = {"epoch": epoch, "train_loss": train_loss, **evaluate(model, val, label)}
        value = row[metric]
        improved = value is not None and not np.isnan(value) and (
            best is None or (value > best if higher else value < best))
        if improved:
            best, best_state, waited = value, model.state(), 0
        else:
            waited += 1
        row["improved"] = improved
        history.append(row)
        if waited >= patience:
            break
    model.restore(best_state)
    best_epoch = max((h["epoch"] for h in history if h["improved"]), default=None)
    for h in history:
        h["is_best"] = h["epoch"] == best_epoch
    return history
