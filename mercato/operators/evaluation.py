"""Classifier evaluation as aggregates: predicted classes from logits, focal loss,
confusion matrices, per-class reports, summary metrics and early-stopping rules.

All of it is column expressions and ``groupBy`` over (run, split); per-class numbers
come from conditional counts in one pass, so any number of runs is scored together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_CLASSES = 3
CLASS_NAMES = ["negative", "neutral", "positive"]


def usable(logits: str = "logits", k: int = N_CLASSES) -> Column:
    """Logits that are present, of length ``k`` and hold no null or NaN."""
    c = F.col(logits)
    return c.isNotNull() & (F.size(c) == k) & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x))


def argmax(logits: str = "logits") -> Column:
    """0-based index of the largest score, the first on ties."""
    c = F.col(logits)
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")


def predicted(logits: str = "logits") -> Column:
    return F.when(usable(logits), argmax(logits))


def cross_entropy(logits: str, label: str) -> Column:
    """``-ln p`` of the true class by log-sum-exp, shifted by the largest score so it
    never overflows."""
    c = F.col(logits)
    mx = F.array_max(c)
    lse = mx + F.log(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + F.exp(x - mx)))
    return lse - F.element_at(c, (F.col(label) + 1).cast("int"))


def focal(ce: Column, gamma: float = 2.0, alpha: float = 1.0) -> Column:
    """``alpha (1 - p)^gamma * CE`` with ``p = exp(-CE)``."""
    return F.lit(alpha) * F.pow(1 - F.exp(-ce), F.lit(gamma)) * ce


def focal_loss_table(scores: DataFrame, keys=("run_id", "split"), logits: str = "logits", label: str = "label",
                     gamma: float = 2.0, alpha: float = 1.0) -> DataFrame:
    ok = scores.filter(usable(logits)).withColumn("_ce", cross_entropy(logits, label))
    return ok.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(focal(F.col("_ce"), gamma, alpha)).alias("focal_loss"),
        F.avg("_ce").alias("cross_entropy"),
    )


def _cells() -> Column:
    return F.explode(F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted"))
                               for a in range(N_CLASSES) for b in range(N_CLASSES)]))


def confusion(preds: DataFrame, keys=("run_id", "split"), label: str = "label", pred: str = "predicted") -> DataFrame:
    """Counts per true and predicted class, all cells present for every group that
    has at least one row."""
    keys = list(keys)
    counts = preds.groupBy(*keys, F.col(label).alias("label"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    groups = preds.select(*keys).distinct()
    grid = groups.select(*keys, _cells().alias("c")).select(*keys, "c.label", "c.predicted")
    out = grid.join(counts, [*keys, "label", "predicted"], "left")
    return out.select(*keys, F.col("label").cast("int"), F.col("predicted").cast("int"),
                      F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def _per_class(preds: DataFrame, keys, label: str, pred: str, more=()) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n"), *more]
    for c in range(N_CLASSES):
        aggs += [
            F.count_if((F.col(label) == c) & (F.col(pred) == c)).alias(f"tp{c}"),
            F.count_if(F.col(pred) == c).alias(f"pp{c}"),
            F.count_if(F.col(label) == c).alias(f"sup{c}"),
        ]
    aggs.append(F.count_if(F.col(label) == F.col(pred)).alias("correct"))
    return preds.groupBy(*keys).agg(*aggs)


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def _prf(c: int):
    p = _ratio(F.col(f"tp{c}").cast("double"), F.col(f"pp{c}").cast("double"))
    r = _ratio(F.col(f"tp{c}").cast("double"), F.col(f"sup{c}").cast("double"))
    f = _ratio(2 * p * r, p + r)
    return p, r, f


def report(preds: DataFrame, keys=("run_id", "split"), label: str = "label", pred: str = "predicted",
           names=CLASS_NAMES) -> DataFrame:
    """Precision, recall, F1 and support per class (0/0 is 0), plus macro and
    support-weighted averages, one row each."""
    keys = list(keys)
    pc = _per_class(preds, keys, label, pred)
    rows = []
    ps, rs, fs = [], [], []
    for c in range(N_CLASSES):
        p, r, f = _prf(c)
        ps.append(p), rs.append(r), fs.append(f)
        rows.append(F.struct(F.lit(names[c]).alias("class"), p.alias("precision"), r.alias("recall"),
                             f.alias("f1"), F.col(f"sup{c}").alias("support")))
    k = float(N_CLASSES)
    rows.append(F.struct(F.lit("macro avg").alias("class"), (sum(ps) / k).alias("precision"),
                         (sum(rs) / k).alias("recall"), (sum(fs) / k).alias("f1"), F.col("n").alias("support")))

    def weighted(ms):
        total = sum(m * F.col(f"sup{c}") for c, m in enumerate(ms))
        return _ratio(total, F.col("n").cast("double"))

    rows.append(F.struct(F.lit("weighted avg").alias("class"), weighted(ps).alias("precision"),
                         weighted(rs).alias("recall"), weighted(fs).alias("f1"), F.col("n").alias("support")))
    return pc.select(*keys, F.explode(F.array(*rows)).alias("r")).select(
        *keys, "r.class", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support")
    )


def summary_metrics(preds: DataFrame, keys=("run_id", "split"), label: str = "label", pred: str = "predicted",
                    loss: str | None = None) -> DataFrame:
    """Accuracy, macro-F1 over the classes seen in either column, and F1 weighted by
    true-class support; the mean of the ``loss`` column too, if one is named."""
    keys = list(keys)
    pc = _per_class(preds, keys, label, pred, [F.avg(loss).alias("loss")] if loss else [])
    seen = [((F.col(f"sup{c}") + F.col(f"pp{c}")) > 0).cast("double") for c in range(N_CLASSES)]
    fs = [_prf(c)[2] for c in range(N_CLASSES)]
    macro = _ratio(sum(f * s for f, s in zip(fs, seen)), sum(seen))
    weighted = _ratio(sum(f * F.col(f"sup{c}") for c, f in enumerate(fs)), F.col("n").cast("double"))
    return pc.select(*keys, F.col("n").alias("n_rows"), (F.col("correct") / F.col("n")).alias("accuracy"),
                     macro.alias("macro_f1"), weighted.alias("weighted_f1"), *(["loss"] if loss else []))


# Early-stopping rule per training configuration: watched metric, whether higher is
# better, and patience in epochs.
STOPPING_RULES = {
    "weighted_ce": ("val_loss", False, 2),
    "focal_tf": ("val_accuracy", True, 3),
    "focal_torch": ("val_macro_f1", True, 5),
}


def latest_epochs(log: DataFrame, run: str = "run_id") -> DataFrame:
    """One row per run and epoch: the one logged last."""
    w = Window.partitionBy(run, "epoch").orderBy(F.desc("logged_at"))
    return log.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k")


def early_stopping(epochs: DataFrame, run: str = "run_id", rules=STOPPING_RULES) -> DataFrame:
    """Apply each configuration's rule: an epoch improves when its watched value is
    strictly better than the best so far (null and NaN never improve); the run stops
    at the first epoch ending ``patience`` epochs without improvement.

    Runs are short (one row per epoch), so windows partitioned by run are cheap."""
    value = F.lit(None).cast("double")
    score = F.lit(None).cast("double")
    patience = F.lit(None).cast("int")
    for cfg, (metric, higher, pat) in rules.items():
        m = F.col(metric)
        clean = F.when(~F.isnan(m), m)
        value = F.when(F.col("config") == cfg, clean).otherwise(value)
        score = F.when(F.col("config") == cfg, clean if higher else -clean).otherwise(score)
        patience = F.when(F.col("config") == cfg, F.lit(pat)).otherwise(patience)
    order = Window.partitionBy(run).orderBy("epoch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    e = epochs.select(run, "config", "epoch", value.alias("value"), score.alias("score"), patience.alias("patience"))
    e = e.withColumn("k", F.row_number().over(order))
    e = e.withColumn("prev_best", F.max("score").over(before))
    e = e.withColumn("improves", F.col("score").isNotNull() & (F.col("prev_best").isNull() | (F.col("score") > F.col("prev_best"))))
    e = e.withColumn("last_imp", F.coalesce(F.max(F.when(F.col("improves"), F.col("k"))).over(upto), F.lit(0)))
    e = e.withColumn("stops", (F.col("k") - F.col("last_imp")) >= F.col("patience"))
    per_run = e.groupBy(run).agg(
        F.first("config").alias("config"),
        F.count(F.lit(1)).cast("int").alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        F.min(F.when(F.col("stops"), F.col("k"))).alias("stop_k"),
        F.max("k").alias("max_k"),
    )
    per_run = per_run.withColumn("stop_k", F.coalesce("stop_k", "max_k"))
    best = e.join(per_run.select(run, "stop_k"), run).filter(F.col("improves") & (F.col("k") <= F.col("stop_k")))
    best = best.groupBy(run).agg(F.max_by(F.struct("epoch", "value"), "k").alias("b"))
    stop_epoch = e.join(per_run.select(run, "stop_k"), run).filter(F.col("k") == F.col("stop_k")).select(
        run, F.col("epoch").alias("stopped_epoch")
    )
    out = per_run.join(stop_epoch, run).join(best, run, "left")
    return out.select(
        run, "config", "n_epochs", F.col("stopped_epoch").cast("int"),
        F.col("b.epoch").cast("int").alias("best_epoch"), F.col("b.value").alias("best_value"),
        (F.col("stopped_epoch") < F.col("last_epoch")).alias("early_stopped"),
    )
