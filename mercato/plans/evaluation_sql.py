"""Reference SQL (DuckDB dialect) for the evaluation jobs over ``article_scores`` and
``epoch_metrics``."""

from __future__ import annotations

_USABLE = ("logits IS NOT NULL AND len(logits) = 3 "
           "AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) = 0")
_ARGMAX = ("CASE WHEN logits[1] >= logits[2] AND logits[1] >= logits[3] THEN 0 "
           "WHEN logits[2] >= logits[3] THEN 1 ELSE 2 END")

PREDICTED_CLASSES_SQL = f"""
SELECT score_id, run_id, article_id, split, label,
       CAST(CASE WHEN {_USABLE} THEN {_ARGMAX} END AS INTEGER) AS predicted
FROM article_scores
"""

_PREDS = f"SELECT run_id, split, label, {_ARGMAX} AS predicted FROM article_scores WHERE {_USABLE}"

FOCAL_LOSS_BY_RUN_SQL = f"""
WITH u AS (SELECT run_id, split,
                  ln(exp(logits[1]) + exp(logits[2]) + exp(logits[3])) - logits[label + 1] AS ce
           FROM article_scores WHERE {_USABLE})
SELECT run_id, split, count(*) AS n_rows, avg(pow(1 - exp(-ce), 2) * ce) AS focal_loss, avg(ce) AS cross_entropy
FROM u GROUP BY run_id, split
"""

CONFUSION_MATRIX_BY_RUN_SQL = f"""
WITH u AS ({_PREDS}),
g AS (SELECT DISTINCT run_id, split FROM u),
cells AS (SELECT g.run_id, g.split, l.range AS label, p.range AS predicted FROM g, range(3) l, range(3) p)
SELECT c.run_id, c.split, CAST(c.label AS INTEGER) AS label, CAST(c.predicted AS INTEGER) AS predicted,
       count(u.run_id) AS n_rows
FROM cells c LEFT JOIN u ON u.run_id = c.run_id AND u.split = c.split AND u.label = c.label AND u.predicted = c.predicted
GROUP BY 1, 2, 3, 4
"""

_PER_CLASS = f"""
WITH u AS ({_PREDS}),
g AS (SELECT run_id, split, count(*) AS n FROM u GROUP BY 1, 2),
c AS (SELECT g.run_id, g.split, g.n, k.range AS cls,
             (SELECT count(*) FROM u WHERE u.run_id = g.run_id AND u.split = g.split AND label = k.range AND predicted = k.range) AS tp,
             (SELECT count(*) FROM u WHERE u.run_id = g.run_id AND u.split = g.split AND predicted = k.range) AS pp,
             (SELECT count(*) FROM u WHERE u.run_id = g.run_id AND u.split = g.split AND label = k.range) AS sup
      FROM g, range(3) k),
m AS (SELECT *, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS p, CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS r FROM c),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m)
"""

CLASSIFICATION_REPORT_BY_RUN_SQL = _PER_CLASS + """
SELECT run_id, split, ['negative', 'neutral', 'positive'][cls + 1] AS class, p AS precision, r AS recall, f1,
       sup AS support FROM f
UNION ALL
SELECT run_id, split, 'macro avg', avg(p), avg(r), avg(f1), any_value(n) FROM f GROUP BY run_id, split
UNION ALL
SELECT run_id, split, 'weighted avg', sum(p * sup) / any_value(n), sum(r * sup) / any_value(n),
       sum(f1 * sup) / any_value(n), any_value(n) FROM f GROUP BY run_id, split
"""

CLASSIFICATION_METRICS_BY_RUN_SQL = _PER_CLASS + """,
acc AS (SELECT run_id, split, count(*) FILTER (WHERE label = predicted) * 1.0 / count(*) AS accuracy FROM u GROUP BY 1, 2)
SELECT f.run_id, f.split, any_value(f.n) AS n_rows, any_value(acc.accuracy) AS accuracy,
       avg(f1) FILTER (WHERE sup + pp > 0) AS macro_f1, sum(f1 * sup) / any_value(f.n) AS weighted_f1
FROM f JOIN acc ON f.run_id = acc.run_id AND f.split = acc.split
GROUP BY f.run_id, f.split
"""

BEST_EPOCH_BY_RUN_SQL = """
WITH d AS (SELECT * FROM epoch_metrics
           QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1),
v AS (SELECT run_id, config, epoch,
             CASE config WHEN 'weighted_ce' THEN val_loss WHEN 'focal_tf' THEN val_accuracy ELSE val_macro_f1 END AS raw,
             CASE config WHEN 'weighted_ce' THEN 2 WHEN 'focal_tf' THEN 3 ELSE 5 END AS patience
      FROM d),
w AS (SELECT *, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS value FROM v),
s AS (SELECT *, CASE WHEN config = 'weighted_ce' THEN -value ELSE value END AS score,
             row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k FROM w),
p AS (SELECT *, max(score) OVER (PARTITION BY run_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM s),
i AS (SELECT *, score IS NOT NULL AND (prev IS NULL OR score > prev) AS improves FROM p),
l AS (SELECT *, coalesce(max(CASE WHEN improves THEN k END) OVER (PARTITION BY run_id ORDER BY k
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_imp FROM i),
r AS (SELECT run_id, any_value(config) AS config, CAST(count(*) AS INTEGER) AS n_epochs, max(epoch) AS last_epoch,
             coalesce(min(k) FILTER (WHERE k - last_imp >= patience), max(k)) AS stop_k
      FROM l GROUP BY run_id),
b AS (SELECT l.run_id, arg_max(l.epoch, l.k) AS best_epoch, arg_max(l.value, l.k) AS best_value
      FROM l JOIN r ON l.run_id = r.run_id WHERE l.improves AND l.k <= r.stop_k GROUP BY l.run_id)
SELECT r.run_id, r.config, r.n_epochs, CAST(se.epoch AS INTEGER) AS stopped_epoch, CAST(b.best_epoch AS INTEGER) AS best_epoch,
       b.best_value, se.epoch < r.last_epoch AS early_stopped
FROM r JOIN l se ON se.run_id = r.run_id AND se.k = r.stop_k
LEFT JOIN b ON b.run_id = r.run_id
"""

DOUBTFUL_LABELS_SQL = """
WITH u AS (SELECT article_id, label, logits AS l, list_max(logits) AS m FROM article_scores
           WHERE len(logits) = 3 AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) = 0),
e AS (SELECT article_id, label, exp(l[1] - m) AS a, exp(l[2] - m) AS b, exp(l[3] - m) AS c FROM u),
g AS (SELECT article_id, label, [avg(a / (a + b + c)), avg(b / (a + b + c)), avg(c / (a + b + c))] AS p, count(*) AS n_scores
      FROM e GROUP BY 1, 2)
SELECT g.article_id, g.label, CAST(list_position(p, list_max(p)) - 1 AS INTEGER) AS suggested, p[label + 1] AS label_prob,
       list_max(p) AS suggested_prob, n_scores, n.title
FROM g LEFT JOIN news_articles n ON g.article_id = n.article_id
WHERE list_max(p) > p[label + 1]
"""
