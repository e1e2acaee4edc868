"""Training-set reports and evaluation jobs agree with their reference SQL."""

import pytest

from folders import data_dir
from oracle import assert_same_rows, run_sql

from mercato.plans import evaluation_jobs as E
from mercato.plans import evaluation_sql as EQ
from mercato.plans import training_jobs as T
from mercato.plans import training_sql as TQ

CASES = [
    (T.clean_text_join, TQ.CLEAN_TEXT_JOIN_SQL),
    (T.sentiment_class_distribution, TQ.SENTIMENT_CLASS_DISTRIBUTION_SQL),
    (T.class_imbalance_ratio, TQ.CLASS_IMBALANCE_RATIO_SQL),
    (T.balanced_class_weights, TQ.BALANCED_CLASS_WEIGHTS_SQL),
    (T.label_codes, TQ.LABEL_CODES_SQL),
    (T.training_text_examples, TQ.TRAINING_TEXT_EXAMPLES_SQL),
    (E.predicted_classes, EQ.PREDICTED_CLASSES_SQL),
    (E.focal_loss_by_run, EQ.FOCAL_LOSS_BY_RUN_SQL),
    (E.confusion_matrix_by_run, EQ.CONFUSION_MATRIX_BY_RUN_SQL),
    (E.classification_report_by_run, EQ.CLASSIFICATION_REPORT_BY_RUN_SQL),
    (E.classification_metrics_by_run, EQ.CLASSIFICATION_METRICS_BY_RUN_SQL),
    (E.best_epoch_by_run, EQ.BEST_EPOCH_BY_RUN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_sql(sql, d), rel=1e-9, abs_=1e-9)
