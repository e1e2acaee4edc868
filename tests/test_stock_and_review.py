"""Stock planning, daily sentiment and label review agree with their reference SQL and laws."""

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from oracle import assert_same_rows, run_sql

from mercato.plans import evaluation_jobs as E
from mercato.plans import evaluation_sql as EQ
from mercato.plans import news_jobs as N
from mercato.plans import news_sql as NQ
from mercato.plans import stock_jobs as K
from mercato.plans import stock_sql as KQ
from mercato.plans import training_jobs as T
from mercato.plans import training_sql as TQ

CASES = [
    (K.clean_sales_history, KQ.CLEAN_SALES_HISTORY_SQL),
    (N.daily_news_sentiment, NQ.DAILY_NEWS_SENTIMENT_SQL),
    (N.daily_news_digest, NQ.DAILY_NEWS_DIGEST_SQL),
    (T.mine_sentiment_terms, TQ.MINE_SENTIMENT_TERMS_SQL),
    (N.label_agreement, NQ.LABEL_AGREEMENT_SQL),
    (E.doubtful_labels, EQ.DOUBTFUL_LABELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_sql(sql, d), rel=1e-9, abs_=1e-9)


def test_demand_adds_up_to_the_family_forecast(spark):
    d = data_dir("sf0.01")
    plan = K.store_demand_plan(spark, d).groupBy("family").agg(F.sum("share").alias("share"), F.sum("demand").alias("demand"))
    days = K.future_forecast_refitted(spark, d).groupBy("family", "date").agg(F.max("predicted_sales").alias("day"))
    both = plan.join(days.groupBy("family").agg(F.sum("day").alias("total")), "family").collect()
    assert len(both) > 10
    for r in both:
        assert r["share"] == pytest.approx(1)
        assert r["demand"] == pytest.approx(r["total"])
