"""The news ingestion and labelling jobs agree with their reference SQL."""

import pytest

from folders import data_dir
from oracle import assert_same_rows, run_sql

from mercato.plans import news_jobs as J
from mercato.plans import news_sql as Q

CASES = [
    (J.ingest_news_articles, Q.INGEST_NEWS_ARTICLES_SQL, 1e-9),
    (J.combined_article_text, Q.COMBINED_ARTICLE_TEXT_SQL, 1e-9),
    (J.lexicon_hit_counts, Q.LEXICON_HIT_COUNTS_SQL, 1e-9),
    (J.article_polarity, Q.ARTICLE_POLARITY_SQL, 1e-9),
    (J.title_previews, Q.TITLE_PREVIEWS_SQL, 1e-9),
    # Confidence is rounded to 0.001; the two engines may round a midpoint apart.
    (J.label_news_articles, Q.LABEL_NEWS_ARTICLES_SQL, 1.1e-3),
    (J.label_summary, Q.LABEL_SUMMARY_SQL, 1e-6),
    (J.confidence_histogram, Q.CONFIDENCE_HISTOGRAM_SQL, 1e-9),
    (J.high_confidence_articles, Q.HIGH_CONFIDENCE_ARTICLES_SQL, 1.1e-3),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, tol):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_sql(sql, d), rel=1e-9, abs_=tol)
