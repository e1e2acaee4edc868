"""Plan checks: labelling stays in the JVM, filters and columns reach the scan, and
per-series windows are partitioned by the series keys."""

from folders import data_dir

from mercato.functions import text as TX
from mercato.operators import labelling as LB
from mercato.operators import series as S
from mercato.plans import classifier_jobs as C
from mercato.plans import news_jobs as N
from mercato.plans.common import load
from mercato.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_has_no_python_udf(spark):
    d = data_dir("sf0.01")
    lex = LB.PolarityLexicon(tables.read_table(spark, d, "polarity_lexicon"))
    plan = _plan(LB.label_articles(load(spark, d, "news_articles"), lex))
    # Small inputs are spread round-robin over the cores; labelling itself adds no
    # shuffle on any key.
    assert "EvalPython" not in plan and "hashpartitioning" not in plan


def test_family_filter_and_pruning_reach_the_scan(spark):
    d = data_dir("sf0.01")
    df = S.select_group(load(spark, d, "sales_history"), "family", "PANTRY").select("date", "sales")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(family), EqualTo(family,PANTRY)]" in plan
    assert "ReadSchema: struct<date:date,family:string,sales:double>" in plan


def test_series_windows_are_partitioned_by_keys(spark):
    d = data_dir("sf0.01")
    split = S.holdout_split(S.aggregate_series(load(spark, d, "sales_history"), ["family"]), ["family"])
    plan = _plan(split)
    assert "SinglePartition" not in plan
    assert "hashpartitioning(family" in plan


def test_reports_store_labels_without_texts(spark):
    d = data_dir("sf0.01")
    scores = ["stock_sentiment", "confidence_score", "polarity_score"]
    assert N.labelled_articles(spark, d).columns == ["article_id", *scores]
    assert N.labelled_articles(spark, d, "title").columns == ["article_id", "title", *scores]


def test_training_rows_come_from_the_stored_labels(spark):
    plan = _plan(C.labelled_training_rows(spark, data_dir("sf0.01")))
    assert "labelled_articles" in plan and "news_articles" not in plan


def test_only_texts_with_outer_space_are_stripped_by_pattern(spark):
    texts = ["", " ", "a", " a", "a\n", " a b ", "\x1ca\x85", "a  b", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", TX.strip_ws("t").alias("t"))
    assert {r["i"]: r["t"] for r in rows.collect()} == {i: t and t.strip() for i, t in enumerate(texts)}
