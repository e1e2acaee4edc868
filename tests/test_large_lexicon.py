"""Counting the terms of a large lexicon gives what a search for each term gives."""

import random

from pyspark.sql import functions as F

from folders import data_dir

from mercato.functions import text as TX
from mercato.operators import labelling as LB
from mercato.plans import news_jobs as N


def test_ten_thousand_terms(spark):
    draw = random.Random(7)
    letters = "abcdé ü😀"  # a small alphabet, so that terms occur by chance
    terms = list({"".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(12_000)})[:10_000]
    texts = ["", None, "a", terms[0], "x" * 127 + terms[1], "x" * 125 + terms[2] + terms[2]]
    texts += ["".join(draw.choices(letters, k=n)) for n in (5, 127, 128, 129, 300, 2_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    hits = LB.lexicon_hits(F.col("text"), {"found": terms + terms[:5]})["found"]
    got = {r["i"]: r["hits"] for r in rows.select("i", hits.alias("hits")).collect()}
    assert got == {i: sum(t in (text or "") for t in terms) for i, text in enumerate(texts)}
    assert max(got.values()) > 100


def test_both_ways_agree_on_articles(spark, monkeypatch):
    news = N.load(spark, data_dir("sf0.01"), "news_articles").select("article_id", F.lower(TX.combine_text()).alias("text"))

    def count():
        hits = LB.lexicon_hits(F.col("text"))
        return news.select("article_id", *[c.alias(kind) for kind, c in hits.items()]).collect()

    searched = count()
    monkeypatch.setattr(LB, "FEW_TERMS", 0)
    assert sorted(count()) == sorted(searched)
