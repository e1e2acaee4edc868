"""Fetched news without ids: one cleaned row per article, checked against plain Python."""

import datetime as dt

import regex

from folders import data_dir

from mercato.plans import news_jobs as N
from mercato.sources import tables


def _published(text):
    m = regex.fullmatch(r"(?:(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)|(?P<d>\d\d)/(?P<m>\d\d)/(?P<y>\d{4}))[T ](?P<time>\d\d:\d\d)"
                        r"(?P<seconds>:\d\d)?(?P<zone>Z|[+-]\d\d:\d\d)?", text or "", regex.ASCII)
    if not m:
        return None
    try:
        time = f"{m['time']}{m['seconds'] or ':00'}{m['zone'] or 'Z'}"
        return dt.datetime.fromisoformat(f"{m['y']}-{m['m']}-{m['d']}T{time}").astimezone(dt.timezone.utc)
    except ValueError:
        return None


def _clean(text, most=None):
    return None if text is None else " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())[:most])


def test_publication_times(spark):
    cases = {"2023-03-14T09:21:07Z": "09:21:07", "2023-03-14 09:21": "09:21:00", "14/03/2023 09:21": "09:21:00",
             "2023-03-14 09:21:07+02:00": "07:21:07", "14/03/2023T09:21:07-01:30": "10:51:07"}
    odd = ["unknown", None, "", "2023-02-30T09:21:07Z", "2023-03-14", " 2023-03-14T09:21:07Z", "2023-03-14T09:21:07Z\n",
           "2023-03-14T25:00:00Z", "31/04/2023 10:00", "2023-03-14T09:21:07.5Z", "03/14/2023 09:21"]
    rows = spark.createDataFrame([(t,) for t in [*cases, *odd]], "t string")
    got = {r[0]: r[1] for r in rows.select("t", N.TX.published_at("t").cast("string")).collect()}
    assert got == {t: f"2023-03-14 {v}" for t, v in cases.items()} | dict.fromkeys(odd)


def test_one_clean_row_per_article(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/news_articles.parquet").drop("article_id")
    versions = {}
    for r in raw.collect():
        versions.setdefault(r["url"], []).append(r)
    got = {r["url"]: r for r in N.prepare_fetched_news(spark, data_dir("odd")).collect()}
    assert set(got) == set(versions) and len({r["news_id"] for r in got.values()}) == len(got)
    texts = ("title", "description", "content")
    for url, rows in versions.items():
        key = lambda r: [(v is not None, v) if v is not None else (False,) for v in (_published(r["publishedAt"]), *(r[t] for t in texts))]
        best = max(rows, key=key)
        row = got[url]
        assert row["n_fetched"] == len(rows)
        assert [row[f"{t}_clean"] for t in texts] == [_clean(best["title"]), _clean(best["description"]), _clean(best["content"], 200)]
        want = _published(best["publishedAt"])
        assert (row["published"] is None) == (want is None)


def test_files_without_ids_or_some_columns_are_read(spark):
    raw = spark.createDataFrame([("T", "http://x.example/")], "title string, url string")
    assert tables.conform_news(raw).collect() == [(None, "T", None, None, None, "http://x.example/")]
