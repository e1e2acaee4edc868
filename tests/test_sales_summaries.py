"""Stock planning against reference SQL, quantiles within their error, and live totals that
equal the batch result in any order of arrival."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from folders import data_dir
from oracle import assert_same_rows, run_sql

from mercato.operators import summaries as SU
from mercato.plans import stock_jobs as K
from mercato.plans import stock_sql as KQ
from mercato.streaming import sales_stream as ST


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(K.reorder_levels, KQ.REORDER_LEVELS_SQL), (K.suspected_stock_outs, KQ.SUSPECTED_STOCK_OUTS_SQL)],
                         ids=["reorder_levels", "suspected_stock_outs"])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_sql(sql, d), rel=1e-9, abs_=1e-9)


def _check(values, r):
    values = np.sort(values)
    assert r["n_values"] == len(values) and r["p50"] <= r["p90"] <= r["p95"]
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p95", 0.95)):
        assert np.searchsorted(values, r[name]) / len(values) <= q + 0.01
        assert np.searchsorted(values, r[name], "right") / len(values) >= q - 0.01


def test_quarterly_quantiles(spark):
    d = data_dir("sf0.01")
    quarters = K.sales_quantiles_by_quarter(spark, d).collect()
    rows = K.clean_sales_history(spark, d).groupBy("family", F.trunc("date", "quarter").alias("q")).agg(F.collect_list("sales").alias("v"))
    values = {(r["family"], r["q"]): r["v"] for r in rows.collect()}
    assert len(quarters) == len(values)
    for r in quarters:
        _check(values[r["family"], r["quarter_start"]], r)


def test_quantiles_of_many_merged_summaries(spark):
    rows = spark.range(300_000).select((F.col("id") % 90).alias("day"), F.round(F.exp(4 * F.rand(3)), 1).alias("v")).cache()
    days = SU.summarise(rows, ["day"], "v")
    for span in (90, 7):
        part = SU.quantiles(days.filter(F.col("day") < span), [], {"p50": 0.5, "p90": 0.9, "p95": 0.95}).first()
        _check([r["v"] for r in rows.filter(F.col("day") < span).collect()], part)


def test_live_totals_in_any_order_of_arrival(spark):
    """The same reports in two orders and cuts, with a stop between and repeated deliveries."""
    reports = spark.read.parquet(f"{data_dir('odd')}/sales_history.parquet").filter("date < '2019-03-01'").cache()
    results = []
    for seed, cuts in ((1, 3), (2, 5)):
        folder = tempfile.mkdtemp(prefix="run-")
        table, checkpoint = f"{folder}/totals", f"{folder}/progress"
        parts = reports.randomSplit([1.0] * cuts, seed)
        for i, part in enumerate(parts):
            part.coalesce(1).write.mode("append").parquet(f"{folder}/sales_history.parquet")
            if i == 1:
                ST.live_family_totals(spark, folder, table, checkpoint, files_at_once=1)
        parts[0].coalesce(1).write.mode("append").parquet(f"{folder}/sales_history.parquet")
        results.append(ST.live_family_totals(spark, folder, table, checkpoint, files_at_once=2).toPandas())
    clean = K.clean_sales_history(spark, folder)
    want = clean.groupBy("family", "date").agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("onpromotion"), F.lit(0)).cast("double").alias("onpromo"),
        F.count(F.lit(1)).alias("n_stores"))
    for got in results:
        assert_same_rows(want, got, key=["family", "date"], rel=1e-9, abs_=1e-9)
