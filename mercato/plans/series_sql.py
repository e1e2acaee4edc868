"""Reference SQL (DuckDB dialect) stating what the series jobs return.

Each constant reads views named after the input tables. The tests run these next to
the Spark jobs and compare the rows.
"""

from __future__ import annotations

_DAILY = """
SELECT {k}, date, coalesce(sum(sales), 0.0)::DOUBLE AS sales,
       coalesce(sum(onpromotion), 0)::DOUBLE AS onpromo, count(*) AS n_rows
FROM sales_history GROUP BY {k}, date
"""

DAILY_FAMILY_SERIES_SQL = _DAILY.format(k="family")

WEEKLY_FAMILY_SERIES_SQL = """
SELECT family, CAST(date_trunc('week', date) AS DATE) AS week_start,
       coalesce(sum(sales), 0.0)::DOUBLE AS sales, coalesce(sum(onpromotion), 0)::DOUBLE AS onpromo,
       CAST(count(DISTINCT date) AS INTEGER) AS n_days
FROM sales_history GROUP BY 1, 2
"""

MONTHLY_FAMILY_SERIES_SQL = """
SELECT family, CAST(date_trunc('month', date) AS DATE) AS month_start,
       coalesce(sum(sales), 0.0)::DOUBLE AS sales, coalesce(sum(onpromotion), 0)::DOUBLE AS onpromo,
       CAST(count(DISTINCT date) AS INTEGER) AS n_days
FROM sales_history GROUP BY 1, 2
"""

DAILY_SERIES_GAP_FILLED_SQL = f"""
WITH d AS ({DAILY_FAMILY_SERIES_SQL}),
b AS (SELECT family, min(date) AS lo, max(date) AS hi FROM d GROUP BY family),
c AS (SELECT family, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT c.family, c.date, coalesce(d.sales, 0.0) AS sales, coalesce(d.onpromo, 0.0) AS onpromo,
       d.n_rows IS NULL AS filled
FROM c LEFT JOIN d ON c.family = d.family AND c.date = d.date
"""

ZERO_SALES_DAYS_SQL = f"""
WITH d AS ({DAILY_FAMILY_SERIES_SQL})
SELECT family, count(*) AS n_days, count(*) FILTER (WHERE sales = 0) AS zero_days,
       count(*) FILTER (WHERE sales < 0) AS negative_days, count(*) FILTER (WHERE sales <> 0) AS kept_days
FROM d GROUP BY family
"""

_CLEAN = "SELECT * FROM ({daily}) WHERE sales <> 0"

SERIES_ELIGIBILITY_SQL = f"""
WITH d AS ({_CLEAN.format(daily=DAILY_FAMILY_SERIES_SQL)}),
r AS (SELECT family, date, row_number() OVER (PARTITION BY family ORDER BY date DESC) AS rd,
             count(*) OVER (PARTITION BY family) AS n FROM d)
SELECT family, max(n) AS n_rows, max(n) >= 15 AS eligible,
       CASE WHEN max(n) >= 15 THEN max(n) - 14 END AS train_rows,
       CASE WHEN max(n) >= 15 THEN max(date) FILTER (WHERE rd = 14) END AS holdout_start
FROM r GROUP BY family
"""


def _split(keys: str) -> str:
    part = keys
    return f"""
SELECT *, CASE WHEN idx > n - 14 THEN 'holdout' ELSE 'train' END AS role,
       CAST(CASE WHEN idx > n - 14 THEN idx - (n - 14) ELSE idx END AS INTEGER) AS step
FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY date) AS idx,
             count(*) OVER (PARTITION BY {part}) AS n
      FROM ({_CLEAN.format(daily=_DAILY.format(k=keys))}))
WHERE n >= 15
"""


HOLDOUT_SPLIT_ROWS_SQL = f"""
SELECT family, date, sales, onpromo, role, step FROM ({_split("family")})
"""

SERIES_SCALERS_SQL = f"""
WITH s AS ({_split("family")}),
t AS (SELECT * FROM s WHERE role = 'train'
      AND family NOT IN (SELECT family FROM s WHERE role = 'train' AND sales <= -1)),
l AS (SELECT family, ln(1 + sales) AS y, onpromo AS x FROM t)
SELECT family, avg(y) AS y_mean,
       CASE WHEN stddev_pop(y) = 0 THEN 1.0 ELSE stddev_pop(y) END AS y_scale,
       avg(x) AS x_mean, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS x_scale
FROM l GROUP BY family
"""

SCALED_TRAINING_SERIES_SQL = f"""
WITH s AS ({_split("family")}), sc AS ({SERIES_SCALERS_SQL})
SELECT s.family, s.date, s.role,
       (CASE WHEN s.sales > -1 THEN ln(1 + s.sales) END - sc.y_mean) / sc.y_scale AS y_scaled,
       (s.onpromo - sc.x_mean) / sc.x_scale AS x_scaled
FROM s JOIN sc ON s.family = sc.family
"""

FUTURE_PROMOTION_STEPS_SQL = """
SELECT family, date, coalesce(sum(onpromotion), 0)::DOUBLE AS onpromo, count(*) AS n_stores,
       CAST(row_number() OVER (PARTITION BY family ORDER BY date) AS INTEGER) AS step,
       CAST(count(*) OVER (PARTITION BY family) AS INTEGER) AS horizon
FROM sales_future GROUP BY family, date
"""

FAMILY_FILE_NAMES_SQL = """
SELECT family, translate(family, ' /\\', '___') AS file_name,
       replace(translate(upper(family), ' /', '__'), ',', '') AS early_name
FROM (SELECT DISTINCT family FROM sales_history)
"""

FAMILY_INVENTORY_SQL = """
WITH h AS (SELECT family, count(*) AS n_rows, count(DISTINCT date) AS n_days,
                  count(DISTINCT store_nbr) AS n_stores, min(date) AS first_date, max(date) AS last_date
           FROM sales_history GROUP BY family)
SELECT h.*, family IN (SELECT family FROM sales_future) AS in_future,
       (SELECT count(*) FROM sales_history) AS history_rows,
       (SELECT count(*) FROM sales_future) AS future_rows,
       (SELECT count(*) FROM h) AS n_families
FROM h
"""

INGEST_SALES_TABLES_SQL = "SELECT id, date, store_nbr, family, sales, onpromotion FROM sales_history"

FAMILY_HISTORY_SQL = "SELECT * FROM sales_history WHERE family = 'PANTRY'"


def _fixed_model(keys: list[str]) -> str:
    k = ", ".join(keys)
    tb = " AND ".join(f"t.{c} = b.{c}" for c in keys)
    return f"""
r AS ({_split(k)}),
ok AS (SELECT {k} FROM r GROUP BY {k} HAVING min(sales) > -1),
t AS (SELECT r.*, ln(1 + r.sales) AS y FROM r JOIN ok USING ({k}) WHERE role = 'train'),
dd AS (SELECT {k}, y - lag(y, 7) OVER w AS dy, onpromo - lag(onpromo, 7) OVER w AS dx
       FROM t WINDOW w AS (PARTITION BY {k} ORDER BY idx)),
b AS (SELECT {k}, CASE WHEN coalesce(sum(dx * dx), 0) = 0 THEN 0.0 ELSE sum(dx * dy) / sum(dx * dx) END AS beta,
             count(*) AS nt
      FROM dd GROUP BY {k}),
anchor AS (SELECT t.*, b.beta, b.nt FROM t JOIN b ON {tb} WHERE t.idx > b.nt - 7)
"""


def _holdout_accuracy(keys: list[str]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"h.{c} = a.{c}" for c in keys)
    return f"""
WITH {_fixed_model(keys)},
h AS (SELECT r.* FROM r JOIN ok USING ({k}) WHERE role = 'holdout'),
f AS (SELECT {", ".join("h." + c for c in keys)}, h.sales AS a, a.nt, a.beta,
             exp(a.y + a.beta * (h.onpromo - a.onpromo)) - 1 AS p
      FROM h JOIN anchor a ON {on} AND a.idx = a.nt - 6 + ((h.step - 1) % 7)),
g AS (SELECT *, avg(a) OVER (PARTITION BY {k}) AS ma FROM f)
SELECT {k}, CAST(any_value(nt) AS INTEGER) AS train_rows, any_value(beta) AS beta,
       sqrt(avg((a - p) ^ 2)) AS rmse, avg(abs(a - p)) AS mae,
       CASE WHEN sum((a - ma) ^ 2) = 0 THEN CASE WHEN sum((a - p) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((a - p) ^ 2) / sum((a - ma) ^ 2) END AS r2,
       100 * avg(CASE WHEN a <> 0 THEN abs(a - p) / abs(a) END) AS mape
FROM g GROUP BY {k}
"""


def _future_forecast(keys: list[str]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"fx.{c} = a.{c}" for c in keys)
    using = ", ".join(keys + ["date"])
    return f"""
WITH {_fixed_model(keys)},
fx AS (SELECT {k}, date, coalesce(sum(onpromotion), 0)::DOUBLE AS x,
              row_number() OVER (PARTITION BY {k} ORDER BY date) AS i
       FROM sales_future GROUP BY {k}, date),
fc AS (SELECT {", ".join("fx." + c for c in keys)}, fx.date,
              exp(a.y + a.beta * (fx.x - a.onpromo)) - 1 AS predicted_sales
       FROM fx JOIN anchor a ON {on} AND a.idx = a.nt - 6 + ((fx.i - 1) % 7))
SELECT s.id, s.date, s.store_nbr, s.family, fc.predicted_sales
FROM (SELECT * FROM sales_future SEMI JOIN b USING ({k})) s LEFT JOIN fc USING ({using})
"""


HOLDOUT_ACCURACY_FIXED_ORDER_SQL = _holdout_accuracy(["family"])
STORE_FAMILY_HOLDOUT_ACCURACY_SQL = (
    "SELECT store_nbr, family, train_rows, beta, rmse, mae, r2, mape FROM ("
    + _holdout_accuracy(["store_nbr", "family"])
    + ")"
)
FUTURE_FORECAST_FIXED_ORDER_SQL = _future_forecast(["family"])
STORE_FAMILY_FUTURE_FORECAST_SQL = _future_forecast(["store_nbr", "family"])

RELATIVE_RMSE_FIXED_ORDER_SQL = f"""
WITH acc AS ({HOLDOUT_ACCURACY_FIXED_ORDER_SQL}),
m AS (SELECT family, avg(sales) AS mean_sales FROM ({_CLEAN.format(daily=DAILY_FAMILY_SERIES_SQL)}) GROUP BY family)
SELECT acc.family, acc.rmse, m.mean_sales,
       CASE WHEN m.mean_sales = 0 THEN NULL ELSE 100 * acc.rmse / m.mean_sales END AS relative_rmse
FROM acc JOIN m ON acc.family = m.family
"""

RANK_FAMILIES_BY_RMSE_SQL = f"""
SELECT family, rmse, CAST(row_number() OVER (ORDER BY rmse, family) AS INTEGER) AS rank
FROM ({HOLDOUT_ACCURACY_FIXED_ORDER_SQL})
"""

RECENT_HISTORY_WITH_FORECAST_SQL = f"""
WITH fc AS (SELECT DISTINCT family, date, predicted_sales FROM ({FUTURE_FORECAST_FIXED_ORDER_SQL})),
fam AS (SELECT DISTINCT family FROM fc),
h AS ({DAILY_FAMILY_SERIES_SQL})
SELECT h.family, h.date, 'history' AS kind, h.sales AS value FROM h
WHERE h.date >= DATE '2023-04-01' AND h.family IN (SELECT family FROM fam)
UNION ALL
SELECT family, date, 'forecast' AS kind, predicted_sales AS value FROM fc
"""
