"""Reference SQL for the stock planning jobs."""

CLEAN_SALES_HISTORY_SQL = r"""
WITH r AS (SELECT DISTINCT id, date, store_nbr, upper(regexp_replace(family, '^\s+|\s+$', '', 'g')) AS family, sales, onpromotion
           FROM sales_history),
v AS (SELECT *, CAST(count(*) OVER (PARTITION BY store_nbr, family, date) AS INTEGER) AS n_versions FROM r)
SELECT id, date, store_nbr, family, sales, onpromotion, n_versions FROM v WHERE sales IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_nbr, family, date ORDER BY id DESC) = 1
"""

REORDER_LEVELS_SQL = f"""
WITH c AS ({CLEAN_SALES_HISTORY_SQL}), e AS (SELECT max(date) AS last FROM c),
s AS (SELECT store_nbr, family, greatest(min(date), max(e.last) - 363) AS first, max(e.last) AS last
      FROM c, e GROUP BY store_nbr, family HAVING min(date) <= max(e.last) - 6),
w AS (SELECT s.store_nbr, s.family, s.first + CAST(i.i AS INTEGER) AS start
      FROM s, range(0, 364) i(i) WHERE s.first + CAST(i.i AS INTEGER) <= s.last - 6),
t AS (SELECT w.store_nbr, w.family, w.start, coalesce(sum(c.sales), 0) AS total
      FROM w LEFT JOIN c ON c.store_nbr = w.store_nbr AND c.family = w.family AND c.date BETWEEN w.start AND w.start + 6
      GROUP BY w.store_nbr, w.family, w.start),
l AS (SELECT store_nbr, family, list(total ORDER BY total) AS totals FROM t GROUP BY store_nbr, family)
SELECT store_nbr, family, CAST(len(totals) AS INTEGER) AS n_weeks, list_avg(totals) AS mean_demand,
       totals[(19 * len(totals) + 19) // 20] AS reorder_level,
       totals[(19 * len(totals) + 19) // 20] - list_avg(totals) AS safety_stock
FROM l
"""

SUSPECTED_STOCK_OUTS_SQL = f"""
WITH c AS ({CLEAN_SALES_HISTORY_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) AS i FROM c WHERE sales > 0),
z AS (SELECT c.store_nbr, c.family, c.date, max(p.i) AS i FROM c JOIN p ON p.store_nbr = c.store_nbr AND p.family = c.family AND p.date < c.date
      WHERE c.sales = 0 AND EXISTS (SELECT 1 FROM c o WHERE o.store_nbr = c.store_nbr AND o.date = c.date AND o.sales > 0)
      GROUP BY c.store_nbr, c.family, c.date),
s AS (SELECT z.store_nbr, z.family, z.date, avg(p.sales) AS expected
      FROM z JOIN p ON p.store_nbr = z.store_nbr AND p.family = z.family AND p.i BETWEEN z.i - 7 AND z.i
      WHERE z.i >= 8 GROUP BY z.store_nbr, z.family, z.date HAVING avg(p.sales) >= 5),
n AS (SELECT c.store_nbr, c.family, c.date, s.expected,
             row_number() OVER (PARTITION BY c.store_nbr, c.family ORDER BY c.date)
             - row_number() OVER (PARTITION BY c.store_nbr, c.family, s.expected IS NULL ORDER BY c.date) AS spell
      FROM c LEFT JOIN s ON s.store_nbr = c.store_nbr AND s.family = c.family AND s.date = c.date)
SELECT store_nbr, family, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS n_days,
       max(expected) AS expected, max(expected) * count(*) AS lost_sales
FROM n WHERE expected IS NOT NULL GROUP BY store_nbr, family, spell
"""
