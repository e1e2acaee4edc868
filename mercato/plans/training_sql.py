"""Reference SQL (DuckDB dialect) for the training-set jobs whose rows are fully
determined by their inputs (the seeded splits and shuffles are checked by their laws
instead)."""

from __future__ import annotations

from mercato.functions import lexicon as LX

# Unicode white space as Python's str.isspace() defines it, in RE2 syntax.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WORD = r"[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_VALID = "sentiment IN ('negative', 'neutral', 'positive')"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


CLEAN_TEXT_JOIN_SQL = """
SELECT article_id,
       coalesce(title_clean, '') || ' ' || coalesce(description_clean, '') || ' ' || coalesce(content_clean, '') AS text,
       sentiment
FROM news_clean
"""

SENTIMENT_CLASS_DISTRIBUTION_SQL = """
SELECT sentiment, count(*) AS n_rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM news_clean WHERE sentiment IS NOT NULL GROUP BY sentiment
"""

CLASS_IMBALANCE_RATIO_SQL = f"""
WITH c AS (SELECT sentiment, count(*) AS n FROM news_clean WHERE {_VALID} GROUP BY sentiment)
SELECT CAST((SELECT count(*) FROM c) AS INTEGER) AS n_classes,
       (SELECT sentiment FROM c ORDER BY n DESC, sentiment LIMIT 1) AS largest_class,
       (SELECT sentiment FROM c ORDER BY n, sentiment LIMIT 1) AS smallest_class,
       (SELECT CAST(max(n) AS DOUBLE) / min(n) FROM c) AS ratio,
       (SELECT CAST(max(n) AS DOUBLE) / min(n) > 5 FROM c) AS flagged
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT sentiment, count(*) AS n FROM news_clean WHERE {_VALID} GROUP BY sentiment)
SELECT sentiment, CAST(row_number() OVER (ORDER BY sentiment) - 1 AS INTEGER) AS label, n AS n_rows,
       sum(n) OVER () / (count(*) OVER () * n) AS weight
FROM c
"""

LABEL_CODES_SQL = """
SELECT sentiment, CAST(row_number() OVER (ORDER BY sentiment) - 1 AS INTEGER) AS code, count(*) AS n_rows
FROM news_clean WHERE sentiment IS NOT NULL GROUP BY sentiment
"""

TRAINING_TEXT_EXAMPLES_SQL = f"""
WITH f AS (
  SELECT article_id,
         nullif({_strip("title")}, '') AS t,
         nullif({_strip("description")}, '') AS d,
         nullif(array_to_string(regexp_extract_all(coalesce(content, ''), '{_WORD}')[1:150], ' '), '') AS c
  FROM news_articles)
SELECT article_id, concat_ws(' ', t, d, c) AS training_text FROM f
WHERE length(concat_ws(' ', t, d, c)) > 10
"""

_KNOWN = " OR ".join(f"contains(term, '{t}')" for t in LX.POSITIVE_TERMS + LX.NEGATIVE_TERMS + LX.NEUTRAL_TERMS)

MINE_SENTIMENT_TERMS_SQL = f"""
WITH v AS (SELECT sentiment, regexp_extract_all(lower(text), '{_WORD}') AS w FROM ({CLEAN_TEXT_JOIN_SQL}) WHERE {_VALID}),
t AS (SELECT sentiment, unnest(list_distinct(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))])) AS term FROM v),
c AS (SELECT term, count(*) FILTER (WHERE sentiment = 'negative') AS n_negative, count(*) FILTER (WHERE sentiment = 'neutral') AS n_neutral,
             count(*) FILTER (WHERE sentiment = 'positive') AS n_positive FROM t GROUP BY term),
s AS (SELECT c.*, (ln((n_positive + 1) / ((SELECT count(*) FROM v WHERE sentiment = 'positive') + 2))
                   - ln((n_negative + 1) / ((SELECT count(*) FROM v WHERE sentiment = 'negative') + 2)))
                  / sqrt(1 / (n_positive + 1) + 1 / (n_negative + 1)) AS score FROM c)
SELECT *, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS leaning FROM s WHERE abs(score) >= 3 AND NOT ({_KNOWN})
"""
