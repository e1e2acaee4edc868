"""Reference SQL (DuckDB dialect) stating what the news ingestion and labelling jobs
return, over views named after the input tables."""

from __future__ import annotations

from mercato.functions import lexicon as LX

# Unicode white space as Python's str.isspace() defines it, in RE2 syntax.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_COMBINED = f"regexp_replace(concat_ws(' ', title, description, content), '^{_WS}+|{_WS}+$', '', 'g')"


def _hits(terms) -> str:
    return "(" + " + ".join(f"CAST(contains(lt, '{t}') AS INTEGER)" for t in terms) + ")"


INGEST_NEWS_ARTICLES_SQL = "SELECT article_id, title, description, content, publishedAt, url FROM news_articles"

COMBINED_ARTICLE_TEXT_SQL = f"SELECT article_id, {_COMBINED} AS combined_text FROM news_articles"

_LOWER = f"SELECT *, lower({_COMBINED}) AS lt FROM news_articles"

LEXICON_HIT_COUNTS_SQL = f"""
SELECT article_id, {_hits(LX.POSITIVE_TERMS)} AS pos_hits, {_hits(LX.NEGATIVE_TERMS)} AS neg_hits,
       {_hits(LX.NEUTRAL_TERMS)} AS neu_hits,
       {_hits(LX.STRONG_POSITIVE_TERMS + LX.STRONG_NEGATIVE_TERMS)} AS strong_hits
FROM ({_LOWER})
"""

ARTICLE_POLARITY_SQL = f"""
WITH tk AS (SELECT article_id, regexp_extract_all(lt, '\\p{{L}}+') AS toks FROM ({_LOWER})),
u AS (SELECT article_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM tk),
lex AS (SELECT lower(word) AS word, polarity, intensity, kind FROM polarity_lexicon),
m AS (SELECT u.article_id, u.pos, lex.kind, lex.polarity, lex.intensity FROM u JOIN lex ON u.tok = lex.word),
s AS (SELECT w.article_id,
             greatest(-1.0, least(1.0, w.polarity
               * CASE WHEN p1.kind = 'intensifier' THEN p1.intensity ELSE 1.0 END
               * CASE WHEN p1.kind = 'negation' THEN p1.intensity
                      WHEN p1.kind = 'intensifier' AND p2.kind = 'negation' THEN p2.intensity ELSE 1.0 END)) AS score
      FROM m w
      LEFT JOIN m p1 ON p1.article_id = w.article_id AND p1.pos = w.pos - 1
      LEFT JOIN m p2 ON p2.article_id = w.article_id AND p2.pos = w.pos - 2
      WHERE w.kind = 'word')
SELECT a.article_id, coalesce(avg(s.score), 0.0) AS polarity, CAST(count(s.score) AS INTEGER) AS n_scored
FROM news_articles a LEFT JOIN s ON a.article_id = s.article_id
GROUP BY a.article_id
"""

LABEL_NEWS_ARTICLES_SQL = f"""
WITH h AS ({LEXICON_HIT_COUNTS_SQL}), p AS ({ARTICLE_POLARITY_SQL}),
v AS (SELECT n.*, h.pos_hits + CASE WHEN p.polarity > 0.2 THEN 1 ELSE 0 END AS pv,
             h.neg_hits + CASE WHEN p.polarity < -0.2 THEN 1 ELSE 0 END AS nv,
             h.neu_hits + CASE WHEN p.polarity BETWEEN -0.2 AND 0.2 THEN 1 ELSE 0 END AS uv,
             h.strong_hits, p.polarity
      FROM ({_LOWER}) n JOIN h ON n.article_id = h.article_id JOIN p ON n.article_id = p.article_id)
SELECT article_id, title, description, content, publishedAt, url,
       CASE WHEN lt = '' THEN 'Neutral' WHEN pv > nv AND pv > uv THEN 'Positive'
            WHEN nv > pv AND nv > uv THEN 'Negative' ELSE 'Neutral' END AS stock_sentiment,
       CASE WHEN lt = '' THEN 0.0 ELSE round(least(1.0, strong_hits + abs(polarity)), 3) END AS confidence_score,
       CASE WHEN lt = '' THEN 0.0 ELSE polarity END AS polarity_score
FROM v
"""

LABEL_SUMMARY_SQL = f"""
SELECT count(*) AS n_articles, avg(confidence_score) AS mean_confidence, avg(polarity_score) AS mean_polarity,
       count(*) FILTER (WHERE confidence_score >= 0.7) AS high_confidence,
       count(*) FILTER (WHERE stock_sentiment = 'Positive') AS n_positive,
       count(*) FILTER (WHERE stock_sentiment = 'Negative') AS n_negative,
       count(*) FILTER (WHERE stock_sentiment = 'Neutral') AS n_neutral
FROM ({LABEL_NEWS_ARTICLES_SQL})
"""

_BIN = " + ".join(f"CASE WHEN v >= lo + {i} * w THEN 1 ELSE 0 END" for i in range(1, 10))

CONFIDENCE_HISTOGRAM_SQL = f"""
WITH l AS (SELECT confidence_score AS v FROM ({LABEL_NEWS_ARTICLES_SQL})),
b0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM l),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
bw AS (SELECT lo, hi, (hi - lo) / 10 AS w FROM b),
c AS (SELECT ({_BIN}) AS bin, count(*) AS n FROM l, bw GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT g.bin, bw.lo + g.bin * bw.w AS lower, bw.lo + (g.bin + 1) * bw.w AS upper, coalesce(c.n, 0) AS n_rows
FROM g CROSS JOIN bw LEFT JOIN c ON g.bin = c.bin
"""

TITLE_PREVIEWS_SQL = """
SELECT article_id, CASE WHEN length(title) > 50 THEN substring(title, 1, 50) || '...' ELSE title END AS title_preview
FROM news_articles
"""

HIGH_CONFIDENCE_ARTICLES_SQL = f"""
WITH l AS (SELECT * FROM ({LABEL_NEWS_ARTICLES_SQL}) WHERE confidence_score >= 0.7)
SELECT article_id, stock_sentiment, confidence_score,
       CASE WHEN length(title) > 50 THEN substring(title, 1, 50) || '...' ELSE title END AS title_preview,
       (SELECT count(*) FROM l) AS n_high
FROM l
"""

DAILY_NEWS_SENTIMENT_SQL = f"""
WITH l AS (SELECT n.url, n.publishedAt AS p, s.stock_sentiment AS label, s.polarity_score
           FROM news_articles n JOIN ({LABEL_NEWS_ARTICLES_SQL}) s ON n.article_id = s.article_id
           QUALIFY row_number() OVER (PARTITION BY n.url ORDER BY n.article_id) = 1),
d AS (SELECT *, CAST(coalesce(try_strptime(regexp_extract(p, '^\\d{{4}}-\\d{{2}}-\\d{{2}}'), '%Y-%m-%d'),
                              try_strptime(regexp_extract(p, '^\\d{{2}}/\\d{{2}}/\\d{{4}}'), '%d/%m/%Y')) AS DATE) AS day FROM l)
SELECT day, count(*) AS n_articles, count(*) FILTER (WHERE label = 'Positive') AS n_positive,
       count(*) FILTER (WHERE label = 'Neutral') AS n_neutral, count(*) FILTER (WHERE label = 'Negative') AS n_negative,
       avg(polarity_score) AS mean_polarity
FROM d WHERE day IS NOT NULL GROUP BY day
"""

LABEL_AGREEMENT_SQL = f"""
WITH words AS (SELECT unnest(['negative', 'neutral', 'positive']) AS word),
l AS (SELECT c.sentiment, lower(s.stock_sentiment) AS label
      FROM news_clean c JOIN ({LABEL_NEWS_ARTICLES_SQL}) s ON c.article_id = s.article_id
      WHERE c.sentiment IN (SELECT word FROM words)),
chance AS (SELECT sum((SELECT count(*) FROM l WHERE sentiment = word) * (SELECT count(*) FROM l WHERE label = word))
                  / nullif((SELECT count(*) FROM l) ** 2, 0) AS e FROM words),
agreed AS (SELECT avg(CASE WHEN sentiment = label THEN 1.0 ELSE 0.0 END) AS agreement FROM l)
SELECT a.word AS sentiment, upper(b.word[1]) || b.word[2:] AS stock_sentiment,
       (SELECT count(*) FROM l WHERE sentiment = a.word AND label = b.word) AS n_rows,
       agreement, CASE WHEN e < 1 THEN (agreement - e) / (1 - e) END AS kappa
FROM words a CROSS JOIN words b CROSS JOIN chance CROSS JOIN agreed
"""

DAILY_NEWS_DIGEST_SQL = f"""
WITH a AS (SELECT article_id, title, publishedAt AS p FROM news_articles
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY article_id) = 1),
l AS (SELECT a.*, s.stock_sentiment, s.confidence_score, s.polarity_score,
             CAST(coalesce(try_strptime(regexp_extract(p, '^\\d{{4}}-\\d{{2}}-\\d{{2}}'), '%Y-%m-%d'),
                           try_strptime(regexp_extract(p, '^\\d{{2}}/\\d{{2}}/\\d{{4}}'), '%d/%m/%Y')) AS DATE) AS day
      FROM a JOIN ({LABEL_NEWS_ARTICLES_SQL}) s USING (article_id) WHERE s.stock_sentiment <> 'Neutral'),
r AS (SELECT *, row_number() OVER (PARTITION BY day, stock_sentiment ORDER BY -round(abs(polarity_score) * CASE
             WHEN (polarity_score > 0) = (stock_sentiment = 'Positive') THEN 1 ELSE -1 END, 9), article_id) AS rank FROM l WHERE day IS NOT NULL)
SELECT day, stock_sentiment, CAST(rank AS INTEGER) AS rank, article_id,
       CASE WHEN length(title) > 50 THEN substring(title, 1, 50) || '...' ELSE title END AS title_preview, confidence_score, polarity_score
FROM r WHERE rank <= 3
"""
