"""Lexicon labelling of news articles, entirely as column expressions.

Every article is labelled from its own row, so labelling is one narrow stage with no
shuffle; it runs unchanged on a streaming DataFrame.

* ``lexicon_hits`` counts distinct market terms found as lower-case substrings.
* ``polarity`` scores opinion words from a lexicon table, with intensifiers and
  negations, using higher-order array functions over literals built from the table.
* ``label_articles`` combines them into a Positive / Negative / Neutral label and a
  confidence score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import lexicon as LX
from mercato.functions import text as TX


# Default terms of every kind of hit; callers may pass lists of any length instead.
MARKET_TERMS = {
    "pos_hits": LX.POSITIVE_TERMS,
    "neg_hits": LX.NEGATIVE_TERMS,
    "neu_hits": LX.NEUTRAL_TERMS,
    "strong_hits": LX.STRONG_POSITIVE_TERMS + LX.STRONG_NEGATIVE_TERMS,
}
# With more terms than this, one pass with hash tests takes the place of a search for each term,
# which would be slower and too deep an expression.
FEW_TERMS = 200
# Characters of the pieces in which a text is read; finding a place takes time by its distance
# from the start.
PIECE = 128


def _terms_in(text: Column, terms: list[str]) -> Column:
    """The distinct ``terms`` in the text. At every character, the next few are looked up among
    the terms' beginnings; only where they are known are the terms' lengths tried."""
    lengths = sorted({len(t) for t in terms})
    heads = sorted({t[:lengths[0]] for t in terms})
    pieces = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / PIECE).cast("int")),
                         lambda i: F.substring(text, i * PIECE + 1, F.lit(PIECE + lengths[-1] - 1)))
    places = F.sequence(F.lit(1), F.lit(PIECE))

    def search(piece: Column) -> Column:
        starts = F.filter(places, lambda i: F.substring(piece, i, F.lit(lengths[0])).isin(heads))
        words = F.transform(starts, lambda i: F.array(*[F.substring(piece, i, F.lit(n)) for n in lengths]))
        return F.filter(F.flatten(words), lambda word: word.isin(terms))

    return F.array_distinct(F.flatten(F.transform(pieces, search)))


def distinct_words(tokens: Column) -> Column:
    """Every different letter run of a text once, with spaces between."""
    return F.array_join(F.array_distinct(tokens), " ")


def _has_term(text: Column, words: Column | None, term: str) -> Column:
    """Whether the term is in the text. Its letters stand together inside some word, so the much
    shorter list of different words is searched first, and decides if the term is all letters."""
    part = max(re.findall("[a-z]+", term), key=len, default="")
    if words is None or not part:
        return F.contains(text, F.lit(term))
    found = F.contains(words, F.lit(part))
    return found if part == term else found & F.contains(text, F.lit(term))


def _count_terms(text: Column, words: Column | None, terms: Iterable[str]) -> Column:
    terms = [t for t in dict.fromkeys(terms) if t]
    if len(terms) > FEW_TERMS:
        return F.size(_terms_in(text, terms))
    total = F.lit(0)
    for t in terms:
        total = total + F.when(_has_term(text, words, t), F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")


def lexicon_hits(lower_text: Column, terms: Mapping[str, Iterable[str]] = MARKET_TERMS,
                 words: Column | None = None) -> dict[str, Column]:
    """For every kind of ``terms``, how many distinct ones occur in the text, word boundaries
    ignored ('gain' matches inside 'again'). Terms are lower-case. The search is faster with
    the text's ``distinct_words``, if a column holds them."""
    t = F.coalesce(lower_text, F.lit(""))
    w = None if words is None else F.coalesce(words, F.lit(""))
    return {kind: _count_terms(t, w, listed) for kind, listed in terms.items()}


class PolarityLexicon:
    """An opinion lexicon ``(word, polarity, intensity, kind)`` ready for scoring. It is a
    vocabulary, so its size does not depend on the articles. Where a word is listed twice,
    the first kind, then the smallest value counts."""

    def __init__(self, table: DataFrame):
        rows = table.select(F.lower("word").alias("word"), "kind", F.coalesce("polarity", "intensity").alias("value"))
        entries = rows.filter("word is not null").groupBy("word").agg(F.min(F.struct("kind", "value")).alias("e")).collect()
        self.values: dict[str, dict[str, float | None]] = {"word": {}, "intensifier": {}, "negation": {}}
        for r in entries:
            if r["e"]["kind"] in self.values:
                self.values[r["e"]["kind"]][r["word"]] = r["e"]["value"]

    def has(self, token: Column, kind: str) -> Column:
        """Whether the token is of the kind; Spark tests long lists with a hash set."""
        return F.coalesce(token.isin(list(self.values[kind])), F.lit(False))

    def value(self, token: Column, kind: str) -> Column:
        pairs = [F.lit(x).cast(t) for word, v in self.values[kind].items() for x, t in ((word, "string"), (v, "double"))]
        return F.try_element_at(F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>"), token)


def polarity_columns(df: DataFrame, lower_text: str, lex: PolarityLexicon) -> DataFrame:
    """Add ``polarity`` (mean of the scoring tokens, 0 when none) and ``n_scored``."""
    return _polarity_of_tokens(df.withColumn("_tok", TX.letter_tokens(F.col(lower_text))), lex)


def _polarity_of_tokens(staged: DataFrame, lex: PolarityLexicon) -> DataFrame:
    """``polarity`` and ``n_scored`` in place of the tokens in ``_tok``.

    Every token is only tested for being an opinion word; values are looked up for those
    found and the one or two tokens before them. A word without a polarity is no score."""
    tok = F.col("_tok")
    n = F.size(tok)
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    words = F.filter(positions, lambda i: lex.has(F.element_at(tok, i), "word"))

    def score(i: Column) -> Column:
        before, second = F.get(tok, i - 2), F.get(tok, i - 3)
        intensified = lex.has(before, "intensifier")
        mult = F.when(intensified, lex.value(before, "intensifier")).otherwise(F.lit(1.0))
        neg = (
            F.when(lex.has(before, "negation"), lex.value(before, "negation"))
            .when(intensified & lex.has(second, "negation"), lex.value(second, "negation"))
            .otherwise(F.lit(1.0))
        )
        s = lex.value(F.element_at(tok, i), "word") * mult * neg
        return F.when(s.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s)))

    scores = F.filter(F.transform(words, score), lambda x: x.isNotNull())
    staged = staged.withColumn("_scores", scores)
    total = F.aggregate("_scores", F.lit(0.0), lambda acc, x: acc + x)
    count = F.size("_scores")
    return staged.withColumn("n_scored", count.cast("int")).withColumn(
        "polarity", F.when(count > 0, total / count).otherwise(F.lit(0.0))).drop("_tok", "_scores")


def sentiment_vote(pos_hits: Column, neg_hits: Column, neu_hits: Column, polarity: Column,
                   band: float = LX.POLARITY_BAND) -> Column:
    """Positive or Negative only when its votes strictly beat both others; polarity
    adds one vote (above ``band``, below ``-band``, or neutral within it)."""
    pos = pos_hits + F.when(polarity > band, 1).otherwise(0)
    neg = neg_hits + F.when(polarity < -band, 1).otherwise(0)
    neu = neu_hits + F.when((polarity >= -band) & (polarity <= band), 1).otherwise(0)
    return (
        F.when((pos > neg) & (pos > neu), F.lit("Positive"))
        .when((neg > pos) & (neg > neu), F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


def confidence(strong_hits: Column, polarity: Column) -> Column:
    """min(1, strong phrases + |polarity|), rounded to three decimals."""
    return F.round(F.least(F.lit(1.0), strong_hits.cast("double") + F.abs(polarity)), 3)


def label_articles(articles: DataFrame, lexicon: PolarityLexicon,
                   cols=("title", "description", "content"),
                   terms: Mapping[str, Iterable[str]] = MARKET_TERMS) -> DataFrame:
    """The input columns plus ``stock_sentiment``, ``confidence_score`` and
    ``polarity_score``. Blank combined text is Neutral with zero scores. ``terms`` replaces
    the default market terms; it has the same four kinds."""
    text = TX.combine_text(cols)
    base = articles.withColumn("_lt", F.lower(text)).withColumn("_tok", TX.letter_tokens(F.col("_lt")))
    base = base.withColumn("_words", distinct_words(F.col("_tok")))
    # Columns of their own: the vote reads every count several times.
    hits = {kind: F.col(f"_{kind}") for kind in terms}
    counted = base.withColumns({f"_{kind}": found for kind, found in lexicon_hits(F.col("_lt"), terms, F.col("_words")).items()})
    withp = _polarity_of_tokens(counted, lexicon)
    blank = F.col("_lt") == ""
    pol = F.when(blank, F.lit(0.0)).otherwise(F.col("polarity"))
    out = withp.select(
        *articles.columns,
        F.when(blank, F.lit("Neutral"))
        .otherwise(sentiment_vote(hits["pos_hits"], hits["neg_hits"], hits["neu_hits"], F.col("polarity")))
        .alias("stock_sentiment"),
        F.when(blank, F.lit(0.0)).otherwise(confidence(hits["strong_hits"], F.col("polarity"))).alias("confidence_score"),
        pol.alias("polarity_score"),
    )
    return out
