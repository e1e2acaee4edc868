"""Text column expressions.

Python's ``str.strip`` and ``str.split`` treat every Unicode white-space character as
white space, while Spark's ``trim`` removes only spaces and ``\\s`` is ASCII. The
patterns below take in all Unicode white space so results agree with Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: ASCII controls 0x09-0x0D and
# 0x1C-0x1F, space, NEL, NBSP, and the Unicode space separators.
# \p{Z} stands for all the separators: Java tests it far faster than a list of them.
WS_CLASS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
WORD_PATTERN = r"[^\s\p{Z}\x{1c}-\x{1f}\x{85}]+"
LETTERS_PATTERN = r"\p{L}+"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space from both ends only. The pattern tries every space of a text,
    so it is left out where neither end is one."""
    text = _c(c)
    ends = F.concat(F.left(text, F.lit(1)), F.right(text, F.lit(1)))
    return F.when(ends.rlike(WS_CLASS), F.regexp_replace(text, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")).otherwise(text)


def words(c) -> Column:
    """Words split on runs of Unicode white space, like Python's ``str.split()``;
    null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_c(c), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def letter_tokens(c) -> Column:
    """Maximal runs of Unicode letters."""
    return F.coalesce(F.regexp_extract_all(_c(c), F.lit(LETTERS_PATTERN), 0), F.array().cast("array<string>"))


def combine_text(cols=("title", "description", "content")) -> Column:
    """The non-null fields joined with one space, then stripped at both ends; empty
    fields still take part, so two spaces can meet inside."""
    return strip_ws(F.concat_ws(" ", *[_c(c) for c in cols]))


def training_text(title="title", description="description", content="content", max_words: int = 150) -> Column:
    """Each field stripped at both ends, content cut to its first ``max_words`` words
    joined by single spaces, empty fields skipped, the rest joined by one space."""
    t = F.nullif(strip_ws(title), F.lit(""))
    d = F.nullif(strip_ws(description), F.lit(""))
    cw = F.slice(words(content), 1, max_words)
    c = F.nullif(F.array_join(cw, " "), F.lit(""))
    return F.concat_ws(" ", t, d, c)


def join_clean_text(cols=("title_clean", "description_clean", "content_clean")) -> Column:
    """Fields joined by single spaces with null as empty: always two separators."""
    return F.concat_ws(" ", *[F.coalesce(_c(c), F.lit("")) for c in cols])


def ellipsize(c, n: int = 50) -> Column:
    """The first ``n`` characters plus ``...`` when longer; null stays null."""
    col = _c(c)
    return F.when(F.char_length(col) > n, F.concat(F.substring(col, 1, n), F.lit("..."))).otherwise(col)


def safe_file_name(c) -> Column:
    """Space, '/' and backslash become '_'; nothing else changes."""
    return F.translate(_c(c), " /\\", "___")


def early_model_name(c) -> Column:
    """Upper case, space and '/' become '_', commas removed."""
    return F.translate(F.upper(_c(c)), " /,", "__")


def clean_words(c, most: int | None = None) -> Column:
    """Lower case, with everything but letters, marks and numbers as word ends and single
    spaces between words, of which the first ``most`` are kept. Null stays null."""
    low = F.lower(_c(c))
    found = F.regexp_extract_all(low, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.when(low.isNotNull(), F.array_join(F.slice(found, 1, most) if most else found, " "))


def published_at(c) -> Column:
    """The instant of a publication time: a date as YYYY-MM-DD or DD/MM/YYYY, 'T' or a space,
    hours and minutes, perhaps seconds, and perhaps 'Z' or an offset (else UTC). Null for
    any other text and for impossible times."""
    parts = r"\A(?:(\d{4})-(\d{2})-(\d{2})|(\d{2})/(\d{2})/(\d{4}))[T ](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})?\z"
    p = [F.regexp_extract(_c(c), parts, i) for i in range(10)]
    day = F.concat(p[1], p[6], F.lit("-"), p[2], F.when(p[1] == "", p[5]).otherwise(""), F.lit("-"), p[3], F.when(p[1] == "", p[4]).otherwise(""))
    time = F.concat(p[7], F.when(p[8] == "", ":00").otherwise(p[8]), F.when(p[9] == "", "Z").otherwise(p[9]))
    return F.when(p[0] != "", F.concat(day, F.lit("T"), time).try_cast("timestamp"))
