"""Run reference SQL in DuckDB over the Parquet tables of a folder and compare its
rows with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "sales_history", "sales_future", "news_articles", "news_clean", "article_scores",
    "epoch_metrics", "polarity_lexicon", "embeddings",
]


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key=None, rel=1e-6, abs_=1e-6) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    g = _rows(got, cols)
    e = _rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _key([r[i] for i in idx]))
        e.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        g.sort(key=_key)
        e.sort(key=_key)
    for a, b in zip(g, e):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"\n got {a}\n want {b}"
