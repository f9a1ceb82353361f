"""DuckDB over the test tables, and row-by-row comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ["feeds", "cursor_log", "abbreviations", "emoji_lexicon", "verb_forms",
                  "labeled_news", "prediction_log", "feed_listings", "posts",
                  "user_submissions", "submission_scores", "source_pages", "embeddings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    cols = list(df.columns)
    rows = []
    for rec in df[cols].astype(object).itertuples(index=False):
        rows.append(tuple(_cell(v) for v in rec))
    return sorted(rows, key=repr)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    expected = expected[list(got.columns)]
    for c in got.columns:
        if str(got[c].dtype).startswith("datetime64"):
            got[c] = pd.to_datetime(got[c], utc=True).dt.tz_localize(None)
        if str(expected[c].dtype).startswith("datetime64"):
            expected[c] = pd.to_datetime(expected[c], utc=True).dt.tz_localize(None)
    g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    diff = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
