"""Helpers for tests: run reference SQL in DuckDB over stored tables and compare with a DataFrame."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "inkline" / "plans" / "sql"
TABLES = ("dump_lines", "edge_lines", "title_lines", "rank_requests", "crawl_groups", "listing_pages",
          "topic_pages", "numbered_lines", "store_docs", "archive_lines", "survey_lines", "survey_requests")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v) for v in row)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a = sorted(rows_of(got), key=_key)
    b = sorted(rows_of(want), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)
