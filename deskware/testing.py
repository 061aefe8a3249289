"""Comparing a job's result with reference SQL run by DuckDB over the same feeds."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd

from deskware.sources.feeds import FEED_NAMES


def duckdb_result(sql: str, feeds_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every feed registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    try:
        for name in FEED_NAMES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if type(v).__name__ == "date" else v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-12, show: int = 5) -> list[str]:
    """Differences between two results as readable lines; empty when they agree."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns {list(actual.columns)} != {list(expected.columns)}")
        cols = [c for c in actual.columns if c in expected.columns]
    else:
        cols = list(actual.columns)
    a = normalized_rows(actual, cols)
    e = normalized_rows(expected, cols)
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} differing rows, e.g. " + "; ".join(f"{x} vs {y}" for x, y in bad[:show]))
    return problems
