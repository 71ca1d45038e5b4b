"""Result comparison for tests: DuckDB reference SQL against Spark DataFrames."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def rows(df) -> list[tuple]:
    if isinstance(df, list):
        out = [tuple(_norm(x) for x in r) for r in df]
    elif isinstance(df, pd.DataFrame):
        records = df.astype(object).where(pd.notna(df), None).itertuples(index=False, name=None)
        out = [tuple(_norm(x) for x in r) for r in records]
    else:
        out = [tuple(_norm(x) for x in r) for r in df.collect()]
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, expected, rel: float = 1e-9) -> None:
    got = sorted(rows(spark_df), key=_key)
    exp = sorted(rows(expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e), (g, e)
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
