"""Compare a DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "shelfsync" / "jobs" / "sql"
TABLES = ["stock_requests", "stock_submissions", "stock", "article", "article_submissions", "article_history", "warehouse", "checkpoints",
          "dim_article", "dim_warehouse", "warehouse_stock", "changes"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.001")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_rows(folder: Path, sql: str):
    cur = duck(folder).execute(sql)
    return [d[0] for d in cur.description], Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def frame_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def assert_same(df, folder: Path, sql: str) -> None:
    cols, want = sql_rows(folder, sql)
    assert df.columns == cols
    got = frame_rows(df)
    assert got == want, (
        f"spark only: {list((got - want).items())[:3]}; sql only: {list((want - got).items())[:3]}"
    )
