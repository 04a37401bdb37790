"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "country", "city", "members", "articles", "movie_list", "doctor", "patient", "visit",
    "students", "courses", "feedback", "books", "visit_arrivals", "visit_changes",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, con, sql, limit=5):
    """Return None when equal, else a short description of the difference."""
    got = normalized(spark_rows(spark_df))
    want = normalized(con.execute(sql).fetchall())
    if got == want:
        return None
    gs, ws = set(got), set(want)
    return (
        f"rows spark={len(got)} duckdb={len(want)}; "
        f"only spark: {sorted(gs - ws, key=_key)[:limit]}; only duckdb: {sorted(ws - gs, key=_key)[:limit]}"
    )
