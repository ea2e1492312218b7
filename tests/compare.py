"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("products", "product_dump", "product_updates", "reviews", "rating_examples")


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        # Collected maps pass through a hash map, so entry order is not kept.
        return ("map", tuple(sorted(((_norm(k, digits), _norm(x, digits)) for k, x in v.items()), key=repr)))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    res = con.execute(sql)
    return res.fetchall(), [d[0] for d in res.description]


def diff(spark_df, con, sql: str, digits: int = 9) -> str | None:
    """None when both sides hold the same rows, else a short description."""
    s_rows = spark_rows(spark_df)
    d_rows, d_cols = duck_rows(con, sql)
    s_cols = spark_df.columns
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    if a == b:
        return None
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return (f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}")
