"""Order-insensitive comparison of Spark and DuckDB results with float tolerance."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

TABLES = ["sensor_readings", "reading_lines", "topic_messages", "text_lines", "temp_board"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp) or (hasattr(v, "isoformat") and hasattr(v, "tzinfo")):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted((k, _norm(x)) for k, x in v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def rows_of(records):
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: repr(_coarse(r)))


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_over(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def diff(df, con, sql):
    """None when the DataFrame equals the SQL result, else a short description."""
    got = rows_of([tuple(r) for r in df.collect()])
    rel = con.sql(sql)
    exp = rows_of(rel.fetchall())
    if [c.lower() for c in df.columns] != [c.lower() for c in rel.columns]:
        return f"columns {df.columns} vs {rel.columns}"
    if len(got) != len(exp):
        return f"{len(got)} rows vs {len(exp)}"
    bad = [(a, b) for a, b in zip(got, exp) if not same(a, b)]
    return f"{len(bad)} differ, e.g. {bad[:2]}" if bad else None
