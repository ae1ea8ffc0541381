"""Comparison of Spark results with the DuckDB queries that define them."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["build_objects", "build_permits", "escrow_accounts", "index_quotes", "key_rates",
              "market_listings", "sales_panel", "share_model_runs", "price_model_runs", "agency_listings",
              "rate_archive"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return str(v)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_sort_key)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-7, abs_tol: float = 1e-6):
    """Spark result equals the DuckDB query as a multiset of rows."""
    cols = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"SQL result lacks columns {missing}"
    want = rows_of([dict(zip(names, r)) for r in cur.fetchall()], cols)
    assert len(got) == len(want), f"row count {len(got)} != SQL {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {c}: {a} != {b}\n{g}\n{w}"
            else:
                assert a == b, f"row {i} col {c}: {a!r} != {b!r}\n{g}\n{w}"
