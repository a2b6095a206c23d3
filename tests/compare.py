"""Comparing a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb

PROJECT_TABLES = (
    "quote_requests", "delivery_log", "field_checks", "language_choices",
    "visitors", "viewport_events", "intake_lines", "locale_bundles",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canonical_rows(rows: list[dict], columns: list[str]) -> list[str]:
    return sorted(json.dumps([_norm(r[c]) for c in columns], sort_keys=True, default=str) for r in rows)


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def duckdb_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> tuple[bool, str]:
    """Compare; returns (equal, a short description of the first differences)."""
    cols = spark_df.columns
    left = canonical_rows(spark_rows(spark_df), cols)
    right_rows = duckdb_rows(con, sql)
    missing_cols = [c for c in cols if right_rows and c not in right_rows[0]]
    if missing_cols:
        return False, f"reference lacks columns {missing_cols}"
    right = canonical_rows(right_rows, cols)
    if left == right:
        return True, f"{len(left)} rows equal"
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_l = list((lc - rc).elements())[:limit]
    only_r = list((rc - lc).elements())[:limit]
    return False, (
        f"spark {len(left)} rows, reference {len(right)} rows\n  only spark: {only_l}\n  only reference: {only_r}"
    )
