"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("catalog_products", "group_members", "category_members", "similar_links", "product_reviews",
          "copurchase_edges", "raw_lines", "search_queries", "api_requests", "trending_requests", "embeddings",
          "query_vectors", "catalog_vectors")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def compare(df: DataFrame, sql: str, tables_dir: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (columns matched by name)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    missing = [c for c in cols if c not in df.columns]
    if missing or len(cols) != len(df.columns):
        return False, f"columns differ: spark={df.columns} sql={cols}"
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    if got == want:
        return True, f"{sum(want.values())} rows match"
    extra, lost = got - want, want - got
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())}; "
                   f"only spark: {list(extra.items())[:3]}; only sql: {list(lost.items())[:3]}")
