"""Comparing a Spark result with a DuckDB result of the reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("order_lines", "contacts", "market_size", "order_redelivery")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, sql: str, root: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    cols, expected = duck_rows(sql, root)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    got = normalized(spark_df.collect())
    exp = normalized(expected)
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    gs, es = set(got), set(exp)
    for r in list(gs - es)[:limit]:
        problems.append(f"only in spark: {r}")
    for r in list(es - gs)[:limit]:
        problems.append(f"only in sql: {r}")
    return problems
