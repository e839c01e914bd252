"""Run expected-result SQL in DuckDB over a folder of tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

PACKAGE_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "aerocast")


def sql_files() -> dict[str, str]:
    """Expected-result SQL files of the library by query name."""
    return {os.path.splitext(os.path.basename(p))[0]: p
            for p in sorted(glob.glob(os.path.join(PACKAGE_DIR, "**", "*.sql"), recursive=True))}


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6) + 0.0)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v.asDict().values()))
    if v is None:
        return ("n",)
    return ("s", str(v))


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(close(x, y) for x, y in zip(a[1], b[1]))
    return False


def diff(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    a, b = normalise(spark_rows), normalise(sql_rows)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}",
                f"only spark: {sorted(sa - sb, key=repr)[:limit]}", f"only sql: {sorted(sb - sa, key=repr)[:limit]}"]
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(close(p, q) for p, q in zip(x, y)):
            out.append(f"spark {x} != sql {y}")
            if len(out) >= limit:
                break
    return out
