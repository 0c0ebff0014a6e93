"""Compare a Spark result with the result of a DuckDB query over the same
Parquet tables, as multisets of rows with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FREIGHT_TABLES = (
    "bols", "shipments", "carriers", "addresses", "status_events", "pricesheets", "bol_refs",
    "activities", "charge_feed", "lane_volumes", "sites", "fiscal_days", "lanes",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, f"{round(v, 4):.4f}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FREIGHT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff(df, sql: str, base_dir: str, limit: int = 5) -> list[str]:
    """Differences between the Spark frame and the SQL result; empty when
    they hold the same rows under the same column names."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} sql={d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}")
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"spark={a}\n     sql={b}")
            if len(problems) >= limit:
                break
    return problems


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Whether two row lists hold the same rows, doubles within tolerance."""
    if len(a) != len(b):
        return False
    for x, y in zip(sorted(a, key=_key), sorted(b, key=_key)):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            return False
    return True
