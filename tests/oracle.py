"""Comparing Spark results with SQL stated over the same tables in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "freqmoments" / "plans" / "sql"
TABLES = (
    "camera_reads cameras tickets ticket_lines kmv_states tidemark_states tow_states "
    "lineitem orders events documents"
).split()


def oracle_sql() -> dict[str, str]:
    """Query name -> SQL text, from the ``-- query:`` headers of the SQL files."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        text = path.read_text()
        for line in text.splitlines():
            if line.startswith("-- query: "):
                out[line.removeprefix("-- query: ").strip()] = text
    return out


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def run_sql(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v)
    if isinstance(v, bool) or v is None:
        return ("v", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, datetime.datetime):
        return ("v", v.replace(tzinfo=None))
    return ("v", v)


def _close(a, b) -> bool:
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def _key(row):
    return tuple(("f", round(float(v[1]), 6)) if v[0] == "f" else v for v in row)


def same_bag(spark_rows, sql_rows) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance of 1e-9 on doubles."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    if Counter(_key(r) for r in a) == Counter(_key(r) for r in b):
        return True, ""
    sa, sb = sorted(a, key=repr), sorted(b, key=repr)
    for x, y in zip(sa, sb):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: {x} vs {y}"
    return True, ""
