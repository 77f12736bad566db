"""Compare a Spark result with a SQL statement run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("house_sales", "listings", "model_runs")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 6) -> int:
    """Multiset equality of the Spark result and the SQL result on shared columns."""
    cols, expected = duck_rows(tables_dir, sql)
    actual = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    key = lambda row: tuple((v is None, str(v)) for v in row)
    a = sorted((tuple(_norm(v, digits) for v in r) for r in actual), key=key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=key)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs sql {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference: spark {x} vs sql {y}"
    return len(a)
