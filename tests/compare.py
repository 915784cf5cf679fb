"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("transfers", "tokens", "vaults")


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Order rows by their exact values; floats are left out since engines round them differently."""
    return tuple("" if isinstance(x, float) else (x is None, str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    rows = []
    for r in df.collect():
        rows.append(tuple(_norm(v) for v in r))
    return rows


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-9) -> int:
    """Assert that a Spark DataFrame and a DuckDB query return the same bag of rows."""
    columns = spark_df.columns
    want_columns, want = duck(sql, folder)
    assert want_columns == columns, (want_columns, columns)
    g = spark_rows(spark_df)
    w = [tuple(_norm(v) for v in r) for r in want]
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    g.sort(key=_sort_key)
    w.sort(key=_sort_key)
    for a, b in zip(g, w):
        assert all(_equal(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
    return len(g)
