"""Compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["raw_order_headers", "raw_order_lines", "mobility_monthly_reports", "retail_policies",
          "mobility_policies"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False, drop: list[str] | None = None) -> None:
    """Same columns and the same multiset of rows (and order when ``ordered``)."""
    if drop:
        df = df.drop(*drop)
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = rows_of_spark(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert _close(a, e), f"row {i}: spark={a} sql={e}"


def _close(a: tuple, e: tuple) -> bool:
    if len(a) != len(e):
        return False
    for x, y in zip(a, e):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
