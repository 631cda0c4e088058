"""Row comparison for tests: order-insensitive, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["order_lines", "order_returns", "region_managers", "catalog_payloads"]


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, round(float(v), 6)))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((3, v.isoformat()))
        else:
            out.append((4, str(v)))
    return out


def _same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {len(a)} columns, expected {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _same(x, y), f"row {i} column {j}: {x!r} != {y!r}\n{a}\n{e}"
