"""Bag comparison of Spark results with reference rows, with a tolerance for float sums."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    exact = tuple((0, "") if v is None else (1, repr(v)) for v in row if not isinstance(v, float))
    floats = tuple(-math.inf if v is None else v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9)
    return a == b


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same_bag(actual, expected, label=""):
    a, e = normalised(actual), normalised(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows vs {len(e)} expected"
    for x, y in zip(a, e):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"{label}: first differing row\n got      {x}\n expected {y}")


def assert_matches_sql(df, con, sql, label=""):
    assert_same_bag(spark_rows(df), duck_rows(con, sql), label)
