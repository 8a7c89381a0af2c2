"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (2, v) if isinstance(v, (int, float)) and not isinstance(v, bool) else (1, str(v)) for v in row)


def close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(cursor) -> tuple[list[str], list[tuple]]:
    cols = [d[0] for d in cursor.description]
    return cols, [tuple(_norm(v) for v in r) for r in cursor.fetchall()]


def assert_same_rows(spark_df, expected, rel: float = 1e-9, abs_tol: float = 1e-9, max_report: int = 5):
    """A DataFrame and ``expected`` (another, or a DuckDB result) hold the same multiset of rows, floats within tolerance."""
    ca, a = spark_rows(spark_df)
    cb, b = spark_rows(expected) if hasattr(expected, "sparkSession") else duck_rows(expected)
    assert ca == cb, (ca, cb)
    a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(ra, rb) for ra, rb in zip(a, b) if not all(close(x, y, rel, abs_tol) for x, y in zip(ra, rb))]
    assert not bad, f"{len(bad)} of {len(a)} rows differ, e.g. {bad[:max_report]}"
