"""Row comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected, digits: int = 6):
    """Same multiset of rows; doubles compared after rounding to ``digits`` places."""
    a, e = normalized(actual, digits), normalized(expected, digits)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\n  got      {x}\n  expected {y}"
