"""Order-insensitive comparison of result rows with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, (int, float)):
        return (1, round(float(value), 6))
    if isinstance(value, (datetime.date, datetime.datetime)):
        return (2, value.isoformat())
    return (3, str(value))


def _same(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Rows equal as multisets; doubles compared within a relative 1e-6."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: [_key(v) for v in r])
    e = sorted(expected, key=lambda r: [_key(v) for v in r])
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        assert all(_same(x, y) for x, y in zip(ra, re)), f"{ra} != {re}"
