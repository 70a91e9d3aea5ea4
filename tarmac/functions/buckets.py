"""Bucketing rules for flight features, as Column expressions.

Two profiles exist. The lenient profile buckets every integer; the strict profile
rejects out-of-range values (null bucket) and, as its rule is written, has no
bucket 1 for clock times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin traffic thresholds t1 < t2 < t3 (flights per origin).
DEFAULT_ORIGIN_THRESHOLDS = (25000, 50000, 150000)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_part(hhmm: Column | str) -> Column:
    """Lenient day part of an hhmm clock time: <600 -> 0, <1200 -> 1, <1800 -> 2, else 3."""
    t = _col(hhmm)
    return (F.when(t < 600, 0).when(t < 1200, 1).when(t < 1800, 2)
            .when(t.isNotNull(), 3).cast("int"))


def day_part_strict(hhmm: Column | str) -> Column:
    """Strict day part: [0, 1600) -> 0, [1600, 1800) -> 2, [1800, 2400) -> 3, else null."""
    t = _col(hhmm)
    return (F.when((t >= 0) & (t < 1600), 0).when((t >= 1600) & (t < 1800), 2)
            .when((t >= 1800) & (t < 2400), 3).cast("int"))


def distance_band(miles: Column | str) -> Column:
    """Lenient distance band: <500 -> 0 (negatives included), <1500 -> 1, else 2."""
    d = _col(miles)
    return F.when(d < 500, 0).when(d < 1500, 1).when(d.isNotNull(), 2).cast("int")


def distance_band_strict(miles: Column | str) -> Column:
    """Strict distance band: as the lenient one, but a negative distance gives null."""
    d = _col(miles)
    return F.when(d >= 0, distance_band(d)).cast("int")


def origin_size_class(flights: Column | str,
                      thresholds: tuple[int, int, int] = DEFAULT_ORIGIN_THRESHOLDS) -> Column:
    """Smallest first: below t1 -> 0, [t1, t2) -> 1, [t2, t3) -> 2, t3 or more -> 3."""
    n = _col(flights)
    t1, t2, t3 = thresholds
    return (F.when(n < t1, 0).when(n < t2, 1).when(n < t3, 2)
            .when(n.isNotNull(), 3).cast("int"))


def origin_size_class_strict(flights: Column | str,
                             thresholds: tuple[int, int, int] = DEFAULT_ORIGIN_THRESHOLDS) -> Column:
    """Largest first: above t3 -> 0, [t2, t3] -> 1, [t1, t2) -> 2, below t1 -> 3."""
    n = _col(flights)
    t1, t2, t3 = thresholds
    return (F.when(n > t3, 0).when(n >= t2, 1).when(n >= t1, 2)
            .when(n.isNotNull(), 3).cast("int"))
