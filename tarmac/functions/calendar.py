"""Calendar helpers for booking dates given as year, English month name and day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, in calendar order.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(month: Column | str) -> Column:
    """Calendar position 1-12 of an exactly written month name, else null.

    'August' gives 8; 'august' and ' August' give null.
    """
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(month))
    return F.nullif(pos, F.lit(0)).cast("int")


def month_number_any_case(month: Column | str) -> Column:
    """Calendar position of a month name compared ignoring case; spaces still matter."""
    lowered = F.array(*[F.lit(m.lower()) for m in MONTH_NAMES])
    pos = F.array_position(lowered, F.lower(_col(month)))
    return F.nullif(pos, F.lit(0)).cast("int")


def calendar_date(year: Column | str, month_no: Column | str, day: Column | str) -> Column:
    """The date of (year, month 1-12, day), or null when that day does not exist."""
    text = F.format_string("%d-%d-%d", _col(year), _col(month_no), _col(day))
    return F.try_to_date(text, "y-M-d")


def booking_date(year: Column | str = "Year", month: Column | str = "Month", day: Column | str = "Day") -> Column:
    """The arrival date of a clean booking, its month name in any case; null if there is no such day."""
    return calendar_date(year, month_number_any_case(month), day)
