"""Hover labels for the booking dashboard's charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def heatmap_label(month: str = "Month", day: str = "Day", reservations: str = "reservations",
                  guests: str = "guests", nights: str = "nights") -> Column:
    """'{Month} {Day}\\nReservations: {r}\\nGuests: {g}\\nNights: {n}\\n'."""
    return F.format_string("%s %d\nReservations: %d\nGuests: %d\nNights: %d\n",
                           F.col(month), F.col(day), F.col(reservations),
                           F.col(guests), F.col(nights))


def stay_point_label(guests: str = "guests", day: str = "Day", month: str = "Month",
                     year: str = "Year") -> Column:
    """'Guests:  {g} <br>Date: {Day}-{Month}-{Year}' (two spaces after 'Guests:')."""
    return F.format_string("Guests:  %d <br>Date: %d-%s-%d", F.col(guests), F.col(day),
                           F.col(month), F.col(year))
