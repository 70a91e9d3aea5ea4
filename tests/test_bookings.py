"""Booking cleaning, slicing and the dashboard aggregates, on rows built here."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.operators import bookings as B
from tarmac.sources import tables
from tarmac.sources.tables import BOOKING_COLUMNS, BOOKING_SCHEMA

# A valid booking made up for the tests; cases below corrupt single fields on purpose.
VALID = {
    "hotel": "Resort Hotel", "is_canceled": 0, "lead_time": 30, "arrival_date_year": 2016,
    "arrival_date_month": "August", "arrival_date_week_number": 32,
    "arrival_date_day_of_month": 5, "stays_in_weekend_nights": 1, "stays_in_week_nights": 2,
    "adults": 2, "children": 0, "babies": 0, "meal": "BB", "country": "XYZ",
    "market_segment": "Direct", "distribution_channel": "Direct", "is_repeated_guest": 0,
    "previous_cancellations": 0, "previous_bookings_not_canceled": 0,
    "reserved_room_type": "A", "assigned_room_type": "A", "booking_changes": 0,
    "deposit_type": "No Deposit", "agent": None, "company": None, "days_in_waiting_list": 0,
    "customer_type": "Transient", "adr": 100.0, "required_car_parking_spaces": 0,
    "total_of_special_requests": 0, "reservation_status": "Check-Out",
    "reservation_status_date": "2016-08-08",
}


def booking(**changes) -> tuple:
    row = dict(VALID)
    row.update(changes)
    return tuple(row[c] for c in BOOKING_COLUMNS)


def bookings_df(spark, rows):
    return spark.createDataFrame(rows, BOOKING_SCHEMA)


# (changes, kept, quarantine reason)
CASES = [
    ({}, True, None),
    ({"children": None}, False, "no_guests"),
    ({"adults": 0}, False, "no_guests"),
    ({"adults": 0, "babies": 1}, True, None),
    ({"stays_in_weekend_nights": 0, "stays_in_week_nights": 0}, False, "no_nights"),
    ({"distribution_channel": "Undefined"}, False, "channel"),
    ({"distribution_channel": "direct"}, False, "channel"),
    ({"distribution_channel": None}, False, "channel"),
    ({"adults": 0, "stays_in_week_nights": 0, "stays_in_weekend_nights": 0}, False, "no_guests"),
]


def test_clean_and_quarantine(spark):
    raw = bookings_df(spark, [booking(**c) for c, _, _ in CASES])
    assert B.clean_bookings(raw).count() == sum(c[1] for c in CASES)
    reasons = sorted(r["reason"] for r in B.quarantine_bookings(raw).collect())
    assert reasons == sorted(c[2] for c in CASES if c[2])
    assert B.clean_bookings(raw).columns == B.CLEAN_BOOKING_COLUMNS


def test_year_pooling_and_trend_dates(spark):
    raw = bookings_df(spark, [booking(arrival_date_year=2015), booking(arrival_date_year=2016),
                              booking(arrival_date_year=2016)])
    clean = B.clean_bookings(raw)
    cells = B.demand_heatmap(clean, year="All").collect()
    assert len(cells) == 1 and cells[0]["reservations"] == 3 and cells[0]["guests"] == 6
    assert cells[0]["label"] == "August 5\nReservations: 3\nGuests: 6\nNights: 9\n"
    trend = B.monthly_trend(clean, year="All").collect()
    assert sorted(r["date"] for r in trend) == [datetime.date(2015, 8, 1),
                                                datetime.date(2016, 8, 1)]


def test_odd_month_names(spark):
    raw = bookings_df(spark, [booking(arrival_date_month="august"),
                              booking(arrival_date_month=" August"),
                              booking(arrival_date_month="February",
                                      arrival_date_day_of_month=30)])
    clean = B.clean_bookings(raw)
    heat = {r["Month"]: r["month_no"] for r in B.demand_heatmap(clean).collect()}
    assert heat == {"august": None, " August": None, "February": 2}
    monthly = {r["Month"]: r["date"] for r in B.monthly_trend(clean).collect()}
    assert monthly == {"august": datetime.date(2016, 8, 1), " August": None,
                       "February": datetime.date(2016, 2, 1)}
    daily = B.daily_trend(clean, month="February").first()
    assert daily["date"] is None
    problems = {(r["arrival_date_month"], r["reason"]) for r in
                B.booking_date_problems(raw).collect()}
    assert problems == {("august", "unknown_month"), (" August", "unknown_month"),
                        ("February", "no_such_day")}


def test_point_label(spark):
    clean = B.clean_bookings(bookings_df(spark, [booking()]))
    assert B.lead_time_points(clean).first()["label"] == "Guests:  2 <br>Date: 5-August-2016"


def test_constant_correlation_is_null(spark):
    clean = B.clean_bookings(bookings_df(spark, [booking(), booking(lead_time=40)]))
    assert B.lead_time_correlation(clean).first()["r"] is None


@pytest.fixture(scope="module")
def odd_clean(spark, data_dir):
    return B.clean_bookings(tables.bookings(spark, str(data_dir / "odd")))


def test_all_slices_law(odd_clean):
    cells = B.demand_heatmap_all_slices(odd_clean)
    keys = ["hotel_slice", "year_slice", "cancel_slice", "Month", "Day"]
    rows = {tuple(r[k] for k in keys): r["reservations"] for r in cells.collect()}
    totals = {}
    for (h, y, c, m, d), n in rows.items():
        if h != "All":
            totals[("All", y, c, m, d)] = totals.get(("All", y, c, m, d), 0) + n
    assert all(rows[k] == v for k, v in totals.items())
    assert sum(v for (h, y, c, _, _), v in rows.items() if h == y == c == "All") == odd_clean.count()


def test_trend_sums_equal_sliced_rows(odd_clean):
    sliced = B.slice_bookings(odd_clean, year=2016, cancelled=0).count()
    for kind in ["Origin", "Market", "Customer"]:
        assert B.monthly_trend(odd_clean, kind).agg(F.sum("bookings")).first()[0] == sliced
    per_kind = (B.monthly_trend_all_categories(odd_clean).groupBy("kind")
                .agg(F.sum("bookings")).collect())
    assert all(r[1] == sliced for r in per_kind) and len(per_kind) == 3


def test_quantiles_within_rank_error(odd_clean):
    rows = B.lead_time_quantiles(odd_clean).collect()
    for r in rows:
        values = sorted(x[0] for x in odd_clean.filter(F.col("hotel") == r["hotel"])
                        .select("lead_time").collect())
        n = len(values)
        assert r["bookings"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            ranks = [i for i, v in enumerate(values, start=1) if v == r[name]]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_views_and_calendar_order(spark):
    raw = bookings_df(spark, [booking(arrival_date_month="March", arrival_date_day_of_month=2),
                              booking(arrival_date_month="January", arrival_date_day_of_month=9),
                              booking(arrival_date_month="march", arrival_date_day_of_month=1),
                              booking(arrival_date_month="January", arrival_date_day_of_month=3)])
    staged = B.derive_stay_measures(raw)
    assert B.booking_view(staged, "heatmap").columns == B.VIEW_BASE
    assert B.booking_view(staged, "scatter").columns[-2:] == ["lead_time", "status_date"]
    ordered = [(r["Month"], r["Day"]) for r in B.calendar_order(B.booking_view(staged)).collect()]
    assert ordered == [("January", 3), ("January", 9), ("March", 2), ("march", 1)]


def test_query_view(spark):
    from tarmac.sources.views import query_view

    clean = B.clean_bookings(bookings_df(spark, [booking(), booking(hotel="City Hotel")]))
    out = query_view(clean, "stays", "SELECT hotel, sum(nights) AS n FROM stays GROUP BY hotel")
    assert sorted(map(tuple, out.collect())) == [("City Hotel", 3), ("Resort Hotel", 3)]
