"""The cancellation forecast learns from earlier arrivals and gives every later booking a probability."""

from __future__ import annotations

from math import log

from pyspark.sql import functions as F

from tarmac.operators import bookings as B
from tarmac.operators.cancellations import CATEGORIES, NUMBERS, cancellation_forecast, cancellation_probability
from tarmac.plans import queries as Q
from tarmac.sources import tables


def _bookings(spark, rows):
    """Bookings of (hotel, year, lead time, is_canceled), alike in all else."""
    table = spark.createDataFrame(rows, "hotel string, arrival_date_year int, lead_time int, is_canceled int")
    same = {c: F.lit(None).cast("string") for c in CATEGORIES} | {c: F.lit(1) for c in NUMBERS}
    return table.withColumns({c: v for c, v in same.items() if c not in table.columns} | {
        "arrival_date_month": F.lit("march"), "arrival_date_day_of_month": F.lit(10)})


def test_learns_and_forecasts_unseen_and_missing_values(spark):
    learned = [("a", 2016, lead, int(lead > 50)) for lead in range(100)] * 3
    asked = _bookings(spark, [("new", 2017, 90, 1), ("a", 2017, 5, 0), (None, 2017, None, 0)])
    got = {r["lead_time"]: r["probability"] for r in cancellation_probability(_bookings(spark, learned), asked).collect()}
    assert got[5] < 0.2 < got[None] < 0.8 < got[90]


def test_constant_and_absent_history(spark):
    asked = [("a", 2017, 1, 1), ("a", 2017, 2, 0)]
    for learned, chance in [([], 1 / 2), ([("a", 2016, 1, 0)] * 3, 1 / 5), ([("a", 2016, 1, 1)] * 3, 4 / 5)]:
        row, = cancellation_forecast(_bookings(spark, learned + asked), "2017-01-01").collect()
        assert (row["hotel"], str(row["month"]), row["bookings"], row["cancelled"]) == ("a", "2017-03-01", 2, 1)
        assert abs(row["expected_cancelled"] - 2 * chance) < 1e-9
        assert abs(row["log_loss"] + (log(chance) + log(1 - chance)) / 2) < 1e-9


def test_beats_the_share_of_earlier_cancellations(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = Q.booking_cancellation_forecast(spark, folder).collect()
    stays = B.keep_known_channels(B.keep_real_stays(B.derive_stay_measures(tables.bookings(spark, folder))))
    share = stays.filter("arrival_date_year < 2017").agg(F.avg("is_canceled")).first()[0]
    total, cancelled = sum(r["bookings"] for r in rows), sum(r["cancelled"] for r in rows)
    assert all(0 <= r["expected_cancelled"] <= r["bookings"] and r["log_loss"] >= 0 for r in rows)
    plain = -(cancelled * log(share) + (total - cancelled) * log(1 - share)) / total
    assert sum(r["log_loss"] * r["bookings"] for r in rows) / total < plain
