"""How full a hotel is, and how bookings build up, by sweeping over dated changes.

A stay or booking changes a count on two days only. These changes are summed per day before the running
total is taken, so work grows with the bookings and the days, not with nights times bookings, and the
running total of a hotel has a row per day at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import booking_date


def nightly_occupancy(clean: DataFrame) -> DataFrame:
    """Stays and guests in house per hotel and night, from clean bookings that were not cancelled.

    A stay takes the night of its arrival and the nights - 1 after it. Bookings without a real arrival
    date are left out; nights without stays have no row.
    """
    stays = clean.filter("is_canceled = 0").withColumn("arrival", booking_date()).filter("arrival IS NOT NULL")
    changes = stays.select("hotel", F.inline(F.array(
        F.struct(F.col("arrival").alias("date"), F.lit(1).alias("stays"), F.col("guests").alias("guests")),
        F.struct(F.date_add("arrival", F.col("nights")).alias("date"), F.lit(-1).alias("stays"),
                 (-F.col("guests")).alias("guests")))))
    daily = changes.groupBy("hotel", "date").agg(F.sum("stays").alias("stays"), F.sum("guests").alias("guests"))
    order = Window.partitionBy("hotel").orderBy("date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    levels = daily.select("hotel", "date", F.lead("date").over(order).alias("until"),
                          F.sum("stays").over(so_far).alias("stays"), F.sum("guests").over(so_far).alias("guests"))
    # The level holds until the next change.
    return levels.filter("stays > 0").select(
        "hotel", F.explode(F.sequence("date", F.date_sub("until", 1))).alias("date"), "stays", "guests")


def pickup_curve(clean: DataFrame) -> DataFrame:
    """Bookings made, cancelled and still on the books per hotel, arrival month and days before arrival.

    A booking is made ``lead_time`` days before arrival and, if cancelled, leaves on its status date, or on
    the day it was made if that is later. Cancelled bookings without a real status date are left out, and so
    are all without a real arrival date. Days without a change have no row.
    """
    status = F.coalesce(F.try_to_date("status_date", "yyyy-MM-dd"), F.try_to_date("status_date", "dd/MM/yyyy"))
    booked = (clean.filter("is_canceled IN (0, 1)").withColumns({"arrival": booking_date(), "status": status})
              .filter("arrival IS NOT NULL AND lead_time IS NOT NULL AND (is_canceled = 0 OR status IS NOT NULL)"))
    cancelled = F.least("lead_time", F.date_diff("arrival", "status"))
    changes = booked.select(
        "hotel", F.trunc("arrival", "month").alias("month"), "guests", F.inline(F.array_compact(F.array(
            F.struct(F.col("lead_time").alias("days_before"), F.lit(1).alias("change")),
            F.when(F.col("is_canceled") == 1, F.struct(cancelled.alias("days_before"), F.lit(-1).alias("change")))))))
    daily = changes.groupBy("hotel", "month", "days_before").agg(
        F.count_if(F.col("change") == 1).alias("made"), F.count_if(F.col("change") == -1).alias("cancelled"),
        F.sum(F.col("change") * F.col("guests")).alias("guests"))
    so_far = (Window.partitionBy("hotel", "month").orderBy(F.desc("days_before"))
              .rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("hotel", "month", "days_before", "made", "cancelled",
                        F.sum(F.col("made") - F.col("cancelled")).over(so_far).alias("on_books"),
                        F.sum("guests").over(so_far).alias("guests"))
