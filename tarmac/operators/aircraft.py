"""What an aircraft's records and earlier flights tell about a flight.

A few tail numbers, mostly placeholders, can hold a large share of all flights. So flights are reduced to a
row per tail number before anything is looked up by it, and put in order by tail number and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import calendar_date
from tarmac.functions.numbers import lenient_int

NO_AIRCRAFT = ["0", "NA"]  # tail numbers that name no aircraft
DATE_COLUMNS = ["Year", "Month", "DayofMonth"]
PERIOD = 32 + 5  # flights of an aircraft are put in order by 2^5 days; a day takes 2^32 steps


def latest_types(aircraft: DataFrame) -> DataFrame:
    """``TailNum`` and ``aircraft_type`` of the latest record that states one: by date, then record_id."""
    return (aircraft.filter(F.col("aircraft_type").isNotNull()).groupBy(F.col("tail_num").alias("TailNum"))
            .agg(F.max_by("aircraft_type", F.struct("recorded_on", "record_id")).alias("aircraft_type")))


def delay_by_aircraft_type(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per aircraft type; flights without a known type share a null one.

    ``flights`` has TailNum and ArrDelay. Tail numbers match exactly.
    """
    by_tail = flights.groupBy("TailNum").agg(F.count("*").alias("n"), F.sum("ArrDelay").alias("delay"))
    return (by_tail.join(latest_types(aircraft), "TailNum", "left").groupBy("aircraft_type")
            .agg(F.sum("n").alias("flights"), (F.sum("delay") / F.sum("n")).alias("mean_arr_delay")))


def flight_date() -> Column:
    """The date of a raw flight, or null when its texts name no day of the years 1 to 9999."""
    year, month, day = (lenient_int(c) for c in DATE_COLUMNS)
    return F.when(year.between(1, 9999) & month.between(1, 12) & day.between(1, 31), calendar_date(year, month, day))


def with_previous_delay(flights: DataFrame, of_aircraft: DataFrame | None = None) -> DataFrame:
    """Add ``flight_date``, ``prev_arr_delay`` and ``days_between`` to each flight.

    ``flights`` has DATE_COLUMNS, CRSDepTime (int), TailNum and ArrDelay. The previous flight is the
    latest one of the same aircraft with an earlier date, or the same date and a lower CRSDepTime; of
    several at that time, the greatest delay counts. Flights without an aircraft, a date or an earlier
    flight have nulls.

    ``of_aircraft`` holds at most one row per TailNum. Its other columns are added too, to flights of every
    tail number and date, in the same join, so that the flights are moved once.

    Flights are put in order within a tail number and period, so those of a frequent tail number go to many
    tasks. The first ones of a period follow the last one of the periods before, which the join adds.
    """
    # One number in the order of date and time: a day takes 2^32 steps, one for each possible time.
    at = F.unix_date("flight_date") * F.lit(1 << 32) + F.col("CRSDepTime")
    period = F.coalesce(F.shiftright("__at", PERIOD), "CRSDepTime")  # without a date, any that spreads flights will do
    dated = flights.withColumn("flight_date", flight_date()).withColumn("__at", at).withColumn("__period", period)

    earlier = Window.partitionBy("TailNum", "__period").orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    same_time = Window.partitionBy("TailNum", "__period", "__at")
    # The first step moves the flights to their tail number and period; the other two find them there.
    ordered = (dated.withColumn("__before", F.max("__at").over(earlier))
               .withColumn("__delay", F.max("ArrDelay").over(same_time))
               .withColumn("__delay", F.max_by("__delay", "__at").over(earlier)))

    last = F.max(F.when(F.col("__at").isNotNull(), F.struct("__at", "ArrDelay")))
    periods = dated.filter("TailNum IS NOT NULL").groupBy("TailNum", "__period").agg(last.alias("__last"))
    before = Window.partitionBy("TailNum").orderBy("__period").rowsBetween(Window.unboundedPreceding, -1)
    known = periods.withColumn("__last", F.max("__last").over(before))
    if of_aircraft is not None:
        known = known.join(of_aircraft, "TailNum", "left")
    added = [c for c in known.columns if c not in ("TailNum", "__period", "__last")]

    def previous(in_period: str, in_earlier: str) -> Column:
        found = F.when(F.col("__before").isNotNull(), F.col(in_period)).otherwise(F.col(in_earlier))
        return F.when(~F.col("TailNum").isin(NO_AIRCRAFT) & F.col("__at").isNotNull(), found)

    # Times go from -2^31 to 2^31.
    previous_day = F.shiftright(previous("__before", "__last.__at") + F.lit(1 << 31), 32).cast("int")
    return ordered.join(known, ["TailNum", "__period"], "left").select(
        *flights.columns, "flight_date", previous("__delay", "__last.ArrDelay").alias("prev_arr_delay"),
        (F.unix_date("flight_date") - previous_day).alias("days_between"), *added)
