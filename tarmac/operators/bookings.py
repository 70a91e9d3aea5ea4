"""Hotel booking analytics: cleaning, slicing and the dashboard's aggregates.

Every aggregate is a single ``groupBy`` whose partial aggregation runs before the
shuffle, so a hot key (one hotel, one month) is combined map-side and shuffles one
row per task, not its bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import (calendar_date, month_number, month_number_any_case)
from tarmac.functions.labels import heatmap_label, stay_point_label
from tarmac.sources.tables import BOOKING_COLUMNS

# Distribution channels the dashboard keeps, compared exactly.
KNOWN_CHANNELS = ["Corporate", "Direct", "GDS", "TA/TO"]

# Slicer value meaning "no filter".
ALL = "All"

# Trend categories: dashboard choice -> clean booking column.
TREND_CATEGORIES = {"Origin": "distribution", "Market": "market", "Customer": "customer"}

# Heatmap measures: dashboard choice (any case) -> aggregate column.
HEATMAP_MEASURES = {"guests": "guests", "nights": "nights", "reservations": "reservations"}

CLEAN_BOOKING_COLUMNS = ["hotel", "Year", "Month", "Day", "is_canceled", "guests", "nights",
                         "market", "distribution", "customer", "lead_time", "status_date"]


def derive_stay_measures(raw: DataFrame) -> DataFrame:
    """Add guests (adults + children + babies) and nights (weekend + week nights).

    A missing term, or a sum outside the integer range, makes the sum missing.
    """
    guests = F.try_add(F.try_add(F.col("adults"), F.col("children")), F.col("babies"))
    nights = F.try_add(F.col("stays_in_weekend_nights"), F.col("stays_in_week_nights"))
    return raw.withColumns({"guests": guests.cast("int"), "nights": nights.cast("int")})


def _has_guests() -> Column:
    return F.coalesce(F.col("guests") > 0, F.lit(False))


def _has_nights() -> Column:
    return F.coalesce(F.col("nights") > 0, F.lit(False))


def _known_channel() -> Column:
    return F.coalesce(F.col("distribution_channel").isin(KNOWN_CHANNELS), F.lit(False))


def keep_real_stays(df: DataFrame) -> DataFrame:
    """Keep bookings with at least one guest and one night; missing values fail."""
    return df.filter((F.col("guests") > 0) & (F.col("nights") > 0))


def keep_known_channels(df: DataFrame) -> DataFrame:
    """Keep the channels Corporate, Direct, GDS and TA/TO, case-sensitively.

    A plain IN filter (null fails it), so the Parquet reader can apply it.
    """
    return df.filter(F.col("distribution_channel").isin(KNOWN_CHANNELS))


# Columns of each dashboard view; every view starts with the calendar and stay columns.
VIEW_BASE = ["hotel", "Year", "Month", "Day", "is_canceled", "guests", "nights"]
VIEW_EXTRA = {"heatmap": [], "trend": ["market", "distribution", "customer"],
              "scatter": ["lead_time", "status_date"]}


def booking_view(df: DataFrame, kind: str | None = None) -> DataFrame:
    """Project the dashboard columns under their dashboard names.

    With no ``kind`` all columns; 'heatmap', 'trend' or 'scatter' give that view only.
    """
    renamed = df.select(
        "hotel", F.col("arrival_date_year").alias("Year"),
        F.col("arrival_date_month").alias("Month"),
        F.col("arrival_date_day_of_month").alias("Day"), "is_canceled", "guests", "nights",
        F.col("market_segment").alias("market"), F.col("distribution_channel").alias("distribution"),
        F.col("customer_type").alias("customer"), "lead_time",
        F.col("reservation_status_date").alias("status_date"))
    if kind is None:
        return renamed
    if kind not in VIEW_EXTRA:
        raise ValueError(f"unknown view {kind!r}; use heatmap, trend or scatter")
    return renamed.select(VIEW_BASE + VIEW_EXTRA[kind])


def calendar_order(df: DataFrame, month: str = "Month", day: str = "Day") -> DataFrame:
    """Add month_no (null for an unknown month name) and sort by calendar month, then day."""
    numbered = df.withColumn("month_no", month_number(month))
    return numbered.orderBy(F.col("month_no").asc_nulls_last(), F.col(day), F.col(month))


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Derive guests and nights, drop empty stays and unknown channels, project.

    Repeated bookings stay repeated.
    """
    return booking_view(keep_known_channels(keep_real_stays(derive_stay_measures(raw))))


def booking_rejection_reason() -> Column:
    """The first cleaning rule a booking (with guests and nights) fails, or null."""
    return (F.when(~_has_guests(), "no_guests").when(~_has_nights(), "no_nights")
            .when(~_known_channel(), "channel"))


def quarantine_bookings(raw: DataFrame) -> DataFrame:
    """Raw bookings that cleaning drops, all 32 columns unchanged, with the failing rule."""
    judged = derive_stay_measures(raw).withColumn("reason", booking_rejection_reason())
    return judged.filter(F.col("reason").isNotNull()).select(*BOOKING_COLUMNS, "reason")


def slice_bookings(df: DataFrame, hotel=ALL, year=ALL, month=ALL, cancelled=ALL) -> DataFrame:
    """Optional equality slicers on clean bookings; 'All' or None adds no filter."""
    for column, value in (("hotel", hotel), ("Year", year), ("Month", month),
                          ("is_canceled", cancelled)):
        if value is not None and value != ALL:
            df = df.filter(F.col(column) == F.lit(value))
    return df


def demand_heatmap(clean: DataFrame, hotel=ALL, year=2016, cancelled=0,
                   measure: str = "Guests") -> DataFrame:
    """Reservations, guests and nights per (Month, Day) of the sliced bookings.

    The year is never part of the key, so 'All' pools years. Months compare as
    stored: a mis-written month forms its own cells, with a null month_no.
    """
    column = HEATMAP_MEASURES.get(measure.lower())
    if column is None:
        raise ValueError(f"unknown heatmap measure {measure!r}; use Guests, Nights or Reservations")
    cells = (slice_bookings(clean, hotel=hotel, year=year, cancelled=cancelled)
             .groupBy("Month", "Day")
             .agg(F.count(F.lit(1)).alias("reservations"), F.sum("guests").alias("guests"),
                  F.sum("nights").alias("nights")))
    return cells.select("Month", month_number("Month").alias("month_no"), "Day", "reservations",
                        "guests", "nights", F.col(column).alias("value"),
                        heatmap_label().alias("label"))


def demand_heatmap_all_slices(clean: DataFrame) -> DataFrame:
    """The heatmap cells of every hotel, year and cancellation choice, 'All' included.

    Bookings are first reduced to one row per (hotel, year, cancellation, month, day);
    the eight slice combinations are then grouping sets over that small table.
    """
    base = (clean.groupBy("hotel", "Year", "is_canceled", "Month", "Day")
            .agg(F.count(F.lit(1)).alias("reservations"), F.sum("guests").alias("guests"),
                 F.sum("nights").alias("nights")))
    slices = ["hotel", "Year", "is_canceled"]
    sets = []
    for mask in range(8):
        chosen = [s for i, s in enumerate(slices) if mask & (1 << i)]
        sets.append([F.col(c) for c in chosen + ["Month", "Day"]])
    cube = base.groupingSets(sets, "hotel", "Year", "is_canceled", "Month", "Day").agg(
        F.sum("reservations").alias("reservations"), F.sum("guests").alias("guests"),
        F.sum("nights").alias("nights"),
        F.grouping("hotel").alias("_gh"), F.grouping("Year").alias("_gy"),
        F.grouping("is_canceled").alias("_gc"))

    def label(col: str, flag: str) -> Column:
        return F.when(F.col(flag) == 1, F.lit(ALL)).otherwise(F.col(col).cast("string"))

    return cube.select(label("hotel", "_gh").alias("hotel_slice"),
                       label("Year", "_gy").alias("year_slice"),
                       label("is_canceled", "_gc").alias("cancel_slice"),
                       "Month", "Day", "reservations", "guests", "nights")


def _category_column(category: str) -> str:
    column = TREND_CATEGORIES.get(category)
    if column is None:
        raise ValueError(f"unknown trend category {category!r}; use Origin, Market or Customer")
    return column


def monthly_trend(clean: DataFrame, category: str = "Origin", hotel=ALL, year=2016,
                  cancelled=0) -> DataFrame:
    """Bookings per (Year, Month, category), dated the first of the month. Gaps stay gaps."""
    sliced = slice_bookings(clean, hotel=hotel, year=year, cancelled=cancelled)
    counts = (sliced.groupBy("Year", "Month", F.col(_category_column(category)).alias("category"))
              .agg(F.count(F.lit(1)).alias("bookings")))
    first_day = calendar_date("Year", month_number_any_case("Month"), F.lit(1))
    return counts.select("Year", "Month", "category", first_day.alias("date"), "bookings")


def monthly_trend_all_categories(clean: DataFrame, hotel=ALL, year=2016,
                                 cancelled=0) -> DataFrame:
    """The monthly trend of all three categories from one pass, tagged with kind."""
    sliced = slice_bookings(clean, hotel=hotel, year=year, cancelled=cancelled)
    wide = sliced.select("Year", "Month", *[F.col(col).alias(kind)
                                             for kind, col in TREND_CATEGORIES.items()])
    long = wide.unpivot(["Year", "Month"], list(TREND_CATEGORIES), "kind", "category")
    counts = long.groupBy("kind", "Year", "Month", "category").agg(
        F.count(F.lit(1)).alias("bookings"))
    first_day = calendar_date("Year", month_number_any_case("Month"), F.lit(1))
    return counts.select("kind", "Year", "Month", "category", first_day.alias("date"), "bookings")


def daily_trend(clean: DataFrame, month: str, category: str = "Origin", hotel=ALL, year=2016,
                cancelled=0) -> DataFrame:
    """Bookings per (Year, Month, Day, category) within one month, with the calendar date."""
    sliced = slice_bookings(clean, hotel=hotel, year=year, month=month, cancelled=cancelled)
    counts = (sliced.groupBy("Year", "Month", "Day",
                             F.col(_category_column(category)).alias("category"))
              .agg(F.count(F.lit(1)).alias("bookings")))
    day = calendar_date("Year", month_number_any_case("Month"), "Day")
    return counts.select("Year", "Month", "Day", "category", day.alias("date"), "bookings")


def lead_time_points(clean: DataFrame, hotel="Resort Hotel", year=2016, month="August",
                     cancelled=0) -> DataFrame:
    """One point per sliced booking: lead time, nights, hotel, guests and a hover label."""
    sliced = slice_bookings(clean, hotel=hotel, year=year, month=month, cancelled=cancelled)
    return sliced.select("lead_time", "nights", "hotel", "guests",
                         stay_point_label().alias("label"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation; null with fewer than two rows or a constant column."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = x.cast("double"), y.cast("double")
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    return F.when(~constant, F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)))


def lead_time_correlation(clean: DataFrame, hotel="Resort Hotel", year=2016, month="August",
                          cancelled=0) -> DataFrame:
    """Per hotel: bookings and the Pearson correlation of lead time and nights."""
    sliced = slice_bookings(clean, hotel=hotel, year=year, month=month, cancelled=cancelled)
    return sliced.groupBy("hotel").agg(F.count(F.lit(1)).alias("bookings"),
                                       pearson("lead_time", "nights").alias("r"))


def lead_time_nights_grid(clean: DataFrame, bin_width: int = 30, hotel=ALL, year=ALL, month=ALL,
                          cancelled=ALL) -> DataFrame:
    """Bookings per (hotel, lead-time bin, nights): the scatter as a two-way count table."""
    if bin_width <= 0:
        raise ValueError("bin width must be positive")
    sliced = slice_bookings(clean, hotel=hotel, year=year, month=month, cancelled=cancelled)
    lead_bin = (F.floor(F.col("lead_time") / F.lit(bin_width)) * F.lit(bin_width)).cast("int")
    return (sliced.groupBy("hotel", lead_bin.alias("lead_bin"), "nights")
            .agg(F.count(F.lit(1)).alias("bookings")))


def booking_periods(clean: DataFrame) -> DataFrame:
    """Distinct years and month texts, with the calendar position of exact month names."""
    long = clean.select(F.col("Year").cast("string").alias("year"), F.col("Month").alias("month"))
    kinds = long.unpivot([], ["year", "month"], "kind", "value").distinct()
    ordinal = (F.when(F.col("kind") == "year", F.col("value").try_cast("int"))
               .otherwise(month_number("value")))
    return kinds.filter(F.col("value").isNotNull()).select("kind", "value", ordinal.alias("ordinal"))


# Booking dimensions with category levels; the numeric ones sort as numbers.
LEVEL_COLUMNS = ["hotel", "is_canceled", "Day", "market", "distribution", "customer"]
NUMERIC_LEVEL_COLUMNS = {"is_canceled", "Day"}


def category_levels(clean: DataFrame, columns: list[str] = LEVEL_COLUMNS) -> DataFrame:
    """Sorted levels of each dimension, numbered from 1, with their row counts."""
    wide = clean.select([F.col(c).cast("string").alias(c) for c in columns])
    counts = (wide.unpivot([], columns, "column", "value").filter(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    numeric = F.col("column").isin(list(NUMERIC_LEVEL_COLUMNS))
    order = Window.partitionBy("column").orderBy(
        F.when(numeric, F.col("value").try_cast("bigint")).asc_nulls_last(), F.col("value"))
    return counts.select("column", "value", F.row_number().over(order).cast("int").alias("level"),
                         "rows")


def booking_date_problems(raw: DataFrame) -> DataFrame:
    """Arrival (year, month, day) triples that are no real date, with the reason and count."""
    triples = raw.groupBy("arrival_date_year", "arrival_date_month",
                          "arrival_date_day_of_month").agg(F.count(F.lit(1)).alias("bookings"))
    month_no = month_number("arrival_date_month")
    day = calendar_date("arrival_date_year", month_no, "arrival_date_day_of_month")
    reason = F.when(month_no.isNull(), "unknown_month").when(day.isNull(), "no_such_day")
    return (triples.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("arrival_date_year", "arrival_date_month", "arrival_date_day_of_month",
                    "reason", "bookings"))


def lead_time_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hotel: exact booking count and approximate lead-time quartiles and 95th percentile."""
    q = F.percentile_approx("lead_time", [0.25, 0.5, 0.75, 0.95], accuracy)
    stats = clean.groupBy("hotel").agg(F.count(F.lit(1)).alias("bookings"), q.alias("q"))
    return stats.select("hotel", "bookings", *[F.col("q")[i].cast("int").alias(name)
                                               for i, name in enumerate(["p25", "p50", "p75", "p95"])])


def cancellation_by_lead_time(clean: DataFrame, bin_width: int = 30) -> DataFrame:
    """Per hotel and lead-time bin: bookings, cancelled bookings and the cancelled share."""
    if bin_width <= 0:
        raise ValueError("bin width must be positive")
    lead_bin = (F.floor(F.col("lead_time") / F.lit(bin_width)) * F.lit(bin_width)).cast("int")
    counts = clean.groupBy("hotel", lead_bin.alias("lead_bin")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum((F.col("is_canceled") == 1).cast("long")).alias("cancelled"))
    return counts.withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))
