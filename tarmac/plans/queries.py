"""Named queries over a folder of Parquet tables.

Each function takes a session and the folder holding the tables (``flights``,
``bookings``, ``coordinates``, ``scores``) and returns a DataFrame. Parameters keep
the dashboard's and the delay job's defaults; call the operators directly for other
choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import bookings as B
from tarmac.operators import cancellations as CA
from tarmac.operators import flights as FL
from tarmac.operators import occupancy as O
from tarmac.operators import profiling as PR
from tarmac.session import fresh_dir
from tarmac.sources import tables
from tarmac.sources.sinks import write_table


# ------------------------------------------------------------------ bookings

def clean_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bookings: guests and nights derived, empty stays and unknown channels dropped."""
    return B.clean_bookings(tables.bookings(spark, folder))


def booking_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings that cleaning drops, with the first failing rule, written to a quarantine table."""
    rejected = B.quarantine_bookings(tables.bookings(spark, folder))
    return write_table(rejected, fresh_dir(spark, "booking_quarantine"))


def booking_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct arrival years and month names of clean bookings, for the dashboard's choices."""
    return B.booking_periods(clean_bookings(spark, folder))


def booking_category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted levels of the dashboard's booking dimensions, with row counts."""
    return B.category_levels(clean_bookings(spark, folder))


def hotel_demand_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar heatmap of demand for all hotels, 2016, not cancelled, measured in guests."""
    return B.demand_heatmap(clean_bookings(spark, folder))


def demand_heatmap_all_slices(spark: SparkSession, folder: str) -> DataFrame:
    """The demand heatmap of every hotel, year and cancellation choice, 'All' included."""
    return B.demand_heatmap_all_slices(clean_bookings(spark, folder))


def monthly_booking_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bookings per distribution channel, all hotels, 2016, not cancelled."""
    return B.monthly_trend(clean_bookings(spark, folder))


def booking_trend_all_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bookings per channel, market segment and customer type at once."""
    return B.monthly_trend_all_categories(clean_bookings(spark, folder))


def daily_booking_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bookings per distribution channel in August 2016, not cancelled."""
    return B.daily_trend(clean_bookings(spark, folder), month="August")


def lead_time_points(spark: SparkSession, folder: str) -> DataFrame:
    """Lead time versus nights points for the resort hotel, August 2016, not cancelled."""
    return B.lead_time_points(clean_bookings(spark, folder))


def lead_time_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of lead time and nights for the resort hotel, August 2016, not cancelled."""
    return B.lead_time_correlation(clean_bookings(spark, folder))


def lead_time_nights_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per hotel, 30-day lead-time bin and nights, over all clean bookings."""
    return B.lead_time_nights_grid(clean_bookings(spark, folder))


def booking_date_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw arrival dates that do not exist, with the reason and the number of bookings."""
    return B.booking_date_problems(tables.bookings(spark, folder))


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lead-time quartiles and 95th percentile per hotel."""
    return B.lead_time_quantiles(clean_bookings(spark, folder))


def nightly_hotel_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Stays and guests in house on every night per hotel."""
    return O.nightly_occupancy(clean_bookings(spark, folder))


def booking_pickup_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How bookings for each arrival month build up and fall away as arrival nears."""
    return O.pickup_curve(clean_bookings(spark, folder))


def booking_cancellation_forecast(spark: SparkSession, folder: str, cutoff: str = "2017-01-01") -> DataFrame:
    """Expected and real cancellations per hotel and arrival month, by a model of the arrivals before ``cutoff``."""
    stays = B.keep_known_channels(B.keep_real_stays(B.derive_stay_measures(tables.bookings(spark, folder))))
    return CA.cancellation_forecast(stays, cutoff)


# ------------------------------------------------------------------- flights

def clean_flights_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient cleaning of raw flights into the ten model columns."""
    return FL.clean_flights_lenient(tables.flights(spark, folder))


def clean_flights_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict parsing of raw flights into typed records with bucket codes."""
    return FL.clean_flights_strict(tables.flights(spark, folder))


def flight_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight rows per cleaning outcome under both profiles."""
    return FL.reject_reasons(tables.flights(spark, folder))


def flight_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flights that lenient cleaning rejects, with the reason, written to a quarantine table."""
    rejected = FL.quarantine_flights(tables.flights(spark, folder))
    return write_table(rejected, fresh_dir(spark, "flight_quarantine"))


def cleaning_profile_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw flight rows each profile keeps and where they disagree."""
    return FL.profile_agreement(tables.flights(spark, folder))


def origin_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean flights per origin airport."""
    return FL.count_by_origin(clean_flights_lenient(spark, folder))


def origin_size_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Origin airports in four traffic size classes, smallest first."""
    return FL.origin_size_classes(clean_flights_lenient(spark, folder))


def origin_size_classes_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Origin size classes over strictly parsed flights, largest first."""
    return FL.origin_size_classes_strict(clean_flights_strict(spark, folder))


def flight_features_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient model-ready flight rows."""
    return FL.flight_features_lenient(clean_flights_lenient(spark, folder))


def flight_features_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict model-ready flight rows."""
    return FL.flight_features_strict(clean_flights_strict(spark, folder))


def feature_bucket_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Raw time and distance texts with their lenient and strict buckets."""
    return FL.bucket_mapping(tables.flights(spark, folder))


def arr_delay_missing_by_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable arrival delays per raw cancelled and diverted flag pair."""
    return FL.arr_delay_missing_by_flags(tables.flights(spark, folder))


def flight_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, 'NA' texts, distinct values and integer range of every raw flight column."""
    return PR.column_profile(tables.flights(spark, folder))


def arrival_delay_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay count, mean and spread per value of each categorical feature."""
    return PR.delay_by_category(flight_features_lenient(spark, folder))


def delay_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of arrival delay with each numeric flight variable."""
    return PR.delay_correlations(clean_flights_lenient(spark, folder))


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival delay percentiles per carrier."""
    return PR.delay_quantiles(clean_flights_lenient(spark, folder))


def baseline_delay_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error metrics of the rule-of-thumb predictor DepDelay + TaxiOut − 15."""
    return PR.baseline_metrics(flight_features_lenient(spark, folder))


def cancellation_rate_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cancelled bookings per hotel and 30-day lead-time bin."""
    return B.cancellation_by_lead_time(clean_bookings(spark, folder))


def delay_by_origin_class_and_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per origin size class and departure day part."""
    return PR.delay_by_class_and_part(flight_features_lenient(spark, folder))
