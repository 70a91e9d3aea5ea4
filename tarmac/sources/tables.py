"""Table layouts and loading of the Parquet tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 29 raw flight columns, in the order of the source header; all are text.
FLIGHT_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]
FLIGHT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FLIGHT_COLUMNS])

# The ten columns the delay model uses, in output order.
MODEL_COLUMNS = ["Month", "DayOfWeek", "CRSDepTime", "CRSArrTime", "UniqueCarrier",
                 "DepDelay", "Origin", "Distance", "TaxiOut", "ArrDelay"]
# Columns a flight file must have: the model columns and the cancelled flag.
REQUIRED_FLIGHT_COLUMNS = MODEL_COLUMNS + ["Cancelled"]

# All others are dropped before any use.
UNUSABLE_FLIGHT_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in REQUIRED_FLIGHT_COLUMNS]

# The 32 booking columns and their declared types, in file order.
BOOKING_TYPES = [
    ("hotel", "string"), ("is_canceled", "int"), ("lead_time", "int"),
    ("arrival_date_year", "int"), ("arrival_date_month", "string"),
    ("arrival_date_week_number", "int"), ("arrival_date_day_of_month", "int"),
    ("stays_in_weekend_nights", "int"), ("stays_in_week_nights", "int"), ("adults", "int"),
    ("children", "int"), ("babies", "int"), ("meal", "string"), ("country", "string"),
    ("market_segment", "string"), ("distribution_channel", "string"),
    ("is_repeated_guest", "int"), ("previous_cancellations", "int"),
    ("previous_bookings_not_canceled", "int"), ("reserved_room_type", "string"),
    ("assigned_room_type", "string"), ("booking_changes", "int"), ("deposit_type", "string"),
    ("agent", "int"), ("company", "int"), ("days_in_waiting_list", "int"),
    ("customer_type", "string"), ("adr", "double"), ("required_car_parking_spaces", "int"),
    ("total_of_special_requests", "int"), ("reservation_status", "string"),
    ("reservation_status_date", "string"),
]
BOOKING_COLUMNS = [name for name, _ in BOOKING_TYPES]

# Coordinates arrive as text; scores are typed.
COORDINATE_COLUMNS = ["id", "lat", "lon"]


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(),
          "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType()}


def schema_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType from (name, type name) pairs; no session needed."""
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in columns])


BOOKING_SCHEMA = schema_of(BOOKING_TYPES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bookings")


def coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coordinates")


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scores")


def aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "aircraft")
