"""Named queries that run the incremental jobs over a table folder until its input is used up.

Each run gets a new output folder below the shared root, holding its checkpoint
and its result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import fresh_dir
from tarmac.streaming import bookings as SB
from tarmac.streaming import flights as SF
from tarmac.streaming.common import table_files


def stream_clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Clean flight rows appended by the streaming cleaner (rejects go to its quarantine)."""
    paths = SF.CleanStreamPaths.under(fresh_dir(spark, "stream_clean_flights"))
    source, pattern = table_files(spark, folder, "flights")
    SF.run_clean_flights(spark, source, paths, file_pattern=pattern)
    return spark.read.parquet(paths.clean)


def stream_origin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean flights per origin, kept current from the flight stream."""
    source, pattern = table_files(spark, folder, "flights")
    return SF.run_origin_counts(spark, source, fresh_dir(spark, "stream_origin_counts"), file_pattern=pattern)


def stream_daily_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and mean arrival delay per date, late rows merged into their own date."""
    source, pattern = table_files(spark, folder, "flights")
    return SF.run_daily_delay_summary(spark, source, fresh_dir(spark, "stream_daily_delays"), file_pattern=pattern)


def stream_booking_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Heatmap totals per hotel, year, month, day and cancellation from the booking stream."""
    source, pattern = table_files(spark, folder, "bookings")
    return SB.run_booking_heatmap(spark, source, fresh_dir(spark, "stream_booking_heatmap"), file_pattern=pattern)
