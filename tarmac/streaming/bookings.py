"""Incremental booking job: demand heatmap totals kept current as bookings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from tarmac.operators.bookings import clean_bookings
from tarmac.sources.tables import BOOKING_SCHEMA, schema_of
from tarmac.streaming.common import UpdateLog, read_stream, run_to_end, start_update_log

HEATMAP_KEYS = ["hotel", "Year", "Month", "Day", "is_canceled"]
HEATMAP_SCHEMA = schema_of([("hotel", "string"), ("Year", "int"), ("Month", "string"),
                            ("Day", "int"), ("is_canceled", "int"), ("reservations", "long"),
                            ("guests", "long"), ("nights", "long")])


def heatmap_updates(raw: DataFrame) -> DataFrame:
    """Running reservations, guests and nights per (hotel, year, month, day, cancellation)."""
    return clean_bookings(raw).groupBy(*HEATMAP_KEYS).agg(
        F.count(F.lit(1)).alias("reservations"), F.sum("guests").alias("guests"),
        F.sum("nights").alias("nights"))


def heatmap_log(root: str) -> UpdateLog:
    return UpdateLog(f"{root}/result", tuple(HEATMAP_KEYS), HEATMAP_SCHEMA)


def start_booking_heatmap(spark: SparkSession, folder: str, root: str, processing_time: str,
                          file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                          compact_every: int = 20) -> StreamingQuery:
    """Keep the heatmap totals current on a processing-time trigger; read them with
    ``heatmap_table``."""
    raw = read_stream(spark, folder, BOOKING_SCHEMA, file_pattern, max_files_per_trigger)
    return start_update_log(heatmap_updates(raw), heatmap_log(root), f"{root}/checkpoint",
                            available_now=False, processing_time=processing_time,
                            compact_every=compact_every)


def run_booking_heatmap(spark: SparkSession, folder: str, root: str,
                        file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                        compact_every: int = 20) -> DataFrame:
    """Update the heatmap totals with all available booking files; return the totals table."""
    raw = read_stream(spark, folder, BOOKING_SCHEMA, file_pattern, max_files_per_trigger)
    run_to_end(start_update_log(heatmap_updates(raw), heatmap_log(root), f"{root}/checkpoint",
                                compact_every=compact_every))
    return heatmap_table(spark, root)


def heatmap_table(spark: SparkSession, root: str) -> DataFrame:
    return heatmap_log(root).table(spark)
