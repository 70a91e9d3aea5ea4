"""Incremental flight jobs: continuous cleaning, running origin counts, daily delay summary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from tarmac.functions.calendar import calendar_date
from tarmac.functions.numbers import lenient_int
from tarmac.operators import flights as FL
from tarmac.sources.tables import FLIGHT_SCHEMA, schema_of
from tarmac.streaming.common import UpdateLog, read_stream, run_to_end, start_update_log

ORIGIN_COUNT_SCHEMA = schema_of([("Origin", "string"), ("flights", "long")])
DAILY_LOG_SCHEMA = schema_of([("flight_date", "date"), ("flights", "long"),
                              ("delay_total", "long")])


def flight_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw flight files (29 text columns) arriving in ``folder``."""
    return read_stream(spark, folder, FLIGHT_SCHEMA, file_pattern, max_files_per_trigger)


# ---------------------------------------------------------------- clean rows

@dataclass
class CleanStreamPaths:
    clean: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "CleanStreamPaths":
        return cls(f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint")


def start_clean_flights(spark: SparkSession, folder: str, paths: CleanStreamPaths,
                        file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> list[StreamingQuery]:
    """Start appending clean rows to one table and rejected rows to a quarantine.

    Both outputs are Spark file sinks, which commit each micro-batch exactly once
    through their own logs, so a restart neither loses nor repeats rows. With
    ``processing_time`` (such as '1 minute') the queries keep running; without it they
    stop once the available input is processed.
    """
    raw = flight_stream(spark, folder, file_pattern, max_files_per_trigger)
    outputs = [(FL.clean_flights_lenient(raw), paths.clean, "clean"),
               (FL.quarantine_flights(raw), paths.quarantine, "quarantine")]
    started = []
    for df, path, name in outputs:
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{paths.checkpoint}/{name}"))
        writer = (writer.trigger(processingTime=processing_time) if processing_time
                  else writer.trigger(availableNow=True))
        started.append(writer.start())
    return started


def run_clean_flights(spark: SparkSession, folder: str, paths: CleanStreamPaths,
                      file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Clean all available flight files into the clean table and quarantine, then stop."""
    for q in start_clean_flights(spark, folder, paths, file_pattern, max_files_per_trigger):
        run_to_end(q)


# ----------------------------------------------------------- origin counts

def origin_count_updates(raw: DataFrame) -> DataFrame:
    """Running clean-flight count per origin over a raw flight stream."""
    return FL.count_by_origin(FL.clean_flights_lenient(raw))


def origin_count_log(root: str) -> UpdateLog:
    return UpdateLog(f"{root}/result", ("Origin",), ORIGIN_COUNT_SCHEMA)


def start_origin_counts(spark: SparkSession, folder: str, root: str, processing_time: str,
                        file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                        compact_every: int = 20) -> StreamingQuery:
    """Keep the per-origin counts current on a processing-time trigger; read them with
    ``origin_counts_table``."""
    raw = flight_stream(spark, folder, file_pattern, max_files_per_trigger)
    return start_update_log(origin_count_updates(raw), origin_count_log(root),
                            f"{root}/checkpoint", available_now=False,
                            processing_time=processing_time, compact_every=compact_every)


def run_origin_counts(spark: SparkSession, folder: str, root: str,
                      file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                      compact_every: int = 20) -> DataFrame:
    """Update the per-origin counts with all available input; return the result table."""
    raw = flight_stream(spark, folder, file_pattern, max_files_per_trigger)
    run_to_end(start_update_log(origin_count_updates(raw), origin_count_log(root),
                                f"{root}/checkpoint", compact_every=compact_every))
    return origin_counts_table(spark, root)


def origin_counts_table(spark: SparkSession, root: str) -> DataFrame:
    return origin_count_log(root).table(spark)


# ----------------------------------------------------------- daily delays

def flight_date() -> F.Column:
    """The scheduled date from Year, Month and DayofMonth, or null when it is no real date."""
    return calendar_date(lenient_int("Year"), lenient_int("Month"), lenient_int("DayofMonth"))


def daily_delay_updates(raw: DataFrame) -> DataFrame:
    """Running flight count and arrival-delay total per date of clean flights.

    No watermark: a row counts in its own date however late it arrives; the state
    holds one row per calendar day.
    """
    dated = raw.withColumn("flight_date", flight_date())
    kept = dated.filter((FL.lenient_outcome() == "kept") & F.col("flight_date").isNotNull())
    return kept.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(lenient_int("ArrDelay").cast("long")).alias("delay_total"))


def daily_delay_log(root: str) -> UpdateLog:
    return UpdateLog(f"{root}/result", ("flight_date",), DAILY_LOG_SCHEMA)


def start_daily_delay_summary(spark: SparkSession, folder: str, root: str, processing_time: str,
                              file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                              compact_every: int = 20) -> StreamingQuery:
    """Keep the daily summary current on a processing-time trigger; read it with
    ``daily_delay_table``."""
    raw = flight_stream(spark, folder, file_pattern, max_files_per_trigger)
    return start_update_log(daily_delay_updates(raw), daily_delay_log(root), f"{root}/checkpoint",
                            available_now=False, processing_time=processing_time,
                            compact_every=compact_every)


def run_daily_delay_summary(spark: SparkSession, folder: str, root: str,
                            file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                            compact_every: int = 20) -> DataFrame:
    """Update the daily summary with all available input; return the summary table."""
    raw = flight_stream(spark, folder, file_pattern, max_files_per_trigger)
    run_to_end(start_update_log(daily_delay_updates(raw), daily_delay_log(root),
                                f"{root}/checkpoint", compact_every=compact_every))
    return daily_delay_table(spark, root)


def daily_delay_table(spark: SparkSession, root: str) -> DataFrame:
    """flight_date, flights and mean arrival delay, from the latest logged totals."""
    totals = daily_delay_log(root).table(spark)
    return totals.select("flight_date", "flights",
                         (F.col("delay_total") / F.col("flights")).alias("mean_arr_delay"))
