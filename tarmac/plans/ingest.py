"""Ingest jobs: raw CSV files in, a Parquet table out.

Each job reads the files with columns matched by header name, writes the rows to a
new table at ``output_path`` and returns that table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.delay_job import delay_model_job, job_table, report_table
from tarmac.session import fresh_dir
from tarmac.sources.csv import read_booking_csv, read_coordinate_csv, read_flight_csv
from tarmac.sources.sinks import write_table

log = logging.getLogger(__name__)


def ingest_flight_csv(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Raw flight CSV files (folder or glob) to a table of the 29 text columns."""
    return write_table(read_flight_csv(spark, path), output_path)


def ingest_booking_csv(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Hotel booking CSV files to a table with the declared column types."""
    return write_table(read_booking_csv(spark, path), output_path)


def ingest_coordinates_csv(spark: SparkSession, path: str, output_path: str,
                           sep: str = ";") -> DataFrame:
    """Semicolon-separated point files to a table of text id, lat and lon."""
    return write_table(read_coordinate_csv(spark, path, sep), output_path)


def delay_model_from_csv(spark: SparkSession, path: str, profile: str, seed: int,
                         fraction: float = 1.0, reports_path: str | None = None) -> DataFrame:
    """The whole delay job over raw flight CSV files; one row with the winner and its test error.

    The coefficients, chosen settings and training error of both families are written as a table to
    ``reports_path``, or else to a new folder that the log names.
    """
    result = delay_model_job(read_flight_csv(spark, path), profile, seed, fraction)
    reports_path = reports_path or fresh_dir(spark, "delay_model_reports")
    write_table(report_table(spark, result), reports_path)
    log.warning("training reports of %s: %s", ", ".join(t.family for t in result.tuned), reports_path)
    return job_table(spark, result)
