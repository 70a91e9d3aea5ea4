"""Streaming jobs stopped part-way and restarted end with the same result as one batch run."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac.operators import bookings as B
from tarmac.operators import flights as FL
from tarmac.plans import stream_queries as S
from tarmac.sources import tables
from tarmac.streaming import bookings as SB
from tarmac.streaming import flights as SF
from tests.compare import assert_same_rows

PARTS = 4


def _split_into_files(source, folder, prefix, parts=PARTS):
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    return [(folder / f"{prefix}{i}.parquet", table.slice(i * step, step)) for i in range(parts)]


def _land(files):
    for path, part in files:
        pq.write_table(part, path)
        time.sleep(0.05)


@pytest.fixture()
def flight_files(data_dir, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    return incoming, _split_into_files(data_dir / "odd" / "flights.parquet", incoming, "flights")


def test_origin_counts_resume(spark, data_dir, flight_files, tmp_path):
    incoming, files = flight_files
    root = str(tmp_path / "origin_counts")
    _land(files[:2])
    SF.run_origin_counts(spark, str(incoming), root)
    _land(files[2:])
    result = SF.run_origin_counts(spark, str(incoming), root)
    again = SF.run_origin_counts(spark, str(incoming), root)
    batch = FL.count_by_origin(FL.clean_flights_lenient(tables.flights(spark, str(data_dir / "odd"))))
    expected = [tuple(r) for r in batch.collect()]
    assert_same_rows([tuple(r) for r in result.collect()], expected)
    assert_same_rows([tuple(r) for r in again.collect()], expected)


def test_daily_delay_summary_resume(spark, data_dir, flight_files, tmp_path):
    incoming, files = flight_files
    root = str(tmp_path / "daily")
    _land(files[:3])
    SF.run_daily_delay_summary(spark, str(incoming), root)
    _land(files[3:])
    result = SF.run_daily_delay_summary(spark, str(incoming), root)
    raw = tables.flights(spark, str(data_dir / "odd"))
    batch = (raw.withColumn("flight_date", SF.flight_date())
             .filter((FL.lenient_outcome() == "kept") & F.col("flight_date").isNotNull())
             .groupBy("flight_date").agg(F.count(F.lit(1)).alias("flights"),
                                         F.avg(F.regexp_extract("ArrDelay", r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$", 1)
                                               .cast("double")).alias("mean_arr_delay")))
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in batch.collect()])


def test_clean_stream_resume(spark, data_dir, flight_files, tmp_path):
    incoming, files = flight_files
    paths = SF.CleanStreamPaths.under(str(tmp_path / "clean"))
    _land(files[:1])
    SF.run_clean_flights(spark, str(incoming), paths)
    _land(files[1:])
    SF.run_clean_flights(spark, str(incoming), paths)
    SF.run_clean_flights(spark, str(incoming), paths)
    raw = tables.flights(spark, str(data_dir / "odd"))
    clean = spark.read.parquet(paths.clean)
    expected = [tuple(r) for r in FL.clean_flights_lenient(raw).collect()]
    assert_same_rows([tuple(r) for r in clean.collect()], expected)
    assert spark.read.parquet(paths.quarantine).count() + clean.count() == raw.count()


def test_booking_heatmap_resume(spark, data_dir, tmp_path):
    incoming = tmp_path / "bookings_in"
    incoming.mkdir()
    files = _split_into_files(data_dir / "odd" / "bookings.parquet", incoming, "bookings", 3)
    root = str(tmp_path / "heatmap")
    _land(files[:1])
    SB.run_booking_heatmap(spark, str(incoming), root)
    _land(files[1:])
    result = SB.run_booking_heatmap(spark, str(incoming), root)
    clean = B.clean_bookings(tables.bookings(spark, str(data_dir / "odd")))
    batch = clean.groupBy(*SB.HEATMAP_KEYS).agg(F.count(F.lit(1)), F.sum("guests"), F.sum("nights"))
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in batch.collect()])


@pytest.mark.parametrize("every", [1, 2])
def test_compacted_log_gives_same_result(spark, data_dir, flight_files, tmp_path, every):
    incoming, files = flight_files
    root = str(tmp_path / f"compacted{every}")
    _land(files[:3])
    SF.run_origin_counts(spark, str(incoming), root, compact_every=every, max_files_per_trigger=1)
    _land(files[3:])
    result = SF.run_origin_counts(spark, str(incoming), root, compact_every=every, max_files_per_trigger=1)
    log = SF.origin_count_log(root)
    assert (tmp_path / f"compacted{every}" / "result" / "snapshots").exists()
    assert log.table(spark, upto=0).count() > 0
    batch = FL.count_by_origin(FL.clean_flights_lenient(tables.flights(spark, str(data_dir / "odd"))))
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in batch.collect()])


def test_continuous_query_keeps_counts_current(spark, data_dir, flight_files, tmp_path):
    incoming, files = flight_files
    root = str(tmp_path / "continuous")
    _land(files)
    query = SF.start_origin_counts(spark, str(incoming), root, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    batch = FL.count_by_origin(FL.clean_flights_lenient(tables.flights(spark, str(data_dir / "odd"))))
    assert_same_rows([tuple(r) for r in SF.origin_counts_table(spark, root).collect()],
                     [tuple(r) for r in batch.collect()])


@pytest.mark.parametrize("as_folder", [True, False])
def test_named_queries_read_whole_tables(spark, data_dir, tmp_path, as_folder):
    for name in ["flights", "bookings"]:
        source = data_dir / "odd" / f"{name}.parquet"
        if as_folder:
            (tmp_path / f"{name}.parquet").mkdir()
            _land(_split_into_files(source, tmp_path / f"{name}.parquet", "part-"))
        else:
            _land([(tmp_path / f"{name}.parquet", pq.read_table(source))])
            _land([(tmp_path / f"{name}_old.parquet", pq.read_table(source))])
    folder = str(tmp_path)
    clean = FL.clean_flights_lenient(tables.flights(spark, folder))
    rows = lambda df: [tuple(r) for r in df.collect()]
    assert_same_rows(rows(S.stream_origin_counts(spark, folder)), rows(FL.count_by_origin(clean)))
    assert_same_rows(rows(S.stream_clean_flights(spark, folder)), rows(clean))
    days = S.stream_daily_delay_summary(spark, folder)
    assert 0 < days.agg(F.sum("flights")).first()[0] <= clean.count()
    cells = S.stream_booking_heatmap(spark, folder)
    assert cells.agg(F.sum("reservations")).first()[0] == B.clean_bookings(tables.bookings(spark, folder)).count()
