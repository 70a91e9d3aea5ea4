"""Header CSV ingest: columns matched by name across files, errors for missing columns."""

from __future__ import annotations

import csv

import pytest

from tarmac.sources.csv import (MissingColumnsError, read_booking_csv, read_coordinate_csv,
                                read_flight_csv)
from tarmac.sources.tables import BOOKING_COLUMNS, FLIGHT_COLUMNS
from tests.flight_rows import flight


# CSV files in these tests are made up here, some with deliberately bad values.


def _write(path, header, rows, sep=","):
    with open(path, "w", newline="") as f:
        w = csv.writer(f, delimiter=sep)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_flight_files_in_different_orders(spark, tmp_path):
    rows = [dict(zip(FLIGHT_COLUMNS, flight(TailNum="x,y", DepDelay=" 7 "))),
            dict(zip(FLIGHT_COLUMNS, flight(Origin=None)))]
    orders = [FLIGHT_COLUMNS, list(reversed(FLIGHT_COLUMNS))]
    for i, order in enumerate(orders):
        _write(tmp_path / f"part{i}.csv", order, [[r[c] for c in order] for r in rows])
    (tmp_path / "empty.csv").write_text("")
    df = read_flight_csv(spark, str(tmp_path / "*.csv"))
    assert df.columns == FLIGHT_COLUMNS
    got = sorted(tuple(r) for r in df.collect())
    want = sorted(tuple(r[c] for c in FLIGHT_COLUMNS) for r in rows for _ in orders)
    assert got == want


def test_missing_required_columns_are_named(spark, tmp_path):
    header = [c for c in FLIGHT_COLUMNS if c not in ("TaxiOut", "Cancelled")]
    _write(tmp_path / "bad.csv", header, [[flight()[FLIGHT_COLUMNS.index(c)] for c in header]])
    with pytest.raises(MissingColumnsError, match="TaxiOut, Cancelled"):
        read_flight_csv(spark, str(tmp_path))


def test_booking_types_and_na(spark, tmp_path):
    row = {c: "1" for c in BOOKING_COLUMNS}
    row.update({"hotel": "City Hotel", "arrival_date_month": " August", "children": "NA",
                "agent": "", "adr": "12.5", "lead_time": "abc"})
    _write(tmp_path / "b.csv", BOOKING_COLUMNS, [[row[c] for c in BOOKING_COLUMNS]])
    r = read_booking_csv(spark, str(tmp_path)).first()
    assert r["children"] is None and r["agent"] is None and r["lead_time"] is None
    assert r["adr"] == 12.5 and r["arrival_date_month"] == " August" and r["adults"] == 1


def test_semicolon_coordinates(spark, tmp_path):
    _write(tmp_path / "c.csv", ["id", "lat", "lon"], [["S1", "40,5", " 3.25"], ["S2", "", "1"]],
           sep=";")
    rows = sorted(tuple(r) for r in read_coordinate_csv(spark, str(tmp_path)).collect())
    assert rows == [("S1", "40,5", " 3.25"), ("S2", None, "1")]


def test_compressed_files(spark, tmp_path):
    import gzip

    rows = [flight(), flight(Origin="BBB")]
    order = list(reversed(FLIGHT_COLUMNS))
    _write(tmp_path / "plain.csv", FLIGHT_COLUMNS, [list(r) for r in rows[:1]])
    with gzip.open(tmp_path / "packed.csv.gz", "wt", newline="") as f:
        w = csv.writer(f)
        w.writerow(order)
        w.writerow(["" if v is None else v for v in
                    [dict(zip(FLIGHT_COLUMNS, rows[1]))[c] for c in order]])
    df = read_flight_csv(spark, str(tmp_path))
    assert sorted(r["Origin"] for r in df.collect()) == ["AAA", "BBB"]


def test_standard_csv_values_are_kept(spark, tmp_path):
    # Made-up values with everything that needs quoting.
    rows = [["a \"b\" c", "1,5", "x"], ["two\nlines", "", "y"], ["plain", "é", "z"]]
    with open(tmp_path / "points.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file)
        writer.writerows([["id", "lat", "lon"], *rows])
    got = read_coordinate_csv(spark, str(tmp_path), sep=",")
    assert sorted(tuple(v or "" for v in r) for r in got.collect()) == sorted(map(tuple, rows))
