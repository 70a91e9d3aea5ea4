"""Small raw flight tables built field by field for tests."""

from __future__ import annotations

from tarmac.sources.tables import FLIGHT_COLUMNS, FLIGHT_SCHEMA

# One valid flight, made up for the tests; every test row starts from it and changes a
# few fields, often to deliberately corrupted text.
VALID = {
    "Year": "2007", "Month": "3", "DayofMonth": "14", "DayOfWeek": "3", "DepTime": "905",
    "CRSDepTime": "900", "ArrTime": "1110", "CRSArrTime": "1100", "UniqueCarrier": "QX",
    "FlightNum": "123", "TailNum": "N1", "ActualElapsedTime": "125", "CRSElapsedTime": "120",
    "AirTime": "100", "ArrDelay": "10", "DepDelay": "5", "Origin": "AAA", "Dest": "BBB",
    "Distance": "700", "TaxiIn": "5", "TaxiOut": "15", "Cancelled": "0", "CancellationCode": None,
    "Diverted": "0", "CarrierDelay": "NA", "WeatherDelay": "NA", "NASDelay": "NA",
    "SecurityDelay": "NA", "LateAircraftDelay": "NA",
}


def flight(**changes) -> tuple:
    row = dict(VALID)
    row.update(changes)
    return tuple(row[c] for c in FLIGHT_COLUMNS)


def flights_df(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)
