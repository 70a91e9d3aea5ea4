-- Nulls, 'NA' texts, distinct values and integer range of every raw flight column.
WITH long AS (
  SELECT 'Year' AS "column", "Year" AS value FROM flights
  UNION ALL SELECT 'Month' AS "column", "Month" AS value FROM flights
  UNION ALL SELECT 'DayofMonth' AS "column", "DayofMonth" AS value FROM flights
  UNION ALL SELECT 'DayOfWeek' AS "column", "DayOfWeek" AS value FROM flights
  UNION ALL SELECT 'DepTime' AS "column", "DepTime" AS value FROM flights
  UNION ALL SELECT 'CRSDepTime' AS "column", "CRSDepTime" AS value FROM flights
  UNION ALL SELECT 'ArrTime' AS "column", "ArrTime" AS value FROM flights
  UNION ALL SELECT 'CRSArrTime' AS "column", "CRSArrTime" AS value FROM flights
  UNION ALL SELECT 'UniqueCarrier' AS "column", "UniqueCarrier" AS value FROM flights
  UNION ALL SELECT 'FlightNum' AS "column", "FlightNum" AS value FROM flights
  UNION ALL SELECT 'TailNum' AS "column", "TailNum" AS value FROM flights
  UNION ALL SELECT 'ActualElapsedTime' AS "column", "ActualElapsedTime" AS value FROM flights
  UNION ALL SELECT 'CRSElapsedTime' AS "column", "CRSElapsedTime" AS value FROM flights
  UNION ALL SELECT 'AirTime' AS "column", "AirTime" AS value FROM flights
  UNION ALL SELECT 'ArrDelay' AS "column", "ArrDelay" AS value FROM flights
  UNION ALL SELECT 'DepDelay' AS "column", "DepDelay" AS value FROM flights
  UNION ALL SELECT 'Origin' AS "column", "Origin" AS value FROM flights
  UNION ALL SELECT 'Dest' AS "column", "Dest" AS value FROM flights
  UNION ALL SELECT 'Distance' AS "column", "Distance" AS value FROM flights
  UNION ALL SELECT 'TaxiIn' AS "column", "TaxiIn" AS value FROM flights
  UNION ALL SELECT 'TaxiOut' AS "column", "TaxiOut" AS value FROM flights
  UNION ALL SELECT 'Cancelled' AS "column", "Cancelled" AS value FROM flights
  UNION ALL SELECT 'CancellationCode' AS "column", "CancellationCode" AS value FROM flights
  UNION ALL SELECT 'Diverted' AS "column", "Diverted" AS value FROM flights
  UNION ALL SELECT 'CarrierDelay' AS "column", "CarrierDelay" AS value FROM flights
  UNION ALL SELECT 'WeatherDelay' AS "column", "WeatherDelay" AS value FROM flights
  UNION ALL SELECT 'NASDelay' AS "column", "NASDelay" AS value FROM flights
  UNION ALL SELECT 'SecurityDelay' AS "column", "SecurityDelay" AS value FROM flights
  UNION ALL SELECT 'LateAircraftDelay' AS "column", "LateAircraftDelay" AS value FROM flights),
vals AS (SELECT *, CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$') THEN try_cast(value AS BIGINT) END AS iv FROM long)
SELECT "column", count(*) AS "rows", count(*) - count(value) AS nulls,
  count(*) FILTER (WHERE value = 'NA') AS na_text, count(DISTINCT value) AS distinct_values,
  count(iv) AS integer_like, min(iv) AS min_int, max(iv) AS max_int
FROM vals GROUP BY "column"
