-- Raw flights rejected by lenient cleaning, unchanged, with the reason.
WITH judged AS (
  SELECT *, coalesce(lower(trim(Cancelled)) IN ('0', 'f', 'false', 'n', 'no'), false) AS not_cancelled,
    coalesce(
    CASE WHEN "Month" IS NULL THEN 'Month' END,
    CASE WHEN DayOfWeek IS NULL THEN 'DayOfWeek' END,
    CASE WHEN try_cast(regexp_extract(CRSDepTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL THEN 'CRSDepTime' END,
    CASE WHEN try_cast(regexp_extract(CRSArrTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL THEN 'CRSArrTime' END,
    CASE WHEN UniqueCarrier IS NULL THEN 'UniqueCarrier' END,
    CASE WHEN try_cast(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL THEN 'DepDelay' END,
    CASE WHEN Origin IS NULL THEN 'Origin' END,
    CASE WHEN try_cast(regexp_extract(Distance, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL THEN 'Distance' END,
    CASE WHEN try_cast(regexp_extract(TaxiOut, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL THEN 'TaxiOut' END,
    CASE WHEN try_cast(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL THEN 'ArrDelay' END) AS gap
  FROM flights)
SELECT "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
  CASE WHEN NOT not_cancelled THEN 'cancelled' ELSE 'incomplete' END AS reason,
  CASE WHEN not_cancelled THEN gap END AS first_null
FROM judged WHERE NOT not_cancelled OR gap IS NOT NULL
