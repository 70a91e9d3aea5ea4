-- Correlation of arrival delay with each numeric flight variable.
WITH lenient AS (
  SELECT * FROM (
    SELECT "Month", DayOfWeek, try_cast(regexp_extract(CRSDepTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS CRSDepTime, try_cast(regexp_extract(CRSArrTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS CRSArrTime,
      UniqueCarrier, try_cast(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS DepDelay, Origin, try_cast(regexp_extract(Distance, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS Distance,
      try_cast(regexp_extract(TaxiOut, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS TaxiOut, try_cast(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS ArrDelay
    FROM flights
    WHERE coalesce(lower(trim(Cancelled)) IN ('0', 'f', 'false', 'n', 'no'), false)) c
  WHERE "Month" IS NOT NULL AND DayOfWeek IS NOT NULL AND CRSDepTime IS NOT NULL
    AND CRSArrTime IS NOT NULL AND UniqueCarrier IS NOT NULL AND DepDelay IS NOT NULL
    AND Origin IS NOT NULL AND Distance IS NOT NULL AND TaxiOut IS NOT NULL AND ArrDelay IS NOT NULL),
d AS (SELECT CAST(ArrDelay AS DOUBLE) AS y, CAST(DepDelay AS DOUBLE) AS dep_delay,
             CAST(TaxiOut AS DOUBLE) AS taxi_out, CAST(Distance AS DOUBLE) AS distance,
             CAST(CRSDepTime AS DOUBLE) AS dep_time, CAST(CRSArrTime AS DOUBLE) AS arr_time FROM lenient)
SELECT 'DepDelay' AS feature, count(*) AS n, covar_samp(dep_delay, y) / nullif(stddev_samp(dep_delay) * stddev_samp(y), 0) AS r FROM d
UNION ALL SELECT 'TaxiOut', count(*), covar_samp(taxi_out, y) / nullif(stddev_samp(taxi_out) * stddev_samp(y), 0) FROM d
UNION ALL SELECT 'Distance', count(*), covar_samp(distance, y) / nullif(stddev_samp(distance) * stddev_samp(y), 0) FROM d
UNION ALL SELECT 'CRSDepTime', count(*), covar_samp(dep_time, y) / nullif(stddev_samp(dep_time) * stddev_samp(y), 0) FROM d
UNION ALL SELECT 'CRSArrTime', count(*), covar_samp(arr_time, y) / nullif(stddev_samp(arr_time) * stddev_samp(y), 0) FROM d
