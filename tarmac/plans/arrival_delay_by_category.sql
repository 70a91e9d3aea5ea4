-- Arrival delay count, mean and spread per categorical feature value.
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
counts AS (SELECT Origin, count(*) AS flights FROM lenient GROUP BY Origin),
features AS (
  SELECT l."Month", l.DayOfWeek, l.UniqueCarrier, l.DepDelay, l.TaxiOut, l.ArrDelay,
    CAST(CASE WHEN CRSDepTime < 600 THEN 0 WHEN CRSDepTime < 1200 THEN 1 WHEN CRSDepTime < 1800 THEN 2 ELSE 3 END AS INTEGER) AS dep_part,
    CAST(CASE WHEN CRSArrTime < 600 THEN 0 WHEN CRSArrTime < 1200 THEN 1 WHEN CRSArrTime < 1800 THEN 2 ELSE 3 END AS INTEGER) AS arr_part,
    CAST(CASE WHEN Distance < 500 THEN 0 WHEN Distance < 1500 THEN 1 ELSE 2 END AS INTEGER) AS distance_band,
    CAST(CASE WHEN c.flights < 25000 THEN 0 WHEN c.flights < 50000 THEN 1 WHEN c.flights < 150000 THEN 2 ELSE 3 END AS INTEGER) AS origin_class
  FROM lenient l JOIN counts c ON l.Origin = c.Origin),
long AS (
  SELECT 'Month' AS "column", "Month" AS value, ArrDelay FROM features
  UNION ALL SELECT 'DayOfWeek', DayOfWeek, ArrDelay FROM features
  UNION ALL SELECT 'UniqueCarrier', UniqueCarrier, ArrDelay FROM features
  UNION ALL SELECT 'dep_part', CAST(dep_part AS VARCHAR), ArrDelay FROM features
  UNION ALL SELECT 'arr_part', CAST(arr_part AS VARCHAR), ArrDelay FROM features
  UNION ALL SELECT 'distance_band', CAST(distance_band AS VARCHAR), ArrDelay FROM features
  UNION ALL SELECT 'origin_class', CAST(origin_class AS VARCHAR), ArrDelay FROM features)
SELECT "column", value, count(*) AS flights, avg(CAST(ArrDelay AS DOUBLE)) AS mean_arr_delay,
       stddev_samp(CAST(ArrDelay AS DOUBLE)) AS stddev_arr_delay
FROM long GROUP BY "column", value
