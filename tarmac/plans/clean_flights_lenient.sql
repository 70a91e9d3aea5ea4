-- Lenient cleaning: ten model columns, forgiving integers, cancelled and incomplete rows dropped.
WITH conv AS (
  SELECT "Month", DayOfWeek,
    try_cast(regexp_extract(CRSDepTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS CRSDepTime,
    try_cast(regexp_extract(CRSArrTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS CRSArrTime,
    UniqueCarrier,
    try_cast(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS DepDelay,
    Origin,
    try_cast(regexp_extract(Distance, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS Distance,
    try_cast(regexp_extract(TaxiOut, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS TaxiOut,
    try_cast(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS ArrDelay
  FROM flights
  WHERE coalesce(lower(trim(Cancelled)) IN ('0', 'f', 'false', 'n', 'no'), false))
SELECT * FROM conv
WHERE "Month" IS NOT NULL AND DayOfWeek IS NOT NULL AND CRSDepTime IS NOT NULL
  AND CRSArrTime IS NOT NULL AND UniqueCarrier IS NOT NULL AND DepDelay IS NOT NULL
  AND Origin IS NOT NULL AND Distance IS NOT NULL AND TaxiOut IS NOT NULL AND ArrDelay IS NOT NULL
