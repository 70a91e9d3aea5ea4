-- Flights and mean arrival delay per aircraft type, by the latest record of each tail number that states one.
WITH conv AS (
  SELECT TailNum, UniqueCarrier, Origin,
    try_cast(regexp_extract(CRSDepTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS CRSDepTime,
    try_cast(regexp_extract(CRSArrTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS CRSArrTime,
    try_cast(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS DepDelay,
    try_cast(regexp_extract(Distance, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS Distance,
    try_cast(regexp_extract(TaxiOut, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS TaxiOut,
    try_cast(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS ArrDelay
  FROM flights
  WHERE coalesce(lower(trim(Cancelled)) IN ('0', 'f', 'false', 'n', 'no'), false)
    AND "Month" IS NOT NULL AND DayOfWeek IS NOT NULL),
clean AS (SELECT * FROM conv
  WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL
    AND DepDelay IS NOT NULL AND Distance IS NOT NULL AND TaxiOut IS NOT NULL AND ArrDelay IS NOT NULL),
types AS (
  SELECT tail_num, aircraft_type FROM aircraft WHERE aircraft_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tail_num ORDER BY recorded_on DESC, record_id DESC) = 1)
SELECT aircraft_type, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay
FROM clean LEFT JOIN types ON TailNum = tail_num
GROUP BY aircraft_type
