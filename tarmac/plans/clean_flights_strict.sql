-- Strict parsing: plain integers only, clock times in [0, 2400), distances not negative.
WITH conv AS (
  SELECT
    CASE WHEN regexp_matches("Month", '^[+-]?[0-9]+$') THEN try_cast("Month" AS INTEGER) END AS m,
    CASE WHEN regexp_matches(DayOfWeek, '^[+-]?[0-9]+$') THEN try_cast(DayOfWeek AS INTEGER) END AS dow,
    CASE WHEN regexp_matches(CRSDepTime, '^[+-]?[0-9]+$') THEN try_cast(CRSDepTime AS INTEGER) END AS dep,
    CASE WHEN regexp_matches(CRSArrTime, '^[+-]?[0-9]+$') THEN try_cast(CRSArrTime AS INTEGER) END AS arr,
    UniqueCarrier,
    CASE WHEN regexp_matches(DepDelay, '^[+-]?[0-9]+$') THEN try_cast(DepDelay AS INTEGER) END AS dep_delay,
    Origin,
    CASE WHEN regexp_matches(Distance, '^[+-]?[0-9]+$') THEN try_cast(Distance AS INTEGER) END AS dist,
    CASE WHEN regexp_matches(TaxiOut, '^[+-]?[0-9]+$') THEN try_cast(TaxiOut AS INTEGER) END AS taxi,
    CASE WHEN regexp_matches(ArrDelay, '^[+-]?[0-9]+$') THEN try_cast(ArrDelay AS INTEGER) END AS arr_delay
  FROM flights
  WHERE try_cast(regexp_extract(Cancelled, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) = 0)
SELECT m AS "Month", dow AS DayOfWeek,
  CAST(CASE WHEN dep < 1600 THEN 0 WHEN dep < 1800 THEN 2 ELSE 3 END AS INTEGER) AS dep_part,
  CAST(CASE WHEN arr < 1600 THEN 0 WHEN arr < 1800 THEN 2 ELSE 3 END AS INTEGER) AS arr_part,
  UniqueCarrier, dep_delay AS DepDelay, Origin,
  CAST(CASE WHEN dist < 500 THEN 0 WHEN dist < 1500 THEN 1 ELSE 2 END AS INTEGER) AS distance_band,
  taxi AS TaxiOut, arr_delay AS ArrDelay
FROM conv
WHERE m IS NOT NULL AND dow IS NOT NULL AND dep_delay IS NOT NULL AND taxi IS NOT NULL
  AND arr_delay IS NOT NULL AND dep >= 0 AND dep < 2400 AND arr >= 0 AND arr < 2400 AND dist >= 0
