-- Final daily summary of the streaming job: clean flights per real calendar date.
WITH conv AS (
  SELECT try_cast(regexp_extract("Year", '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS y, try_cast(regexp_extract("Month", '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS m, try_cast(regexp_extract(DayofMonth, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS d, "Month", DayOfWeek,
    UniqueCarrier, Origin, try_cast(regexp_extract(CRSDepTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS dep, try_cast(regexp_extract(CRSArrTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS arr,
    try_cast(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS dep_delay, try_cast(regexp_extract(Distance, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS dist, try_cast(regexp_extract(TaxiOut, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS taxi,
    try_cast(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS arr_delay
  FROM flights
  WHERE coalesce(lower(trim(Cancelled)) IN ('0', 'f', 'false', 'n', 'no'), false)),
kept AS (
  SELECT *, CASE WHEN m BETWEEN 1 AND 12 AND y BETWEEN 1 AND 9999
                  AND d BETWEEN 1 AND day(last_day(make_date(y, m, 1)))
                 THEN make_date(y, m, d) END AS flight_date
  FROM conv
  WHERE "Month" IS NOT NULL AND DayOfWeek IS NOT NULL AND UniqueCarrier IS NOT NULL
    AND Origin IS NOT NULL AND dep IS NOT NULL AND arr IS NOT NULL AND dep_delay IS NOT NULL
    AND dist IS NOT NULL AND taxi IS NOT NULL AND arr_delay IS NOT NULL)
SELECT flight_date, count(*) AS flights, avg(CAST(arr_delay AS DOUBLE)) AS mean_arr_delay
FROM kept WHERE flight_date IS NOT NULL GROUP BY flight_date
