-- The arrival delay of the same aircraft's previous flight: by date, then scheduled time, then delay.
WITH conv AS (
  SELECT TailNum,
    try_cast(regexp_extract("Year", '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS y,
    try_cast(regexp_extract("Month", '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS m,
    try_cast(regexp_extract(DayofMonth, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS d, UniqueCarrier, Origin,
    try_cast(regexp_extract(CRSDepTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS CRSDepTime,
    try_cast(regexp_extract(CRSArrTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS CRSArrTime,
    try_cast(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS DepDelay,
    try_cast(regexp_extract(Distance, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS Distance,
    try_cast(regexp_extract(TaxiOut, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS TaxiOut,
    try_cast(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS ArrDelay
  FROM flights
  WHERE coalesce(lower(trim(Cancelled)) IN ('0', 'f', 'false', 'n', 'no'), false)
    AND "Month" IS NOT NULL AND DayOfWeek IS NOT NULL),
clean AS (SELECT *, CASE WHEN y BETWEEN 1 AND 9999 THEN try_cast(format('{:04d}-{:02d}-{:02d}', y, m, d) AS DATE) END
    AS flight_date,
    CASE WHEN TailNum NOT IN ('0', 'NA') THEN TailNum END AS tail FROM conv
  WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL
    AND DepDelay IS NOT NULL AND Distance IS NOT NULL AND TaxiOut IS NOT NULL AND ArrDelay IS NOT NULL),
times AS (SELECT tail, flight_date, CRSDepTime, max(ArrDelay) AS delay FROM clean
  WHERE tail IS NOT NULL AND flight_date IS NOT NULL GROUP BY ALL),
previous AS (SELECT tail, flight_date, CRSDepTime, lag(delay) OVER w AS prev_arr_delay,
    flight_date - lag(flight_date) OVER w AS days_between
  FROM times WINDOW w AS (PARTITION BY tail ORDER BY flight_date, CRSDepTime))
SELECT c.flight_date, c.CRSDepTime, TailNum, UniqueCarrier, Origin, ArrDelay, prev_arr_delay, days_between
FROM clean c LEFT JOIN previous p
  ON c.tail = p.tail AND c.flight_date = p.flight_date AND c.CRSDepTime = p.CRSDepTime
