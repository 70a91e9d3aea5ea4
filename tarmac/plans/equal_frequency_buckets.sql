-- Buckets of equal size learnt from all years but the latest, applied to the latest.
WITH conv AS (
  SELECT try_cast(regexp_extract("Year", '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS y, UniqueCarrier, Origin,
    try_cast(regexp_extract(CRSDepTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS CRSDepTime,
    try_cast(regexp_extract(CRSArrTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS CRSArrTime,
    try_cast(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS DepDelay,
    try_cast(regexp_extract(Distance, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS Distance,
    try_cast(regexp_extract(TaxiOut, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS TaxiOut,
    try_cast(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS ArrDelay
  FROM flights
  WHERE coalesce(lower(trim(Cancelled)) IN ('0', 'f', 'false', 'n', 'no'), false)
    AND "Month" IS NOT NULL AND DayOfWeek IS NOT NULL),
clean AS (SELECT *, y = max(y) OVER () AS latest FROM conv
  WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL
    AND DepDelay IS NOT NULL AND Distance IS NOT NULL AND TaxiOut IS NOT NULL AND ArrDelay IS NOT NULL AND y IS NOT NULL),
long AS (
  SELECT 'CRSDepTime' AS feature, 4 AS b, CRSDepTime AS v, latest, ArrDelay FROM clean
  UNION ALL SELECT 'CRSArrTime', 4, CRSArrTime, latest, ArrDelay FROM clean
  UNION ALL SELECT 'Distance', 3, Distance, latest, ArrDelay FROM clean),
learned AS (SELECT feature, b, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS place,
    count(*) OVER (PARTITION BY feature) AS n, min(v) OVER (PARTITION BY feature) AS lowest
  FROM long WHERE NOT latest),
edges AS (SELECT DISTINCT feature, v AS edge FROM learned, range(1, 4) AS r(i)
  WHERE i < b AND place = (i * n + b - 1) // b AND v > lowest),
placed AS (SELECT l.*, (SELECT count(*) FROM edges e WHERE e.feature = l.feature AND e.edge <= l.v) AS bucket
  FROM long l WHERE l.feature IN (SELECT feature FROM learned)),
counted AS (SELECT feature, bucket, count(*) FILTER (NOT latest) AS learned_rows,
    count(*) FILTER (latest) AS applied_rows, avg(ArrDelay) FILTER (latest) AS mean_arr_delay
  FROM placed GROUP BY feature, bucket),
numbered AS (SELECT feature, edge, row_number() OVER (PARTITION BY feature ORDER BY edge) AS i FROM edges)
SELECT c.feature, bucket, l.edge AS lower, u.edge AS upper, learned_rows, applied_rows, mean_arr_delay
FROM counted c LEFT JOIN numbered l ON l.feature = c.feature AND l.i = bucket
  LEFT JOIN numbered u ON u.feature = c.feature AND u.i = bucket + 1
