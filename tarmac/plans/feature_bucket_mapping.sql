-- Raw time and distance texts with their lenient and strict buckets.
WITH long AS (
  SELECT 'dep_time' AS kind, CRSDepTime AS raw FROM flights
  UNION ALL SELECT 'arr_time', CRSArrTime FROM flights
  UNION ALL SELECT 'distance', Distance FROM flights),
counts AS (SELECT kind, raw, count(*) AS "rows" FROM long GROUP BY kind, raw),
vals AS (SELECT *, try_cast(regexp_extract(raw, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS lv, CASE WHEN regexp_matches(raw, '^[+-]?[0-9]+$') THEN try_cast(raw AS INTEGER) END AS sv FROM counts)
SELECT kind, raw,
  CAST(CASE WHEN lv IS NULL THEN NULL
       WHEN kind = 'distance' THEN CASE WHEN lv < 500 THEN 0 WHEN lv < 1500 THEN 1 ELSE 2 END
       ELSE CASE WHEN lv < 600 THEN 0 WHEN lv < 1200 THEN 1 WHEN lv < 1800 THEN 2 ELSE 3 END END AS INTEGER) AS lenient,
  CAST(CASE WHEN sv IS NULL THEN NULL
       WHEN kind = 'distance' THEN CASE WHEN sv < 0 THEN NULL WHEN sv < 500 THEN 0 WHEN sv < 1500 THEN 1 ELSE 2 END
       ELSE CASE WHEN sv < 0 OR sv >= 2400 THEN NULL WHEN sv < 1600 THEN 0 WHEN sv < 1800 THEN 2 ELSE 3 END END AS INTEGER) AS strict,
  "rows"
FROM vals
