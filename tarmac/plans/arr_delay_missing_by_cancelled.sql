-- Unusable arrival delays per raw cancelled and diverted flag pair.
SELECT Cancelled, Diverted, count(*) AS "rows",
  CAST(sum(CASE WHEN try_cast(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS arr_delay_missing
FROM flights GROUP BY Cancelled, Diverted
