-- Raw flight rows per (kept by lenient, kept by strict) pair.
WITH conv AS (
  SELECT
    coalesce(lower(trim(Cancelled)) IN ('0', 'f', 'false', 'n', 'no'), false)
    AND "Month" IS NOT NULL AND DayOfWeek IS NOT NULL AND UniqueCarrier IS NOT NULL AND Origin IS NOT NULL
    AND try_cast(regexp_extract(CRSDepTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NOT NULL
    AND try_cast(regexp_extract(CRSArrTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NOT NULL
    AND try_cast(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NOT NULL
    AND try_cast(regexp_extract(Distance, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NOT NULL
    AND try_cast(regexp_extract(TaxiOut, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NOT NULL
    AND try_cast(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NOT NULL
      AS kept_lenient,
    coalesce(try_cast(regexp_extract(Cancelled, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) = 0, false) AS strict_ok,
    CASE WHEN regexp_matches("Month", '^[+-]?[0-9]+$') THEN try_cast("Month" AS INTEGER) END AS m,
    CASE WHEN regexp_matches(DayOfWeek, '^[+-]?[0-9]+$') THEN try_cast(DayOfWeek AS INTEGER) END AS dow,
    CASE WHEN regexp_matches(CRSDepTime, '^[+-]?[0-9]+$') THEN try_cast(CRSDepTime AS INTEGER) END AS dep,
    CASE WHEN regexp_matches(CRSArrTime, '^[+-]?[0-9]+$') THEN try_cast(CRSArrTime AS INTEGER) END AS arr,
    CASE WHEN regexp_matches(DepDelay, '^[+-]?[0-9]+$') THEN try_cast(DepDelay AS INTEGER) END AS dep_delay,
    CASE WHEN regexp_matches(Distance, '^[+-]?[0-9]+$') THEN try_cast(Distance AS INTEGER) END AS dist,
    CASE WHEN regexp_matches(TaxiOut, '^[+-]?[0-9]+$') THEN try_cast(TaxiOut AS INTEGER) END AS taxi,
    CASE WHEN regexp_matches(ArrDelay, '^[+-]?[0-9]+$') THEN try_cast(ArrDelay AS INTEGER) END AS arr_delay
  FROM flights)
SELECT kept_lenient,
  coalesce(strict_ok AND m IS NOT NULL AND dow IS NOT NULL AND dep_delay IS NOT NULL AND taxi IS NOT NULL
    AND arr_delay IS NOT NULL AND dep >= 0 AND dep < 2400 AND arr >= 0 AND arr < 2400 AND dist >= 0, false)
    AS kept_strict,
  count(*) AS "rows"
FROM conv GROUP BY 1, 2
