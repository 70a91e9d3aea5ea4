-- Raw flight rows per cleaning outcome under both profiles.
WITH conv AS (
  SELECT
    coalesce(lower(trim(Cancelled)) IN ('0', 'f', 'false', 'n', 'no'), false) AS lenient_ok,
    coalesce(try_cast(regexp_extract(Cancelled, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) = 0, false) AS strict_ok,
    ("Month" IS NULL OR DayOfWeek IS NULL OR UniqueCarrier IS NULL OR Origin IS NULL
     OR try_cast(regexp_extract(CRSDepTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL
     OR try_cast(regexp_extract(CRSArrTime, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL
     OR try_cast(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL
     OR try_cast(regexp_extract(Distance, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL
     OR try_cast(regexp_extract(TaxiOut, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL
     OR try_cast(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) IS NULL) AS lenient_gap,
    CASE WHEN regexp_matches("Month", '^[+-]?[0-9]+$') THEN try_cast("Month" AS INTEGER) END AS m,
    CASE WHEN regexp_matches(DayOfWeek, '^[+-]?[0-9]+$') THEN try_cast(DayOfWeek AS INTEGER) END AS dow,
    CASE WHEN regexp_matches(CRSDepTime, '^[+-]?[0-9]+$') THEN try_cast(CRSDepTime AS INTEGER) END AS dep,
    CASE WHEN regexp_matches(CRSArrTime, '^[+-]?[0-9]+$') THEN try_cast(CRSArrTime AS INTEGER) END AS arr,
    CASE WHEN regexp_matches(DepDelay, '^[+-]?[0-9]+$') THEN try_cast(DepDelay AS INTEGER) END AS dep_delay,
    CASE WHEN regexp_matches(Distance, '^[+-]?[0-9]+$') THEN try_cast(Distance AS INTEGER) END AS dist,
    CASE WHEN regexp_matches(TaxiOut, '^[+-]?[0-9]+$') THEN try_cast(TaxiOut AS INTEGER) END AS taxi,
    CASE WHEN regexp_matches(ArrDelay, '^[+-]?[0-9]+$') THEN try_cast(ArrDelay AS INTEGER) END AS arr_delay
  FROM flights),
judged AS (
  SELECT CASE WHEN NOT lenient_ok THEN 'cancelled' WHEN lenient_gap THEN 'incomplete' ELSE 'kept' END AS lenient,
         CASE WHEN NOT strict_ok THEN 'cancelled'
              WHEN m IS NULL OR dow IS NULL OR dep_delay IS NULL OR taxi IS NULL OR arr_delay IS NULL
                OR dep IS NULL OR dep < 0 OR dep >= 2400 OR arr IS NULL OR arr < 0 OR arr >= 2400
                OR dist IS NULL OR dist < 0 THEN 'malformed'
              ELSE 'kept' END AS strict
  FROM conv)
SELECT 'lenient' AS profile, lenient AS outcome, count(*) AS "rows" FROM judged GROUP BY lenient
UNION ALL
SELECT 'strict', strict, count(*) FROM judged GROUP BY strict
