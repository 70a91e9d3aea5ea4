-- Distinct years and month texts of clean bookings, with calendar positions.
WITH clean AS (
  SELECT arrival_date_year AS y, arrival_date_month AS m FROM bookings
  WHERE adults + children + babies > 0
    AND stays_in_weekend_nights + stays_in_week_nights > 0
    AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO'))
SELECT DISTINCT 'year' AS kind, CAST(y AS VARCHAR) AS value, CAST(y AS INTEGER) AS ordinal
FROM clean WHERE y IS NOT NULL
UNION ALL
SELECT DISTINCT 'month', m,
  CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                      'September', 'October', 'November', 'December'], m) AS INTEGER)
FROM clean WHERE m IS NOT NULL
