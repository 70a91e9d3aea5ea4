-- Sorted levels of the booking dimensions, numbered from 1, with row counts.
WITH clean AS (
  SELECT hotel, CAST(is_canceled AS VARCHAR) AS is_canceled,
         CAST(arrival_date_day_of_month AS VARCHAR) AS "Day", market_segment AS market,
         distribution_channel AS distribution, customer_type AS customer
  FROM bookings
  WHERE adults + children + babies > 0
    AND stays_in_weekend_nights + stays_in_week_nights > 0
    AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO')),
long AS (
  SELECT 'hotel' AS "column", hotel AS value FROM clean
  UNION ALL SELECT 'is_canceled', is_canceled FROM clean
  UNION ALL SELECT 'Day', "Day" FROM clean
  UNION ALL SELECT 'market', market FROM clean
  UNION ALL SELECT 'distribution', distribution FROM clean
  UNION ALL SELECT 'customer', customer FROM clean),
counts AS (
  SELECT "column", value, count(*) AS "rows" FROM long WHERE value IS NOT NULL
  GROUP BY "column", value)
SELECT "column", value,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY
       CASE WHEN "column" IN ('is_canceled', 'Day') THEN CAST(value AS BIGINT) END NULLS LAST,
       value COLLATE "C") AS INTEGER) AS level,
  "rows"
FROM counts
