-- Monthly bookings per channel, market segment and customer type: all hotels, 2016, not cancelled.
WITH clean AS (
  SELECT arrival_date_year AS "Year", arrival_date_month AS "Month",
         distribution_channel, market_segment, customer_type
  FROM bookings
  WHERE adults + children + babies > 0
    AND stays_in_weekend_nights + stays_in_week_nights > 0
    AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO')
    AND arrival_date_year = 2016 AND is_canceled = 0),
long AS (
  SELECT 'Origin' AS kind, "Year", "Month", distribution_channel AS category FROM clean
  UNION ALL SELECT 'Market', "Year", "Month", market_segment FROM clean
  UNION ALL SELECT 'Customer', "Year", "Month", customer_type FROM clean),
counts AS (SELECT kind, "Year", "Month", category, count(*) AS bookings FROM long
           GROUP BY kind, "Year", "Month", category),
numbered AS (SELECT *, list_position(['january', 'february', 'march', 'april', 'may', 'june',
                      'july', 'august', 'september', 'october', 'november', 'december'],
                      lower("Month")) AS month_no FROM counts)
SELECT kind, "Year", "Month", category,
       CASE WHEN month_no IS NOT NULL THEN make_date("Year", month_no, 1) END AS date, bookings
FROM numbered
