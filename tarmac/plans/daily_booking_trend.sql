-- Daily bookings per distribution channel in August 2016, all hotels, not cancelled.
WITH clean AS (
  SELECT arrival_date_year AS "Year", arrival_date_month AS "Month",
         arrival_date_day_of_month AS "Day", distribution_channel AS category
  FROM bookings
  WHERE adults + children + babies > 0
    AND stays_in_weekend_nights + stays_in_week_nights > 0
    AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO')
    AND arrival_date_year = 2016 AND is_canceled = 0 AND arrival_date_month = 'August'),
counts AS (SELECT "Year", "Month", "Day", category, count(*) AS bookings FROM clean
           GROUP BY "Year", "Month", "Day", category),
numbered AS (SELECT *, list_position(['january', 'february', 'march', 'april', 'may', 'june',
                      'july', 'august', 'september', 'october', 'november', 'december'],
                      lower("Month")) AS month_no FROM counts)
SELECT "Year", "Month", "Day", category,
       CASE WHEN month_no IS NOT NULL AND "Day" BETWEEN 1 AND day(last_day(make_date("Year", month_no, 1)))
            THEN make_date("Year", month_no, "Day") END AS date,
       bookings
FROM numbered
