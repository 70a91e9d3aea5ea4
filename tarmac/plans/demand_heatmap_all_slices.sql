-- Heatmap cells for every hotel, year and cancellation choice, 'All' included.
WITH clean AS (
  SELECT hotel, arrival_date_year AS "Year", is_canceled, arrival_date_month AS "Month",
         arrival_date_day_of_month AS "Day", adults + children + babies AS guests,
         stays_in_weekend_nights + stays_in_week_nights AS nights
  FROM bookings
  WHERE adults + children + babies > 0
    AND stays_in_weekend_nights + stays_in_week_nights > 0
    AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO'))
SELECT CASE WHEN grouping(hotel) = 1 THEN 'All' ELSE hotel END AS hotel_slice,
       CASE WHEN grouping("Year") = 1 THEN 'All' ELSE CAST("Year" AS VARCHAR) END AS year_slice,
       CASE WHEN grouping(is_canceled) = 1 THEN 'All' ELSE CAST(is_canceled AS VARCHAR) END AS cancel_slice,
       "Month", "Day", count(*) AS reservations, CAST(sum(guests) AS BIGINT) AS guests,
       CAST(sum(nights) AS BIGINT) AS nights
FROM clean
GROUP BY GROUPING SETS (
  ("Month", "Day"), (hotel, "Month", "Day"), ("Year", "Month", "Day"),
  (hotel, "Year", "Month", "Day"), (is_canceled, "Month", "Day"),
  (hotel, is_canceled, "Month", "Day"), ("Year", is_canceled, "Month", "Day"),
  (hotel, "Year", is_canceled, "Month", "Day"))
