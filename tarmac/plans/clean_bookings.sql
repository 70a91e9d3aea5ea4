-- Clean bookings: guests and nights derived, empty stays and unknown channels dropped.
SELECT hotel, arrival_date_year AS "Year", arrival_date_month AS "Month",
       arrival_date_day_of_month AS "Day", is_canceled,
       CAST(adults + children + babies AS INTEGER) AS guests,
       CAST(stays_in_weekend_nights + stays_in_week_nights AS INTEGER) AS nights,
       market_segment AS market, distribution_channel AS distribution,
       customer_type AS customer, lead_time, reservation_status_date AS status_date
FROM bookings
WHERE adults + children + babies > 0
  AND stays_in_weekend_nights + stays_in_week_nights > 0
  AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO')
