-- Final heatmap totals of the streaming job over all clean bookings.
SELECT hotel, arrival_date_year AS "Year", arrival_date_month AS "Month",
       arrival_date_day_of_month AS "Day", is_canceled, count(*) AS reservations,
       CAST(sum(adults + children + babies) AS BIGINT) AS guests,
       CAST(sum(stays_in_weekend_nights + stays_in_week_nights) AS BIGINT) AS nights
FROM bookings
WHERE adults + children + babies > 0
  AND stays_in_weekend_nights + stays_in_week_nights > 0
  AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO')
GROUP BY 1, 2, 3, 4, 5
