-- Bookings per hotel, 30-day lead-time bin and nights over all clean bookings.
SELECT hotel, CAST(floor(lead_time / 30.0) * 30 AS INTEGER) AS lead_bin,
       CAST(stays_in_weekend_nights + stays_in_week_nights AS INTEGER) AS nights,
       count(*) AS bookings
FROM bookings
WHERE adults + children + babies > 0
  AND stays_in_weekend_nights + stays_in_week_nights > 0
  AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO')
GROUP BY 1, 2, 3
