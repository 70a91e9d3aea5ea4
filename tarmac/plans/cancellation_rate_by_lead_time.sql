-- Share of cancelled bookings per hotel and 30-day lead-time bin, over clean bookings.
WITH clean AS (
  SELECT hotel, lead_time, is_canceled FROM bookings
  WHERE adults + children + babies > 0
    AND stays_in_weekend_nights + stays_in_week_nights > 0
    AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO'))
SELECT hotel, CAST(floor(lead_time / 30.0) * 30 AS INTEGER) AS lead_bin, count(*) AS bookings,
       CAST(sum(CASE WHEN is_canceled = 1 THEN 1 ELSE 0 END) AS BIGINT) AS cancelled,
       sum(CASE WHEN is_canceled = 1 THEN 1 ELSE 0 END) / count(*) AS cancel_rate
FROM clean GROUP BY 1, 2
