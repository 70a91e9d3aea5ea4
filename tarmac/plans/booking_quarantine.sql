-- Raw bookings dropped by cleaning, unchanged, with the first failing rule.
SELECT * FROM (
  SELECT *,
    CASE WHEN coalesce(adults + children + babies > 0, false) = false THEN 'no_guests'
         WHEN coalesce(stays_in_weekend_nights + stays_in_week_nights > 0, false) = false THEN 'no_nights'
         WHEN coalesce(distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO'), false) = false THEN 'channel'
    END AS reason
  FROM bookings) t
WHERE reason IS NOT NULL
