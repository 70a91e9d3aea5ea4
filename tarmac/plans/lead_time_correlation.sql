-- Correlation of lead time and nights: resort hotel, August 2016, not cancelled.
WITH clean AS (
  SELECT hotel, CAST(lead_time AS DOUBLE) AS x,
         CAST(stays_in_weekend_nights + stays_in_week_nights AS DOUBLE) AS y
  FROM bookings
  WHERE adults + children + babies > 0
    AND stays_in_weekend_nights + stays_in_week_nights > 0
    AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO')
    AND hotel = 'Resort Hotel' AND arrival_date_year = 2016
    AND arrival_date_month = 'August' AND is_canceled = 0)
SELECT hotel, count(*) AS bookings,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r
FROM clean GROUP BY hotel
