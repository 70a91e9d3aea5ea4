-- Lead time versus nights points: resort hotel, August 2016, not cancelled.
SELECT lead_time, CAST(stays_in_weekend_nights + stays_in_week_nights AS INTEGER) AS nights, hotel,
       CAST(adults + children + babies AS INTEGER) AS guests,
       'Guests:  ' || (adults + children + babies) || ' <br>Date: ' || arrival_date_day_of_month
         || '-' || arrival_date_month || '-' || arrival_date_year AS label
FROM bookings
WHERE adults + children + babies > 0
  AND stays_in_weekend_nights + stays_in_week_nights > 0
  AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO')
  AND hotel = 'Resort Hotel' AND arrival_date_year = 2016
  AND arrival_date_month = 'August' AND is_canceled = 0
