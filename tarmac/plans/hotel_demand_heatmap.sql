-- Demand heatmap: all hotels, 2016, not cancelled, measured in guests.
WITH clean AS (
  SELECT arrival_date_month AS "Month", arrival_date_day_of_month AS "Day",
         adults + children + babies AS guests,
         stays_in_weekend_nights + stays_in_week_nights AS nights
  FROM bookings
  WHERE adults + children + babies > 0
    AND stays_in_weekend_nights + stays_in_week_nights > 0
    AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO')
    AND arrival_date_year = 2016 AND is_canceled = 0),
cells AS (
  SELECT "Month", "Day", count(*) AS reservations, CAST(sum(guests) AS BIGINT) AS guests,
         CAST(sum(nights) AS BIGINT) AS nights
  FROM clean GROUP BY "Month", "Day")
SELECT "Month",
  CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                      'September', 'October', 'November', 'December'], "Month") AS INTEGER) AS month_no,
  "Day", reservations, guests, nights, guests AS value,
  "Month" || ' ' || "Day" || chr(10) || 'Reservations: ' || reservations || chr(10) ||
  'Guests: ' || guests || chr(10) || 'Nights: ' || nights || chr(10) AS label
FROM cells
