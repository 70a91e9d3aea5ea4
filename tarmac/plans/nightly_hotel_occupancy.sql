-- Stays and guests in house on each night: one row per stay and night, counted.
WITH clean AS (
  SELECT hotel, is_canceled, lead_time, reservation_status_date AS status_date,
    adults + children + babies AS guests, stays_in_weekend_nights + stays_in_week_nights AS nights,
    try_cast(format('{:04d}-{:02d}-{:02d}', arrival_date_year,
      list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september',
                     'october', 'november', 'december'], lower(arrival_date_month)),
      arrival_date_day_of_month) AS DATE) AS arrival
  FROM bookings
  WHERE adults + children + babies > 0 AND stays_in_weekend_nights + stays_in_week_nights > 0
    AND distribution_channel IN ('Corporate', 'Direct', 'GDS', 'TA/TO')),
nights AS (
  SELECT hotel, guests, CAST(unnest(generate_series(arrival, arrival + CAST(nights - 1 AS INTEGER), INTERVAL 1 DAY))
    AS DATE) AS date
  FROM clean WHERE is_canceled = 0 AND arrival IS NOT NULL)
SELECT hotel, date, count(*) AS stays, CAST(sum(guests) AS BIGINT) AS guests FROM nights GROUP BY hotel, date
