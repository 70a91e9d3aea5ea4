-- Bookings made, cancelled and on the books per hotel, arrival month and days before arrival.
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
dated AS (
  SELECT hotel, date_trunc('month', arrival)::DATE AS month, guests, is_canceled, lead_time,
    least(lead_time, arrival - coalesce(try_strptime(status_date, '%Y-%m-%d'),
                                        try_strptime(status_date, '%d/%m/%Y'))::DATE) AS left_on
  FROM clean WHERE arrival IS NOT NULL AND lead_time IS NOT NULL AND is_canceled IN (0, 1)),
used AS (SELECT * FROM dated WHERE is_canceled = 0 OR left_on IS NOT NULL),
changes AS (
  SELECT hotel, month, lead_time AS days_before, 1 AS made, 0 AS cancelled, guests FROM used
  UNION ALL SELECT hotel, month, left_on, 0, 1, -guests FROM used WHERE is_canceled = 1),
daily AS (SELECT hotel, month, days_before, sum(made) AS made, sum(cancelled) AS cancelled, sum(guests) AS guests
  FROM changes GROUP BY ALL)
SELECT hotel, month, days_before, CAST(made AS BIGINT) AS made, CAST(cancelled AS BIGINT) AS cancelled,
  CAST(sum(made - cancelled) OVER w AS BIGINT) AS on_books, CAST(sum(guests) OVER w AS BIGINT) AS guests
FROM daily WINDOW w AS (PARTITION BY hotel, month ORDER BY days_before DESC)
