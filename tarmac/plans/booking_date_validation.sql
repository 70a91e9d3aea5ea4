-- Raw arrival dates that do not exist, with the reason and the number of bookings.
WITH triples AS (
  SELECT arrival_date_year, arrival_date_month, arrival_date_day_of_month, count(*) AS bookings,
    list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                   'September', 'October', 'November', 'December'], arrival_date_month) AS month_no
  FROM bookings GROUP BY 1, 2, 3),
judged AS (
  SELECT *, CASE WHEN month_no IS NULL THEN 'unknown_month'
                 WHEN arrival_date_day_of_month IS NULL
                   OR arrival_date_day_of_month < 1
                   OR arrival_date_day_of_month > day(last_day(make_date(arrival_date_year, month_no, 1)))
                 THEN 'no_such_day' END AS reason
  FROM triples)
SELECT arrival_date_year, arrival_date_month, arrival_date_day_of_month, reason, bookings
FROM judged WHERE reason IS NOT NULL
