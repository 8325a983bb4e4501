-- Daily calendar between the first and last ISO match date.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(dates_1, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(dates_1, '%Y-%m-%d') AS DATE) END AS match_date FROM ball_by_ball
), b AS (SELECT min(match_date) AS lo, max(match_date) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b WHERE lo IS NOT NULL)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
  year(full_date) AS year, month(full_date) AS month_number, day(full_date) AS day_of_month,
  dayofweek(full_date) AS day_of_week_number, dayofyear(full_date) AS day_of_year,
  weekofyear(full_date) AS week_of_year, quarter(full_date) AS quarter_of_year,
  strftime(full_date, '%A') AS day_name, strftime(full_date, '%B') AS month_name
FROM days
