-- Matches on every day of the match-date range.
WITH c AS ({dim_dates}),
m AS (SELECT DISTINCT match_id, CAST(try_strptime(dates_1, '%Y-%m-%d') AS DATE) AS d FROM ball_by_ball
      WHERE regexp_full_match(dates_1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dates_1, '%Y-%m-%d') IS NOT NULL)
SELECT c.full_date, c.date_key, count(m.match_id) AS matches FROM c LEFT JOIN m ON m.d = c.full_date GROUP BY 1, 2
