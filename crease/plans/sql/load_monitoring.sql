-- Per load day over both batches: rows, late rows, repeats of an earlier-loaded key.
WITH d AS (
  SELECT match_id, innings, over_number, delivery_number, loaded_at,
    CASE WHEN regexp_full_match(dates_1, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(dates_1, '%Y-%m-%d') AS DATE) END AS match_date
  FROM (SELECT * FROM ball_by_ball UNION ALL SELECT * FROM ball_by_ball_update)
), f AS (
  SELECT match_id, innings, over_number, delivery_number, min(loaded_at) AS first_loaded
  FROM d GROUP BY ALL
)
SELECT CAST(timezone('UTC', d.loaded_at) AS DATE) AS load_date, count(*) AS rows,
  count(*) FILTER (WHERE match_date IS NOT NULL AND CAST(timezone('UTC', d.loaded_at) AS DATE) - match_date > 2) AS late_rows,
  count(*) FILTER (WHERE d.loaded_at > f.first_loaded) AS repeat_rows,
  count(DISTINCT d.match_id) AS matches
FROM d JOIN f USING (match_id, innings, over_number, delivery_number)
GROUP BY 1
