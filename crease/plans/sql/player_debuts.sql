-- First and last appearance of every rostered player ID.
WITH p AS (
  SELECT match_id, CASE WHEN regexp_full_match(dates_1, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(dates_1, '%Y-%m-%d') AS DATE) END AS match_date,
    unnest([{roster_id_list}][1:24]) AS player_id
  FROM ball_by_ball
), g AS (SELECT player_id, min(match_date) AS first_date, max(match_date) AS last_date,
           count(DISTINCT match_id) AS matches FROM p WHERE player_id IS NOT NULL GROUP BY ALL)
SELECT g.*, (SELECT min(p.match_id) FROM p WHERE p.player_id = g.player_id AND p.match_date = g.first_date) AS first_match_id
FROM g
