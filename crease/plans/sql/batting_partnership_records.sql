-- Highest partnership per competition season and wicket, ties included.
WITH latest AS (
  SELECT * FROM ball_by_ball WHERE innings IN (1, 2)
  QUALIFY row_number() OVER (PARTITION BY match_id, innings, over_number, delivery_number ORDER BY loaded_at DESC) = 1),
numbered AS (
  SELECT *, 1 + coalesce(count(wicket_kind) OVER (PARTITION BY match_id, innings ORDER BY over_number, delivery_number
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS wicket_number FROM latest),
stands AS (
  SELECT match_id, innings, wicket_number, sum(runs_total) AS runs, count(*) AS balls, count(wicket_kind) = 0 AS unbroken,
    arg_max(batter, over_number * 1000 + delivery_number) AS b, arg_max(non_striker, over_number * 1000 + delivery_number) AS n
  FROM numbered GROUP BY ALL),
seasons AS (SELECT match_id, min(event_name) AS event_name, min(season) AS season FROM ball_by_ball GROUP BY ALL)
SELECT event_name, season, wicket_number, match_id, innings, least(b, n) AS player_a, greatest(b, n) AS player_b, runs, balls, unbroken
FROM stands JOIN seasons USING (match_id)
QUALIFY rank() OVER (PARTITION BY event_name, season, wicket_number ORDER BY runs DESC) = 1
