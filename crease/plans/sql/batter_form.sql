-- Batting in each match, with the sums over the ten matches before it.
WITH f AS ({fct_deliveries}), dates AS (
  SELECT match_id, min(CASE WHEN regexp_full_match(dates_1, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(dates_1, '%Y-%m-%d') AS DATE) END) AS match_date FROM ball_by_ball GROUP BY 1
), g AS (
  SELECT match_id, batter_id, match_date, sum(runs_batter) AS runs, count(*) AS balls,
    max(CASE WHEN is_wicket AND wicket_player_out_id = batter_id THEN 1 ELSE 0 END) AS was_out
  FROM f JOIN dates USING (match_id)
  WHERE innings IN (1, 2) AND match_date IS NOT NULL AND batter_id IS NOT NULL GROUP BY 1, 2, 3
), w AS (
  SELECT match_id, batter_id, match_date, runs, count(*) OVER before AS form_matches,
    coalesce(sum(runs) OVER before, 0) AS form_runs, coalesce(sum(balls) OVER before, 0) AS form_balls,
    coalesce(sum(was_out) OVER before, 0) AS form_outs
  FROM g WINDOW before AS (PARTITION BY batter_id ORDER BY match_date, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN form_outs > 0 THEN ((200 * form_runs + form_outs) // (2 * form_outs)) / 100.0 END AS form_average,
  CASE WHEN form_balls > 0 THEN ((20000 * form_runs + form_balls) // (2 * form_balls)) / 100.0 END AS form_strike_rate
FROM w
