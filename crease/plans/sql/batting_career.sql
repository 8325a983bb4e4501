-- Career batting per batter ID.
WITH b AS ({batting_by_match}),
names AS (SELECT player_id, min(player_name) AS player_name FROM ({dim_players}) GROUP BY player_id),
g AS (SELECT batter_id, count(DISTINCT match_id) AS matches, count(*) AS innings, sum(total_runs) AS runs,
        sum(balls_faced) AS balls, sum(fours) AS fours, sum(sixes) AS sixes, sum(is_out) AS outs,
        max(total_runs) AS highest, count(*) FILTER (WHERE scored_hundred) AS hundreds,
        count(*) FILTER (WHERE scored_fifty) AS fifties
      FROM b GROUP BY batter_id)
SELECT g.batter_id, n.player_name AS batter_name, matches, innings, runs, balls, fours, sixes, outs, highest,
  hundreds, fifties,
  CASE WHEN outs > 0 THEN ((200 * runs + outs) // (2 * outs)) / 100.0 END AS average,
  CASE WHEN balls > 0 THEN ((20000 * runs + balls) // (2 * balls)) / 100.0 ELSE 0 END AS strike_rate
FROM g LEFT JOIN names n ON n.player_id = g.batter_id
