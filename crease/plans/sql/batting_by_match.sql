-- Batting per match, team and batter: the fact joined to every match row of its match.
WITH fact AS ({fct_deliveries}), matches AS ({dim_matches}),
names AS (SELECT player_id, min(player_name) AS player_name FROM ({dim_players}) GROUP BY player_id),
g AS (
  SELECT f.match_id, m.match_date_key, f.batting_team_id, f.batter_id,
    sum(f.runs_batter) AS total_runs, count(*) AS balls_faced,
    count(*) FILTER (WHERE f.runs_batter = 4) AS fours,
    count(*) FILTER (WHERE f.runs_batter = 6) AS sixes,
    max(CASE WHEN f.is_wicket AND f.wicket_player_out_id = f.batter_id THEN 1 ELSE 0 END) AS is_out
  FROM fact f JOIN matches m ON f.match_id = m.match_id
  WHERE f.batter_id IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT g.match_id, g.match_date_key, g.batting_team_id, g.batter_id, n.player_name AS batter_name,
  total_runs, balls_faced, fours, sixes, is_out,
  CASE WHEN balls_faced > 0 THEN ((200 * 100 * total_runs + balls_faced) // (2 * balls_faced)) / 100.0 ELSE 0 END AS strike_rate,
  coalesce(total_runs >= 100, false) AS scored_hundred,
  coalesce(total_runs >= 50 AND total_runs < 100, false) AS scored_fifty
FROM g LEFT JOIN names n ON n.player_id = g.batter_id
