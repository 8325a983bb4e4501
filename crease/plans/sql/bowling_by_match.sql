-- Bowling per match, team and bowler: the fact joined to every match row of its match.
WITH fact AS ({fct_deliveries}), matches AS ({dim_matches}),
names AS (SELECT player_id, min(player_name) AS player_name FROM ({dim_players}) GROUP BY player_id),
g AS (
  SELECT f.match_id, m.match_date_key, f.bowling_team_id, f.bowler_id,
    count(*) AS balls_bowled, sum(f.runs_total) AS runs_conceded,
    count(*) FILTER (WHERE f.is_wicket AND f.wicket_kind NOT IN
      ('run out', 'retired hurt', 'obstructing the field', 'retired out')) AS wickets_taken,
    count(*) FILTER (WHERE f.runs_total = 0) AS dot_balls,
    count(*) FILTER (WHERE f.runs_total = 4) AS fours_conceded,
    count(*) FILTER (WHERE f.runs_total = 6) AS sixes_conceded,
    sum(f.extras_wides) AS wides, sum(f.extras_noballs) AS noballs
  FROM fact f JOIN matches m ON f.match_id = m.match_id
  WHERE f.bowler_id IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT g.match_id, g.match_date_key, g.bowling_team_id, g.bowler_id, n.player_name AS bowler_name,
  balls_bowled, (balls_bowled // 6) + (balls_bowled % 6) / 10.0 AS overs_bowled_decimal,
  runs_conceded, wickets_taken, dot_balls, fours_conceded, sixes_conceded, wides, noballs,
  CASE WHEN balls_bowled > 0 THEN ((200 * 6 * runs_conceded + balls_bowled) // (2 * balls_bowled)) / 100.0 ELSE 0 END AS economy_rate,
  CASE WHEN wickets_taken > 0 THEN ((200 * runs_conceded + wickets_taken) // (2 * wickets_taken)) / 100.0 END AS bowling_average,
  CASE WHEN wickets_taken > 0 THEN ((200 * balls_bowled + wickets_taken) // (2 * wickets_taken)) / 100.0 END AS bowling_strike_rate
FROM g LEFT JOIN names n ON n.player_id = g.bowler_id
