-- Career bowling per bowler ID with best match figures.
WITH b AS ({bowling_by_match}),
names AS (SELECT player_id, min(player_name) AS player_name FROM ({dim_players}) GROUP BY player_id),
g AS (SELECT bowler_id, count(DISTINCT match_id) AS matches, sum(balls_bowled) AS balls, sum(runs_conceded) AS runs,
        sum(wickets_taken) AS wickets, sum(dot_balls) AS dots, max(wickets_taken) AS best_wickets
      FROM b GROUP BY bowler_id),
best AS (SELECT b.bowler_id, min(b.runs_conceded) AS best_runs FROM b JOIN g
         ON b.bowler_id = g.bowler_id AND b.wickets_taken = g.best_wickets GROUP BY b.bowler_id)
SELECT g.bowler_id, n.player_name AS bowler_name, matches, balls, runs, wickets, dots,
  balls // 6 + (balls % 6) / 10.0 AS overs,
  CASE WHEN balls > 0 THEN ((1200 * runs + balls) // (2 * balls)) / 100.0 ELSE 0 END AS economy,
  CASE WHEN wickets > 0 THEN ((200 * runs + wickets) // (2 * wickets)) / 100.0 END AS average,
  CASE WHEN wickets > 0 THEN ((200 * balls + wickets) // (2 * wickets)) / 100.0 END AS strike_rate,
  best_wickets, best_runs
FROM g LEFT JOIN names n ON n.player_id = g.bowler_id JOIN best ON best.bowler_id = g.bowler_id
