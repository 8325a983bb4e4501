-- Runs and balls per unordered batting pair.
SELECT match_id, innings, least(batter, non_striker) AS player_a, greatest(batter, non_striker) AS player_b,
  sum(runs_total) AS runs, count(*) AS balls, bool_or(wicket_kind IS NOT NULL) AS ended_by_wicket
FROM ball_by_ball GROUP BY 1, 2, 3, 4
