-- One line per match.
SELECT match_id, min(team_1) AS team_1, min(team_2) AS team_2,
  sum(runs_total) FILTER (WHERE innings = 1) AS inn1_runs,
  CASE WHEN count(*) FILTER (WHERE innings = 1) > 0 THEN count(wicket_kind) FILTER (WHERE innings = 1) END AS inn1_wickets,
  sum(runs_total) FILTER (WHERE innings = 2) AS inn2_runs,
  CASE WHEN count(*) FILTER (WHERE innings = 2) > 0 THEN count(wicket_kind) FILTER (WHERE innings = 2) END AS inn2_wickets,
  min(winner) AS winner, min(match_result) AS match_result, max(innings > 2) AS super_over
FROM ball_by_ball GROUP BY match_id
