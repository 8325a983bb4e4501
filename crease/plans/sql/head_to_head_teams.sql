-- Results between every pair of teams.
WITH m AS (SELECT DISTINCT match_id, team_1, team_2, winner FROM ball_by_ball
           WHERE team_1 IS NOT NULL AND team_2 IS NOT NULL AND team_1 <> team_2)
SELECT least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b, count(*) AS matches,
  count(*) FILTER (WHERE winner = least(team_1, team_2)) AS team_a_wins,
  count(*) FILTER (WHERE winner = greatest(team_1, team_2)) AS team_b_wins,
  count(*) FILTER (WHERE winner IS NULL) AS no_decision
FROM m GROUP BY 1, 2
