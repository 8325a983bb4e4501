-- Distinct (team name, team type) over the four team columns.
WITH t AS (
  SELECT team_1 AS team_name, team_type FROM ball_by_ball
  UNION SELECT team_2, team_type FROM ball_by_ball
  UNION SELECT toss_winner, team_type FROM ball_by_ball
  UNION SELECT winner, team_type FROM ball_by_ball
)
SELECT md5(team_name || '-' || coalesce(team_type, '<null>')) AS team_id, team_name, team_type
FROM t WHERE team_name IS NOT NULL
