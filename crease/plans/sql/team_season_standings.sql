-- Played, won, lost and undecided per team and competition season.
WITH m AS (SELECT DISTINCT match_id, event_name, season, team_1, team_2, winner FROM ball_by_ball),
sides AS (
  SELECT event_name, season, winner, team_1 AS team FROM m WHERE team_1 IS NOT NULL
  UNION ALL
  SELECT event_name, season, winner, team_2 FROM m
  WHERE team_2 IS NOT NULL AND (team_1 IS NULL OR team_2 <> team_1)
)
SELECT event_name, season, team, count(*) AS played,
  count(*) FILTER (WHERE winner = team) AS won,
  count(*) FILTER (WHERE winner IS NOT NULL AND winner <> team) AS lost,
  count(*) FILTER (WHERE winner IS NULL) AS no_decision
FROM sides GROUP BY event_name, season, team
