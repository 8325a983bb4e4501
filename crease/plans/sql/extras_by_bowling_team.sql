-- Extras conceded per bowling team and season.
SELECT event_name, season, CASE WHEN innings = 1 THEN team_2 ELSE team_1 END AS bowling_team,
  coalesce(sum(extras_wides), 0) AS wides, coalesce(sum(extras_noballs), 0) AS noballs,
  coalesce(sum(extras_byes), 0) AS byes, coalesce(sum(extras_legbyes), 0) AS legbyes,
  coalesce(sum(extras_penalty), 0) AS penalty, count(*) AS deliveries
FROM ball_by_ball WHERE innings IN (1, 2) AND (CASE WHEN innings = 1 THEN team_2 ELSE team_1 END) IS NOT NULL
GROUP BY 1, 2, 3
