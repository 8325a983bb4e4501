-- The assumed batting side of innings 1 and 2 against the rosters.
WITH d AS (
  SELECT match_id, innings, CASE WHEN innings = 1 THEN team_1 ELSE team_2 END AS assumed,
    coalesce(list_contains([team_1_player_1, team_1_player_2, team_1_player_3, team_1_player_4, team_1_player_5, team_1_player_6, team_1_player_7, team_1_player_8, team_1_player_9, team_1_player_10, team_1_player_11, team_1_player_12], batter), false) AS s1,
    coalesce(list_contains([team_2_player_1, team_2_player_2, team_2_player_3, team_2_player_4, team_2_player_5, team_2_player_6, team_2_player_7, team_2_player_8, team_2_player_9, team_2_player_10, team_2_player_11, team_2_player_12], batter), false) AS s2,
    team_1, team_2
  FROM ball_by_ball WHERE innings IN (1, 2)
), v AS (
  SELECT match_id, innings, CASE WHEN s1 AND NOT s2 THEN team_1 WHEN s2 AND NOT s1 THEN team_2 END AS supported FROM d
), votes AS (SELECT match_id, innings, supported, count(*) AS n FROM v WHERE supported IS NOT NULL GROUP BY ALL),
top AS (SELECT match_id, innings, max(n) AS n FROM votes GROUP BY ALL),
roster AS (SELECT votes.match_id, votes.innings, CASE WHEN count(*) = 1 THEN min(supported) END AS roster_team
           FROM votes JOIN top USING (match_id, innings) WHERE votes.n = top.n GROUP BY ALL),
a AS (SELECT match_id, innings, assumed, count(*) AS n FROM d GROUP BY ALL),
assumed AS (SELECT match_id, innings, arg_min(assumed, (-n, assumed)) AS assumed_team FROM a GROUP BY ALL)
SELECT i.match_id, i.innings, assumed.assumed_team, roster.roster_team,
  CASE WHEN roster.roster_team IS NOT NULL THEN assumed.assumed_team = roster.roster_team END AS agrees
FROM (SELECT DISTINCT match_id, innings FROM d) i
LEFT JOIN assumed USING (match_id, innings) LEFT JOIN roster USING (match_id, innings)
