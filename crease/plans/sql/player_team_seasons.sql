-- Teams each rostered player was named for per season.
WITH p AS (
  SELECT match_id, event_name, season, player_id, team FROM (
    SELECT match_id, event_name, season,
      unnest([team_1_player_1_id, team_1_player_2_id, team_1_player_3_id, team_1_player_4_id, team_1_player_5_id, team_1_player_6_id, team_1_player_7_id, team_1_player_8_id, team_1_player_9_id, team_1_player_10_id, team_1_player_11_id, team_1_player_12_id, team_2_player_1_id, team_2_player_2_id, team_2_player_3_id, team_2_player_4_id, team_2_player_5_id, team_2_player_6_id, team_2_player_7_id, team_2_player_8_id, team_2_player_9_id, team_2_player_10_id, team_2_player_11_id, team_2_player_12_id]) AS player_id,
      unnest([team_1, team_1, team_1, team_1, team_1, team_1, team_1, team_1, team_1, team_1, team_1, team_1, team_2, team_2, team_2, team_2, team_2, team_2, team_2, team_2, team_2, team_2, team_2, team_2]) AS team
    FROM ball_by_ball) WHERE player_id IS NOT NULL AND team IS NOT NULL
)
SELECT player_id, event_name, season, list_sort(list_distinct(list(team))) AS teams,
  len(list_distinct(list(team))) AS team_count, count(DISTINCT match_id) AS matches
FROM p GROUP BY ALL
