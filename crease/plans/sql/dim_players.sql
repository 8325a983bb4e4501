-- Distinct (player_id, player_name) pairs: roster slots and player of the match where
-- the ID is present, and the four named roles with the name as ID.
WITH slots AS (
  SELECT team_1_player_1_id AS player_id, team_1_player_1 AS player_name FROM ball_by_ball
  UNION ALL SELECT team_1_player_2_id, team_1_player_2 FROM ball_by_ball
  UNION ALL SELECT team_1_player_3_id, team_1_player_3 FROM ball_by_ball
  UNION ALL SELECT team_1_player_4_id, team_1_player_4 FROM ball_by_ball
  UNION ALL SELECT team_1_player_5_id, team_1_player_5 FROM ball_by_ball
  UNION ALL SELECT team_1_player_6_id, team_1_player_6 FROM ball_by_ball
  UNION ALL SELECT team_1_player_7_id, team_1_player_7 FROM ball_by_ball
  UNION ALL SELECT team_1_player_8_id, team_1_player_8 FROM ball_by_ball
  UNION ALL SELECT team_1_player_9_id, team_1_player_9 FROM ball_by_ball
  UNION ALL SELECT team_1_player_10_id, team_1_player_10 FROM ball_by_ball
  UNION ALL SELECT team_1_player_11_id, team_1_player_11 FROM ball_by_ball
  UNION ALL SELECT team_1_player_12_id, team_1_player_12 FROM ball_by_ball
  UNION ALL SELECT team_2_player_1_id, team_2_player_1 FROM ball_by_ball
  UNION ALL SELECT team_2_player_2_id, team_2_player_2 FROM ball_by_ball
  UNION ALL SELECT team_2_player_3_id, team_2_player_3 FROM ball_by_ball
  UNION ALL SELECT team_2_player_4_id, team_2_player_4 FROM ball_by_ball
  UNION ALL SELECT team_2_player_5_id, team_2_player_5 FROM ball_by_ball
  UNION ALL SELECT team_2_player_6_id, team_2_player_6 FROM ball_by_ball
  UNION ALL SELECT team_2_player_7_id, team_2_player_7 FROM ball_by_ball
  UNION ALL SELECT team_2_player_8_id, team_2_player_8 FROM ball_by_ball
  UNION ALL SELECT team_2_player_9_id, team_2_player_9 FROM ball_by_ball
  UNION ALL SELECT team_2_player_10_id, team_2_player_10 FROM ball_by_ball
  UNION ALL SELECT team_2_player_11_id, team_2_player_11 FROM ball_by_ball
  UNION ALL SELECT team_2_player_12_id, team_2_player_12 FROM ball_by_ball
  UNION ALL SELECT player_of_match_id, player_of_match FROM ball_by_ball
  UNION ALL SELECT batter, batter FROM ball_by_ball
  UNION ALL SELECT bowler, bowler FROM ball_by_ball
  UNION ALL SELECT non_striker, non_striker FROM ball_by_ball
  UNION ALL SELECT wicket_player_out, wicket_player_out FROM ball_by_ball
)
SELECT DISTINCT player_id, player_name FROM slots WHERE player_id IS NOT NULL
