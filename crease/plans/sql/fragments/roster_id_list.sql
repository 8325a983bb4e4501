team_1_player_1_id, team_1_player_2_id, team_1_player_3_id, team_1_player_4_id, team_1_player_5_id, team_1_player_6_id, team_1_player_7_id, team_1_player_8_id, team_1_player_9_id, team_1_player_10_id, team_1_player_11_id, team_1_player_12_id, team_2_player_1_id, team_2_player_2_id, team_2_player_3_id, team_2_player_4_id, team_2_player_5_id, team_2_player_6_id, team_2_player_7_id, team_2_player_8_id, team_2_player_9_id, team_2_player_10_id, team_2_player_11_id, team_2_player_12_id, player_of_match_id
