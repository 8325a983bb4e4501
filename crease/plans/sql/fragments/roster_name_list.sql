team_1_player_1, team_1_player_2, team_1_player_3, team_1_player_4, team_1_player_5, team_1_player_6, team_1_player_7, team_1_player_8, team_1_player_9, team_1_player_10, team_1_player_11, team_1_player_12, team_2_player_1, team_2_player_2, team_2_player_3, team_2_player_4, team_2_player_5, team_2_player_6, team_2_player_7, team_2_player_8, team_2_player_9, team_2_player_10, team_2_player_11, team_2_player_12, player_of_match
