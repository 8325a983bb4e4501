team_1_player_1, team_1_player_2, team_1_player_3, team_1_player_4, team_1_player_5, team_1_player_6, team_1_player_7, team_1_player_8, team_1_player_9, team_1_player_10, team_1_player_11, team_1_player_12
