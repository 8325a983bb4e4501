team_2_player_1, team_2_player_2, team_2_player_3, team_2_player_4, team_2_player_5, team_2_player_6, team_2_player_7, team_2_player_8, team_2_player_9, team_2_player_10, team_2_player_11, team_2_player_12
