SELECT player_name,
  coalesce(min(CASE WHEN player_id <> player_name THEN player_id END),
           max(CASE WHEN player_id = player_name THEN player_name END)) AS player_id
FROM ({dim_players}) WHERE player_name IS NOT NULL GROUP BY player_name
