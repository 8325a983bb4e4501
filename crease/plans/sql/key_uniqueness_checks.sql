-- Repeated values of the stated keys.
SELECT 'fct_deliveries' AS table_name, 'delivery_key' AS column_name, delivery_key AS value, count(*) AS occurrences
FROM ({fct_deliveries}) WHERE delivery_key IS NOT NULL GROUP BY delivery_key HAVING count(*) > 1
UNION ALL SELECT 'dim_events', 'event_id', event_id, count(*) FROM ({dim_events}) GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'dim_matches', 'match_id', CAST(match_id AS VARCHAR), count(*) FROM ({dim_matches})
  WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) > 1
UNION ALL SELECT 'dim_players', 'player_id', player_id, count(*) FROM ({dim_players}) GROUP BY player_id HAVING count(*) > 1
UNION ALL SELECT 'dim_players', 'player_name', player_name, count(*) FROM ({dim_players})
  WHERE player_id <> player_name AND player_name IS NOT NULL GROUP BY player_name HAVING count(*) > 1
