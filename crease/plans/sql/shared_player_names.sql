-- Printed names carried by two or more IDs.
WITH p AS (
  SELECT player_id, player_name FROM (
    SELECT unnest([{roster_id_list}]) AS player_id, unnest([{roster_name_list}]) AS player_name FROM ball_by_ball)
  WHERE player_id IS NOT NULL AND player_name IS NOT NULL
)
SELECT player_name, list_sort(list_distinct(list(player_id))) AS ids, len(list_distinct(list(player_id))) AS id_count
FROM p GROUP BY player_name HAVING len(list_distinct(list(player_id))) > 1
