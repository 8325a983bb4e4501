-- Player IDs printed under two or more spellings.
WITH p AS (
  SELECT player_id, player_name FROM (
    SELECT unnest([{roster_id_list}]) AS player_id, unnest([{roster_name_list}]) AS player_name FROM ball_by_ball)
  WHERE player_id IS NOT NULL AND player_name IS NOT NULL
)
SELECT player_id, list_sort(list_distinct(list(player_name))) AS names, len(list_distinct(list(player_name))) AS name_count
FROM p GROUP BY player_id HAVING len(list_distinct(list(player_name))) > 1
