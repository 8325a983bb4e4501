-- Awards per player-of-the-match ID.
SELECT player_of_match_id, count(DISTINCT match_id) AS awards,
  list_sort(list_distinct(list(player_of_match) FILTER (WHERE player_of_match IS NOT NULL))) AS names
FROM ball_by_ball WHERE player_of_match_id IS NOT NULL GROUP BY ALL
