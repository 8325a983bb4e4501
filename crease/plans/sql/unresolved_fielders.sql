-- Fielder names absent from the player dimension.
WITH u AS (SELECT match_id, unnest([wicket_fielder_1, wicket_fielder_2]) AS fielder_name FROM ball_by_ball)
SELECT fielder_name, count(*) AS occurrences, count(DISTINCT match_id) AS matches FROM u
WHERE fielder_name IS NOT NULL AND fielder_name NOT IN (SELECT player_name FROM ({dim_players}) WHERE player_name IS NOT NULL)
GROUP BY fielder_name
