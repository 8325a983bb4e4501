-- NULL key counts of the delivery fact.
WITH f AS ({fct_deliveries})
SELECT 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS null_rows, count(*) AS total_rows FROM f
UNION ALL SELECT 'match_date_key', count(*) FILTER (WHERE match_date_key IS NULL), count(*) FROM f
UNION ALL SELECT 'venue_id', count(*) FILTER (WHERE venue_id IS NULL), count(*) FROM f
UNION ALL SELECT 'batting_team_id', count(*) FILTER (WHERE batting_team_id IS NULL), count(*) FROM f
UNION ALL SELECT 'bowling_team_id', count(*) FILTER (WHERE bowling_team_id IS NULL), count(*) FROM f
UNION ALL SELECT 'batter_id', count(*) FILTER (WHERE batter_id IS NULL), count(*) FROM f
UNION ALL SELECT 'bowler_id', count(*) FILTER (WHERE bowler_id IS NULL), count(*) FROM f
UNION ALL SELECT 'non_striker_id', count(*) FILTER (WHERE non_striker_id IS NULL), count(*) FROM f
