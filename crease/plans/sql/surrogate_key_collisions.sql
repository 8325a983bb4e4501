-- Hash keys standing for more than one natural key.
SELECT 'events' AS dimension, event_id AS key, count(*) AS tuples FROM ({dim_events}) GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'venues', venue_id, count(*) FROM ({dim_venues}) GROUP BY venue_id HAVING count(*) > 1
UNION ALL SELECT 'teams', team_id, count(*) FROM ({dim_teams}) GROUP BY team_id HAVING count(*) > 1
