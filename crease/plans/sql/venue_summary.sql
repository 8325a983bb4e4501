-- Matches, deliveries and first-innings totals per ground.
WITH g AS (SELECT venue, city, count(DISTINCT match_id) AS matches, count(*) AS deliveries
           FROM ball_by_ball GROUP BY venue, city),
f AS (SELECT venue, city, match_id, sum(runs_total) AS total FROM ball_by_ball WHERE innings = 1 GROUP BY ALL),
a AS (SELECT venue, city, sum(total) AS s, count(*) AS n, max(total) AS mx FROM f GROUP BY ALL)
SELECT g.venue, g.city, matches, deliveries,
  CASE WHEN n > 0 THEN ((200 * s + n) // (2 * n)) / 100.0 END AS avg_first_innings, mx AS max_first_innings
FROM g LEFT JOIN a ON g.venue IS NOT DISTINCT FROM a.venue AND g.city IS NOT DISTINCT FROM a.city
