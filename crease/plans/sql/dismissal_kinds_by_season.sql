-- Dismissals per kind and season with each kind's share.
WITH g AS (SELECT event_name, season, wicket_kind, count(*) AS wickets FROM ball_by_ball
           WHERE wicket_kind IS NOT NULL GROUP BY ALL)
SELECT event_name, season, wicket_kind, wickets,
  ((200 * wickets + sum(wickets) OVER (PARTITION BY event_name, season))
    // (2 * sum(wickets) OVER (PARTITION BY event_name, season))) / 100.0 AS share
FROM g
