-- Scoring per innings phase and season, regular innings only.
WITH d AS (SELECT *, CASE WHEN over_number <= 5 THEN 'powerplay' WHEN over_number <= 14 THEN 'middle' ELSE 'death' END AS phase,
             coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0 AS legal
           FROM ball_by_ball WHERE innings IN (1, 2))
SELECT event_name, season, phase, sum(runs_total) AS runs, count(*) FILTER (WHERE legal) AS legal_balls,
  count(wicket_kind) AS wickets,
  CASE WHEN count(*) FILTER (WHERE legal) > 0
    THEN ((1200 * sum(runs_total) + count(*) FILTER (WHERE legal)) // (2 * count(*) FILTER (WHERE legal))) / 100.0 END AS run_rate
FROM d GROUP BY ALL
