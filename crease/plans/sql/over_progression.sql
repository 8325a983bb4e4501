-- Over-by-over runs and wickets with running totals.
WITH d AS ({latest_rows}),
o AS (SELECT match_id, innings, over_number, sum(runs_total) AS runs, count(wicket_kind) AS wickets,
        count(*) FILTER (WHERE coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0) AS legal_balls
      FROM d GROUP BY ALL)
SELECT match_id, innings, over_number, runs, wickets,
  sum(runs) OVER w AS total_runs, sum(wickets) OVER w AS total_wickets, legal_balls
FROM o WINDOW w AS (PARTITION BY match_id, innings ORDER BY over_number ROWS UNBOUNDED PRECEDING)
