-- Scorecard totals per match and innings over the rows as given.
SELECT match_id, innings, sum(runs_total) AS runs, sum(runs_extras) AS extras,
  count(wicket_kind) AS wickets,
  count(*) FILTER (WHERE coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0) AS legal_balls,
  (count(*) FILTER (WHERE coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0)) // 6
    + (count(*) FILTER (WHERE coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0)) % 6 / 10.0 AS overs,
  count(*) AS deliveries,
  CASE WHEN count(*) FILTER (WHERE coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0) > 0
    THEN ((1200 * sum(runs_total) + count(*) FILTER (WHERE coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0))
          // (2 * count(*) FILTER (WHERE coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0))) / 100.0 END AS run_rate
FROM ball_by_ball GROUP BY match_id, innings
