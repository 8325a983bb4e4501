-- Chases that stop short with no result to explain it.
WITH d AS ({latest_rows}),
g AS (SELECT match_id,
        sum(runs_total) FILTER (WHERE innings = 1) + 1 AS target,
        coalesce(sum(runs_total) FILTER (WHERE innings = 2), 0) AS runs,
        count(*) FILTER (WHERE innings = 2 AND extras_wides IS NULL AND extras_noballs IS NULL) AS legal_balls,
        count(wicket_kind) FILTER (WHERE innings = 2) AS wickets,
        max(over_number) FILTER (WHERE innings = 2) AS last_over,
        count(*) FILTER (WHERE innings = 2) AS chase_rows,
        count(match_result) AS results, count(method) AS methods
      FROM d GROUP BY match_id)
SELECT match_id, target, runs, legal_balls, wickets, last_over FROM g
WHERE results = 0 AND methods = 0 AND chase_rows > 0 AND legal_balls < 120 AND wickets < 10 AND runs < target
