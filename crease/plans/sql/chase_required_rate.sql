-- Requirement before every delivery of a chase.
WITH d AS ({latest_rows}),
t AS (SELECT match_id, sum(runs_total) + 1 AS target FROM d WHERE innings = 1 GROUP BY match_id),
c AS (
  SELECT d.match_id, over_number, delivery_number, target,
    target - coalesce(sum(runs_total) OVER w, 0) AS runs_needed,
    120 - coalesce(count(*) FILTER (WHERE coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0) OVER w, 0) AS balls_left
  FROM d JOIN t ON d.match_id = t.match_id
  WHERE innings = 2
  WINDOW w AS (PARTITION BY d.match_id ORDER BY over_number, delivery_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN balls_left > 0 THEN sign(runs_needed) * ((1200 * abs(runs_needed) + balls_left) // (2 * balls_left)) / 100.0 END AS required_rate
FROM c
