-- Results worked out from the deliveries of both loads against the stated ones.
WITH {both_feeds_cte}, i AS (
  SELECT match_id, sum(runs_total) FILTER (WHERE innings = 1) AS r1, sum(runs_total) FILTER (WHERE innings = 2) AS r2,
    count(wicket_kind) FILTER (WHERE innings = 2) AS w2
  FROM ({latest_rows|both_feeds}) GROUP BY 1
), m AS (
  SELECT match_id, min(team_1) AS a, min(team_2) AS b, min(toss_winner) AS toss, min(toss_decision) AS choice,
    min(match_result) AS result, min(method) AS method, min(winner) AS winner, min(by_runs) AS by_runs, min(by_wickets) AS by_wickets
  FROM both_feeds GROUP BY 1
), c AS (
  SELECT *, coalesce(a <> b AND toss IN (a, b) AND choice IN ('bat', 'field') AND method IS NULL
      AND result IS DISTINCT FROM 'no result' AND r1 IS NOT NULL AND r2 IS NOT NULL, false) AS checked,
    CASE WHEN choice = 'bat' THEN toss WHEN toss = a THEN b ELSE a END AS opener
  FROM m JOIN i USING (match_id)
), r AS (
  SELECT *, CASE WHEN checked AND r1 > r2 THEN opener WHEN checked AND r2 > r1 THEN CASE WHEN opener = a THEN b ELSE a END END AS w,
    CASE WHEN checked AND r1 > r2 THEN r1 - r2 END AS wr, CASE WHEN checked AND r2 > r1 THEN 10 - w2 END AS ww
  FROM c
)
SELECT match_id, r1 AS first_runs, r2 AS second_runs, w AS computed_winner, wr AS computed_by_runs, ww AS computed_by_wickets,
  CASE WHEN NOT checked THEN 'unchecked'
       WHEN coalesce(w, 'tie') IS DISTINCT FROM CASE WHEN result = 'tie' THEN 'tie' ELSE winner END THEN 'result differs'
       WHEN wr IS DISTINCT FROM by_runs OR ww IS DISTINCT FROM by_wickets THEN 'margin differs' ELSE 'agrees' END AS verdict
FROM r
