-- Reviews per season and reviewing side, repeated rows once.
SELECT season, review_by, count(*) AS reviews,
  count(*) FILTER (WHERE review_decision = 'upheld') AS upheld,
  count(*) FILTER (WHERE review_decision = 'struck down') AS struck_down,
  count(*) FILTER (WHERE review_umpires_call) AS umpires_call
FROM (SELECT DISTINCT * FROM ball_by_ball WHERE review_by IS NOT NULL) GROUP BY ALL
