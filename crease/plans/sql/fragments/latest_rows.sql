SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id, innings, over_number, delivery_number ORDER BY loaded_at DESC) AS rn
  FROM ball_by_ball) WHERE rn = 1
