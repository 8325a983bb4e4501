-- Distinct substitution records.
SELECT DISTINCT match_id, innings, over_number, delivery_number, replacement_team, replacement_in,
  replacement_out, replacement_reason
FROM ball_by_ball WHERE replacement_in IS NOT NULL
