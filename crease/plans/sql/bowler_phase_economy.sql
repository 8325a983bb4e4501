-- Economy and wickets per bowler ID and phase, regular innings.
SELECT w.player_id AS bowler_id,
  CASE WHEN over_number <= 5 THEN 'powerplay' WHEN over_number <= 14 THEN 'middle' ELSE 'death' END AS phase,
  count(*) AS balls, sum(runs_total) AS runs,
  count(*) FILTER (WHERE wicket_kind IS NOT NULL AND wicket_kind NOT IN
    ('run out', 'retired hurt', 'obstructing the field', 'retired out')) AS wickets,
  ((1200 * sum(runs_total) + count(*)) // (2 * count(*))) / 100.0 AS economy
FROM ball_by_ball b JOIN ({player_ids}) w ON w.player_name = b.bowler
WHERE innings IN (1, 2) AND w.player_id IS NOT NULL GROUP BY 1, 2
