-- Every batter ID against every bowler ID.
SELECT a.player_id AS batter_id, w.player_id AS bowler_id, count(*) AS balls, sum(runs_batter) AS runs,
  count(*) FILTER (WHERE runs_batter = 0) AS dots, count(*) FILTER (WHERE runs_batter = 4) AS fours,
  count(*) FILTER (WHERE runs_batter = 6) AS sixes,
  count(*) FILTER (WHERE o.player_id = a.player_id AND b.wicket_kind NOT IN
    ('run out', 'retired hurt', 'obstructing the field', 'retired out')) AS dismissals
FROM ball_by_ball b
JOIN ({player_ids}) a ON a.player_name = b.batter
JOIN ({player_ids}) w ON w.player_name = b.bowler
LEFT JOIN ({player_ids}) o ON o.player_name = b.wicket_player_out
WHERE a.player_id IS NOT NULL AND w.player_id IS NOT NULL
GROUP BY 1, 2
