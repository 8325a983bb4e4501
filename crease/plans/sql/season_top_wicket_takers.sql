-- Ten best wicket takers per competition season (wickets, then fewer runs).
WITH g AS (
  SELECT b.event_name, b.season, i.player_id AS bowler_id,
    count(*) FILTER (WHERE b.wicket_kind IS NOT NULL AND b.wicket_kind NOT IN
      ('run out', 'retired hurt', 'obstructing the field', 'retired out')) AS wickets,
    sum(b.runs_total) AS runs
  FROM ball_by_ball b JOIN ({player_ids}) i ON i.player_name = b.bowler
  WHERE i.player_id IS NOT NULL GROUP BY ALL
), r AS (SELECT *, rank() OVER (PARTITION BY event_name, season ORDER BY wickets DESC, runs ASC) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
