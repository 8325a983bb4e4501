-- Ten best run scorers per competition season, ties at the boundary kept.
WITH g AS (
  SELECT b.event_name, b.season, i.player_id AS batter_id, sum(b.runs_batter) AS runs, count(*) AS balls
  FROM ball_by_ball b JOIN ({player_ids}) i ON i.player_name = b.batter
  WHERE i.player_id IS NOT NULL GROUP BY ALL
), r AS (SELECT *, rank() OVER (PARTITION BY event_name, season ORDER BY runs DESC) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
