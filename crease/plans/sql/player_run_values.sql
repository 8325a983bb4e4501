-- Runs gained or saved against the mean runs still scored from the same over and wickets.
WITH d AS (
  SELECT *, coalesce(count(wicket_kind) OVER (PARTITION BY match_id ORDER BY over_number, delivery_number
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS wickets,
    sum(runs_total) OVER (PARTITION BY match_id ORDER BY over_number, delivery_number
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_come
  FROM ({latest_rows}) WHERE innings = 1
), s AS (SELECT *, avg(to_come) OVER (PARTITION BY over_number, wickets) AS e FROM d),
v AS (SELECT batter, bowler, runs_total - e
        + coalesce(lead(e) OVER (PARTITION BY match_id ORDER BY over_number, delivery_number), 0) AS value FROM s),
r AS (SELECT batter AS player_name, 1 AS faced, value AS gained, 0 AS bowled, 0 AS saved FROM v
      UNION ALL SELECT bowler, 0, 0, 1, -value FROM v),
g AS (SELECT player_id, sum(faced) AS balls_faced, sum(gained) AS batting_value,
        sum(bowled) AS balls_bowled, sum(saved) AS bowling_value
      FROM r JOIN ({player_ids}) USING (player_name) GROUP BY 1)
SELECT player_id, balls_faced, CASE WHEN abs(batting_value) < 0.000001 THEN 0 ELSE batting_value END AS batting_value,
  balls_bowled, CASE WHEN abs(bowling_value) < 0.000001 THEN 0 ELSE bowling_value END AS bowling_value FROM g
