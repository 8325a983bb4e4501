-- Net run rate per team and season; the toss winner's choice gives the batting order.
WITH d AS ({latest_rows}), inn AS (
  SELECT match_id, innings, sum(runs_total) AS runs,
    CASE WHEN count(wicket_kind) >= 10 THEN 120
         ELSE count(*) FILTER (WHERE coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0) END AS balls
  FROM d WHERE innings IN (1, 2) GROUP BY 1, 2
), m AS (
  SELECT match_id, min(event_name) AS event_name, min(season) AS season, min(team_1) AS a, min(team_2) AS b,
    min(toss_winner) AS toss, min(toss_decision) AS choice, min(match_result) AS result, min(method) AS method
  FROM ball_by_ball GROUP BY 1
), bat AS (
  SELECT m.*, i.innings, i.runs, i.balls, o.runs AS other_runs, o.balls AS other_balls,
    CASE WHEN (choice = 'bat') = (i.innings = 1) THEN toss WHEN toss = a THEN b ELSE a END AS team
  FROM m JOIN inn i USING (match_id) JOIN inn o ON o.match_id = m.match_id AND o.innings = 3 - i.innings
  WHERE a <> b AND toss IN (a, b) AND choice IN ('bat', 'field') AND method IS NULL
    AND result IS DISTINCT FROM 'no result'
), g AS (
  SELECT event_name, season, team, count(*) AS matches, sum(runs) AS runs_for, sum(balls) AS balls_for,
    sum(other_runs) AS runs_against, sum(other_balls) AS balls_against FROM bat GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN balls_for * balls_against > 0 THEN
  sign(runs_for * balls_against - runs_against * balls_for)
  * ((2 * 6000 * abs(runs_for * balls_against - runs_against * balls_for) + balls_for * balls_against)
     // (2 * balls_for * balls_against)) / 1000.0 END AS net_run_rate FROM g
