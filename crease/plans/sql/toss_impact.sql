-- How often the toss winner wins, per competition and decision.
WITH m AS (SELECT DISTINCT match_id, event_name, toss_winner, toss_decision, winner FROM ball_by_ball
           WHERE toss_winner IS NOT NULL AND winner IS NOT NULL)
SELECT event_name, toss_decision, count(*) AS matches, count(*) FILTER (WHERE winner = toss_winner) AS toss_winner_won,
  ((200 * count(*) FILTER (WHERE winner = toss_winner) + count(*)) // (2 * count(*))) / 100.0 AS share
FROM m GROUP BY ALL
