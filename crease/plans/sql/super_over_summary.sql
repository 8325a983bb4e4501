-- Every super-over innings.
SELECT match_id, innings, sum(runs_total) AS runs, count(wicket_kind) AS wickets, count(*) AS deliveries,
  list_sort(list_distinct(list(batter))) AS batters
FROM ball_by_ball WHERE innings > 2 GROUP BY ALL
