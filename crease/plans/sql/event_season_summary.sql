-- Size and scoring of each competition season.
SELECT event_name, season, count(DISTINCT match_id) AS matches, count(*) AS deliveries,
  sum(runs_total) AS runs, count(wicket_kind) AS wickets,
  count(*) FILTER (WHERE runs_batter = 6) AS sixes,
  ((200 * sum(runs_total) + count(DISTINCT match_id)) // (2 * count(DISTINCT match_id))) / 100.0 AS runs_per_match
FROM ball_by_ball GROUP BY event_name, season
