-- Score and wicket number at each dismissal, latest version of each delivery.
WITH d AS ({latest_rows}),
w AS (SELECT *, count(wicket_kind) OVER o AS wicket_number, sum(runs_total) OVER o AS score FROM d
      WINDOW o AS (PARTITION BY match_id, innings ORDER BY over_number, delivery_number ROWS UNBOUNDED PRECEDING))
SELECT match_id, innings, over_number, delivery_number, wicket_player_out AS player_out, wicket_number, score
FROM w WHERE wicket_kind IS NOT NULL
