-- Matches with unresolved event, date, venue or team keys.
WITH m AS ({dim_matches}),
c AS (
  SELECT match_id, 'event' AS code FROM m WHERE event_id IS NULL
  UNION SELECT match_id, 'date' FROM m WHERE match_date_key IS NULL
  UNION SELECT match_id, 'venue' FROM m WHERE venue_id IS NULL
  UNION SELECT match_id, 'team1' FROM m WHERE team1_id IS NULL
  UNION SELECT match_id, 'team2' FROM m WHERE team2_id IS NULL
)
SELECT match_id, list_sort(list(code)) AS missing FROM c GROUP BY match_id
