-- Printed names against the team sheets of their own match, compared without letter case,
-- surplus spaces and the difference between composed and decomposed accents.
WITH printed AS (
  SELECT DISTINCT match_id, unnest([batter, bowler, non_striker, wicket_player_out, wicket_fielder_1, wicket_fielder_2]) AS printed_name
  FROM ball_by_ball
), slots AS (
  SELECT DISTINCT match_id, unnest([{roster_id_list}]) AS id, unnest([{roster_name_list}]) AS name FROM ball_by_ball
), sheets AS (
  SELECT DISTINCT match_id, id, lower(nfc_normalize(trim(regexp_replace(name, ' +', ' ', 'g')))) AS name
  FROM slots WHERE id IS NOT NULL AND name IS NOT NULL
)
SELECT p.match_id, p.printed_name, CASE WHEN count(DISTINCT s.id) = 1 THEN min(s.id) END AS player_id,
  count(DISTINCT s.id) AS candidates
FROM printed p LEFT JOIN sheets s ON s.match_id = p.match_id
  AND s.name = lower(nfc_normalize(trim(regexp_replace(p.printed_name, ' +', ' ', 'g'))))
WHERE p.printed_name IS NOT NULL
GROUP BY p.match_id, p.printed_name
