-- Fielding dismissals per fielder ID and match; a run out credits both fielders once each.
WITH f AS ({fct_deliveries}),
c AS (
  SELECT match_id, wicket_kind, wicket_fielder1_id AS fielder_id FROM f WHERE is_wicket AND wicket_fielder1_id IS NOT NULL
  UNION ALL
  SELECT match_id, wicket_kind, wicket_fielder2_id FROM f
  WHERE is_wicket AND wicket_fielder2_id IS NOT NULL AND wicket_fielder2_id IS DISTINCT FROM wicket_fielder1_id
)
SELECT match_id, fielder_id,
  count(*) FILTER (WHERE wicket_kind IN ('caught', 'caught and bowled')) AS catches,
  count(*) FILTER (WHERE wicket_kind = 'run out') AS run_outs,
  count(*) FILTER (WHERE wicket_kind = 'stumped') AS stumpings,
  count(*) AS dismissals
FROM c GROUP BY ALL
