-- A stopped and restarted incremental load equals one uninterrupted load.
WITH {both_feeds_cte}, first_load AS ({fct_deliveries}), second AS ({fct_deliveries|both_feeds})
SELECT * FROM first_load
UNION ALL
SELECT * FROM second WHERE delivery_key NOT IN (SELECT delivery_key FROM first_load)
