-- Competition editions over both batches.
WITH {both_feeds_cte}, editions AS ({dim_events|both_feeds})
SELECT * FROM editions
