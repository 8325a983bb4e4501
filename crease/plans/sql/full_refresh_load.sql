-- The fact rebuilt over both batches.
WITH {both_feeds_cte}, refreshed AS ({fct_deliveries|both_feeds})
SELECT * FROM refreshed
