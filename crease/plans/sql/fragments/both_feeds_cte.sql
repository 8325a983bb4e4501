both_feeds AS (SELECT * FROM ball_by_ball UNION ALL SELECT * FROM ball_by_ball_update)
