-- Delivery keys with several rows, plain repeats versus conflicting versions.
WITH r AS (SELECT match_id, innings, over_number, delivery_number, count(*) AS row_count FROM ball_by_ball
           GROUP BY ALL HAVING count(*) > 1),
v AS (SELECT match_id, innings, over_number, delivery_number, count(*) AS versions
      FROM (SELECT DISTINCT * FROM ball_by_ball) GROUP BY ALL)
SELECT r.*, v.versions, v.versions > 1 AS conflicting FROM r JOIN v USING (match_id, innings, over_number, delivery_number)
