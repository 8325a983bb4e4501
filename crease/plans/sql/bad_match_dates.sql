-- Raw date texts that are not ISO calendar dates.
SELECT match_id, dates_1, count(*) AS row_count FROM ball_by_ball
WHERE NOT coalesce(regexp_full_match(dates_1, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(dates_1, '%Y-%m-%d') IS NOT NULL, false)
GROUP BY ALL
