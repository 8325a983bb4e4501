-- unique and not_null on id for both starter models.
WITH m AS ({starter_models}), models AS (SELECT unnest(['first', 'second']) AS model),
u AS (SELECT model, count(*) AS failures FROM (SELECT model, id FROM m WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY model),
n AS (SELECT model, count(*) AS failures FROM m WHERE id IS NULL GROUP BY model)
SELECT models.model, 'id' AS column_name, 'unique' AS test, coalesce(u.failures, 0) AS failures,
  CASE WHEN coalesce(u.failures, 0) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM models LEFT JOIN u USING (model)
UNION ALL
SELECT models.model, 'id', 'not_null', coalesce(n.failures, 0),
  CASE WHEN coalesce(n.failures, 0) = 0 THEN 'pass' ELSE 'fail' END
FROM models LEFT JOIN n USING (model)
